"""Catalog exports of several files, one of which lacks a column."""

import pytest

from offerlens.plans.catalog_jobs import read_catalog_sheets


@pytest.mark.parametrize("good,bad", [("a", "b"), ("b", "a")])
def test_a_file_without_skus_is_left_out_and_reported(spark, tmp_path, caplog, good, bad):
    rows = spark.createDataFrame(
        [(1, "x.xlsx", "0871", "Pomp", "TF-1")],
        "row_pos long, source_file string, product_ean string, product_name string, sku string")
    table = tmp_path / "two files" / "product_catalog.parquet"
    table.mkdir(parents=True)
    rows.toPandas().to_parquet(table / f"{good}.parquet")
    rows.drop("sku").toPandas().to_parquet(table / f"{bad}.parquet")
    read = read_catalog_sheets(spark, str(table.parent)).collect()
    assert [(r.ean, r.sku) for r in read] == [("0871", "TF-1")]
    assert f"{bad}.parquet is left out: no column sku" in caplog.text
