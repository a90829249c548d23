"""Readers for the input tables.

Each table is a Parquet dataset ``<folder>/<name>.parquet``. Readers select only the columns a job
needs so that the scan prunes columns; filters written after them are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.cells import clean_columns, clean_name

CATALOG = "product_catalog"
ARCHIVE = "search_archive"
PAGES = "fetched_pages"
PROFILES = "shop_profiles"
STORE = "stored_matches"
SHEETS = "result_sheet_rows"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Shop profiles: one row per competitor shop, with its layout, discovery and match rules."""
    return read_table(spark, folder, PROFILES)


def catalog_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATALOG)


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog cells as text keys: ``row_pos, ean, sku, name`` (see ``functions.cells``)."""
    return clean_columns(catalog, ["row_pos"], {"ean": "product_ean", "sku": "sku"},
                         {"name": "product_name"}).select("row_pos", "ean", "sku", "name")


def clean_archive(archive: DataFrame) -> DataFrame:
    """Archive rows cleaned like the catalog: ``site, ean, sku, name``."""
    return clean_columns(archive, ["site"], {"ean": "ean", "sku": "sku"}, {"name": "name"})


def archive_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ARCHIVE)


def pages_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAGES)


def store_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STORE)


def sheets_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SHEETS)
