"""Monitoring reports over exported offers: key cardinality, price levels and price spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.cells import strip_space
from offerlens.functions.text import price_amount
from offerlens.operators.matching import assign_shop
from offerlens.plans import sql_rules as q
from offerlens.sources import tables as t

# Relative standard deviation asked of the HyperLogLog++ sketch; well inside a 5% error budget.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error is at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def _shop_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    shops = t.profiles(spark, folder)
    return assign_shop(t.sheets_raw(spark, folder).withColumnRenamed("site", "sheet_site"), shops)


def parse_price_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw sheet price and its euro amount; NULL when the text has no known form."""
    prices = t.sheets_raw(spark, folder).where(F.col("price").isNotNull()).select("price").distinct()
    return prices.select("price", price_amount(F.col("price")).alias("amount"))


def approx_distinct_offer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop: exact offer count and an estimate of its distinct (barcode, SKU) keys.

    A HyperLogLog++ sketch per shop merges map-side, so the estimate costs one small shuffle
    however many offers a shop has. A NULL barcode or SKU counts as a value of its own.
    """
    rows = _shop_sheet_rows(spark, folder)
    key = F.struct(F.lower(strip_space(F.col("ean"))).alias("e"),
                   F.lower(strip_space(F.col("sku"))).alias("s"))
    return rows.groupBy("site").agg(F.count(F.lit(1)).alias("offers"),
                                    F.approx_count_distinct(key, DISTINCT_RSD).alias("distinct_keys"))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop: readable prices, and estimated median and 90th-percentile prices."""
    rows = _shop_sheet_rows(spark, folder).select("site", price_amount(F.col("price")).alias("amount"))
    q_ = F.percentile_approx("amount", [0.5, 0.9], QUANTILE_ACCURACY)
    return (rows.where(F.col("amount").isNotNull())
            .groupBy("site").agg(F.count(F.lit(1)).alias("n"), q_.alias("q"))
            .select("site", "n", F.col("q")[0].cast("decimal(12,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(12,2)").alias("p90")))


def cross_shop_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog barcode offered in the sheets: shops, offers, lowest and highest price."""
    cat = t.clean_catalog(t.catalog_raw(spark, folder))
    eans = cat.where(F.col("ean").isNotNull()).select("ean").distinct()
    rows = (t.sheets_raw(spark, folder)
            .select(strip_space(F.col("ean")).alias("ean"), "site",
                    price_amount(F.col("price")).alias("amount"))
            .where(F.col("amount").isNotNull()))
    return (rows.join(eans, "ean", "left_semi").groupBy("ean")
            .agg(F.count_distinct("site").alias("shops"), F.count(F.lit(1)).alias("offers"),
                 F.min("amount").alias("min_price"), F.max("amount").alias("max_price")))


_AMOUNT = r"""
  CASE WHEN regexp_matches(t, '^([0-9]{1,3}(\.[0-9]{3})+|[0-9]+),-$')
         THEN CAST(replace(regexp_extract(t, '^(.*),-$', 1), '.', '') AS DECIMAL(12,2))
       WHEN regexp_matches(t, '^([0-9]{1,3}(\.[0-9]{3})+|[0-9]+),[0-9]+$')
         THEN CAST(replace(regexp_extract(t, '^(.*),', 1), '.', '') || '.' ||
                   regexp_extract(t, ',([0-9]+)$', 1) AS DECIMAL(12,2))
       WHEN regexp_matches(t, '^[0-9]+\.[0-9]+$') THEN CAST(t AS DECIMAL(12,2))
  END"""


def _price_text(x: str) -> str:
    return q.strip(f"regexp_replace({q.strip(x)}, '^€', '')")


PARSE_PRICE_TEXT_SQL = f"""
WITH p AS (SELECT DISTINCT price FROM result_sheet_rows WHERE price IS NOT NULL),
t AS (SELECT price, {_price_text('price')} AS t FROM p)
SELECT price, {_AMOUNT} AS amount FROM t
"""

CROSS_SHOP_PRICE_SPREAD_SQL = f"""
WITH cat AS (SELECT DISTINCT {q.clean('product_ean')} AS ean FROM product_catalog),
r AS (SELECT {q.strip('ean')} AS ean, site, {_price_text('price')} AS t FROM result_sheet_rows),
a AS (SELECT ean, site, {_AMOUNT} AS amount FROM r)
SELECT ean, count(DISTINCT site) AS shops, count(*) AS offers, min(amount) AS min_price,
       max(amount) AS max_price
FROM a WHERE amount IS NOT NULL AND ean IN (SELECT ean FROM cat WHERE ean IS NOT NULL)
GROUP BY ean
"""
