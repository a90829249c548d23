"""Jobs over stored pages: usable responses, fetch health, URL de-duplication and JSON offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.functions.cells import strip_space
from offerlens.functions.keys import MIN_OFFER_SKU_LEN
from offerlens.functions.urls import canonical_url
from offerlens.operators import json_pages as jp
from offerlens.plans import sql_rules as q
from offerlens.session import run_folder
from offerlens.sources import pages as pg
from offerlens.sources import tables as t


def read_stored_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Usable responses, one per page, with failed and bodiless fetches set aside in a quarantine
    table beside them (``page_id, site, url, http_status``). Returns the usable pages read back."""
    target = out or run_folder(spark, "stored_pages")
    good, _ = pg.write_pages_with_quarantine(t.pages_raw(spark, folder), target)
    return spark.read.parquet(good).select(*pg.PAGE_COLUMNS)


READ_STORED_PAGES_SQL = """
SELECT DISTINCT page_id, run_seq, site, url, fetched_at, content_type, body FROM fetched_pages
WHERE http_status = 200 AND body IS NOT NULL
"""


def fetch_health(pages: DataFrame) -> DataFrame:
    """Per shop and run: rows, pages, ok / not found / failed pages, redeliveries, fetch span.

    Copies of a page are identical, so rows are first reduced to one per page (keeping only a
    status flag, never the body), then counted per shop and run.
    """
    per_page = (pages.groupBy("site", "run_seq", "page_id")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.first("http_status").alias("status"),
                     F.max(F.col("body").isNotNull().cast("int")).alias("has_body"),
                     F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch")))
    ok = (F.col("status") == 200) & (F.col("has_body") == 1)
    not_found = F.col("status") == 404
    return (per_page.groupBy("site", "run_seq")
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("pages"),
                 F.count(F.when(ok, 1)).alias("ok"), F.count(F.when(not_found, 1)).alias("not_found"),
                 F.count(F.when(~ok & ~not_found, 1)).alias("failed"),
                 (F.sum("copies") - F.count(F.lit(1))).alias("redelivered"),
                 F.min("first_fetch").alias("first_fetch"), F.max("last_fetch").alias("last_fetch")))


def fetch_health_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop and run: how many fetches succeeded, failed or were delivered twice."""
    cols = ["site", "run_seq", "page_id", "http_status", "body", "fetched_at"]
    return fetch_health(t.pages_raw(spark, folder).select(*cols))


FETCH_HEALTH_BY_SITE_SQL = """
SELECT site, run_seq, count(*) AS rows, count(DISTINCT page_id) AS pages,
  count(DISTINCT CASE WHEN http_status = 200 AND body IS NOT NULL THEN page_id END) AS ok,
  count(DISTINCT CASE WHEN http_status = 404 THEN page_id END) AS not_found,
  count(DISTINCT CASE WHEN NOT (http_status = 200 AND body IS NOT NULL) AND http_status <> 404
                      THEN page_id END) AS failed,
  count(*) - count(DISTINCT page_id) AS redelivered,
  min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM fetched_pages GROUP BY site, run_seq
"""


def canonical_url_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches grouped by (shop, run, canonical URL): first page id and number of distinct pages."""
    pages = t.pages_raw(spark, folder).select("site", "run_seq", "url", "page_id")
    return (pages.select("site", "run_seq", canonical_url(F.col("url")).alias("canonical_url"), "page_id")
            .groupBy("site", "run_seq", "canonical_url")
            .agg(F.min("page_id").alias("first_page_id"),
                 F.count_distinct("page_id").alias("fetches")))


_CANON = """lower(regexp_extract(split_part(u, '?', 1), '^([A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*)', 1))
  || substr(split_part(u, '?', 1), length(regexp_extract(split_part(u, '?', 1),
            '^([A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*)', 1)) + 1)
  || CASE WHEN contains(u, '?') THEN '?' || array_to_string(list_sort(string_split(
            substr(u, strpos(u, '?') + 1), '&')), '&') ELSE '' END"""

CANONICAL_URL_DEDUP_SQL = f"""
WITH f AS (SELECT site, run_seq, page_id, split_part(url, '#', 1) AS u FROM fetched_pages)
SELECT site, run_seq, {_CANON} AS canonical_url, min(page_id) AS first_page_id,
       count(DISTINCT page_id) AS fetches
FROM f GROUP BY ALL
"""


def _shop_pages(spark: SparkSession, folder: str, layout_col: str, values: tuple,
                extra: tuple = ()) -> DataFrame:
    """Usable fetches of shops whose ``layout_col`` is in ``values``, with shop columns."""
    shops = (t.profiles(spark, folder).where(F.col(layout_col).isin(*values))
             .select("site", "base_url", "company", "missing_marker", *extra))
    pages = pg.usable_fetches(t.pages_raw(spark, folder), "page_id", "run_seq", "site", "url",
                              "fetched_at", "body")
    return pages.join(shops, "site")


def json_offer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Offers of JSON product shops with page and shop columns, one per page."""
    pages = _shop_pages(spark, folder, "layout", ("json_product",))
    keep = ["page_id", "run_seq", "site", "company", "missing_marker", "fetched_at"]
    return jp.product_offers(pages, keep).dropDuplicates(["page_id"])


def json_product_offers(spark: SparkSession, folder: str) -> DataFrame:
    """JSON product documents flattened into one offer per page."""
    return json_offer_rows(spark, folder).select(
        "page_id", "site", "ean", "sku", "product_name", "price",
        F.col("product_url").alias("url"), "brand")


def collection_offers(spark: SparkSession, folder: str) -> DataFrame:
    """JSON collection listings flattened into one offer per listed product."""
    pages = _shop_pages(spark, folder, "layout", ("json_collection",))
    offers = jp.collection_offers(pages, ["page_id", "site"])
    return (offers.dropDuplicates(["page_id", "product_key"])
            .select("page_id", "product_key", "site", "ean", "sku", "product_name", "price", "url",
                    "brand"))


# Query string that asks a collection page for its JSON listing of up to 100 products.
LISTING_QUERY = ".html?format=json&limit=100"


def collection_next_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The next JSON collection page of each stored collection page, from its cursor."""
    pages = _shop_pages(spark, folder, "discovery", ("category",))
    cur = jp.collection_cursor(pages, ["page_id", "site", "url"]).dropDuplicates(["page_id"])
    base = F.regexp_extract(F.col("url"), r"^(.*/)", 1)
    return (cur.where(F.col("page_next").isNotNull() & (F.col("n_products") > 0))
            .select("page_id", "site",
                    F.concat(base, F.lit("page"), F.col("page_next").cast("string"),
                             F.lit(LISTING_QUERY)).alias("next_url")))


def id_status(ean: F.Column, sku: F.Column, marker: F.Column) -> list[F.Column]:
    """Store-row ids of an offer: barcode and SKU trimmed, with the shop's missing marker for
    absent values and ``Invalid`` for SKUs under 4 characters; and their statuses."""
    e, s = strip_space(ean), strip_space(sku)
    e_missing = e.isNull() | (e == "")
    s_missing = s.isNull() | (s == "")
    s_short = F.length(s) < MIN_OFFER_SKU_LEN
    return [F.when(e_missing, marker).otherwise(e).alias("barcode"),
            F.when(e_missing, "missing").otherwise("ok").alias("ean_status"),
            F.when(s_missing, marker).when(s_short, "Invalid").otherwise(s).alias("sku_input"),
            F.when(s_missing, "missing").when(s_short, "invalid").otherwise("ok").alias("sku_status")]


def offer_id_status(spark: SparkSession, folder: str) -> DataFrame:
    """Barcode and SKU of each JSON offer as a store row writes them, with their status."""
    offers = json_offer_rows(spark, folder)
    return offers.select("page_id", *id_status(F.col("ean"), F.col("sku"), F.col("missing_marker")))


def first_arrival_per_store_key(spark: SparkSession, folder: str) -> DataFrame:
    """The first observation (smallest run, then page) of each store key among JSON offers.

    The key ignores case. ``min`` over a struct ordered (run, page) is a partial aggregate, so a
    key seen on a third of all pages is still combined map-side before the shuffle.
    """
    obs = json_offer_rows(spark, folder)
    ids = id_status(F.col("ean"), F.col("sku"), F.col("missing_marker"))
    rows = obs.select("company", ids[0], ids[2], "page_id", "run_seq", "price")
    key = [F.lower("company").alias("k1"), F.lower("barcode").alias("k2"),
           F.lower("sku_input").alias("k3")]
    first = (rows.groupBy(*key)
             .agg(F.min(F.struct("run_seq", "page_id", "company", "barcode", "sku_input", "price"))
                  .alias("f")))
    return first.select(F.col("f.company").alias("company"), F.col("f.barcode").alias("barcode"),
                        F.col("f.sku_input").alias("sku"), F.col("f.page_id").alias("page_id"),
                        F.col("f.run_seq").alias("run_seq"), F.col("f.price").alias("price"))


def json_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each JSON product's price per crawl run (latest fetch in the run) and whether it changed
    since its previous run with a price.

    Reduced first to one row per (shop, product, run), so the window per product holds at most
    one row per run.
    """
    offers = json_offer_rows(spark, folder).select(
        "site", F.col("product_url").alias("url"), "run_seq", "fetched_at", "page_id",
        F.col("price").try_cast("decimal(12,2)").alias("price"))
    per_run = (offers.where(F.col("price").isNotNull())
               .groupBy("site", "url", "run_seq")
               .agg(F.max(F.struct("fetched_at", "page_id", "price")).alias("last")))
    w = Window.partitionBy("site", "url").orderBy("run_seq")
    prev = F.lag("last.price").over(w)
    return per_run.select("site", "url", "run_seq", F.col("last.price").alias("price"),
                          F.coalesce(prev != F.col("last.price"), F.lit(False)).alias("changed"))


# JSON product pages of JSON-product shops, one per page, with the parsed product object.
_JSON_PRODUCTS_CTE = """
jp AS (
  SELECT DISTINCT f.page_id, f.run_seq, f.site, f.fetched_at, s.company, s.missing_marker,
         json_extract(f.body, '$.product') AS prod
  FROM fetched_pages f JOIN shop_profiles s USING (site)
  WHERE s.layout = 'json_product' AND f.http_status = 200 AND f.body IS NOT NULL
    AND json_valid(f.body) AND json_type(f.body) = 'OBJECT'),
jo AS (
  SELECT page_id, run_seq, site, fetched_at, company, missing_marker,
         json_extract_string(prod, '$.ean') AS ean, json_extract_string(prod, '$.sku') AS sku,
         json_extract_string(prod, '$.fulltitle') AS product_name,
         CAST(json_extract(prod, '$.price.price') AS VARCHAR) AS price,
         json_extract_string(prod, '$.url') AS url,
         CASE WHEN json_type(prod, '$.brand') = 'OBJECT' THEN json_extract_string(prod, '$.brand.title')
              WHEN json_type(prod, '$.brand') IS NOT NULL THEN '' END AS brand
  FROM jp WHERE json_type(prod) = 'OBJECT' AND len(json_keys(prod)) > 0)
"""

JSON_PRODUCT_OFFERS_SQL = f"""
WITH {_JSON_PRODUCTS_CTE}
SELECT page_id, site, ean, sku, product_name, price, url, brand FROM jo
"""

_IDS = f"""
ids AS (
  SELECT *, {q.strip('ean')} AS e, {q.strip('sku')} AS s FROM jo),
obs AS (
  SELECT page_id, run_seq, company, price, fetched_at, site, url,
         CASE WHEN e IS NULL OR e = '' THEN missing_marker ELSE e END AS barcode,
         CASE WHEN e IS NULL OR e = '' THEN 'missing' ELSE 'ok' END AS ean_status,
         CASE WHEN s IS NULL OR s = '' THEN missing_marker WHEN length(s) < 4 THEN 'Invalid'
              ELSE s END AS sku_input,
         CASE WHEN s IS NULL OR s = '' THEN 'missing' WHEN length(s) < 4 THEN 'invalid'
              ELSE 'ok' END AS sku_status
  FROM ids)
"""

OFFER_ID_STATUS_SQL = f"""
WITH {_JSON_PRODUCTS_CTE}, {_IDS}
SELECT page_id, barcode, ean_status, sku_input, sku_status FROM obs
"""

FIRST_ARRIVAL_PER_STORE_KEY_SQL = f"""
WITH {_JSON_PRODUCTS_CTE}, {_IDS}
SELECT company, barcode, sku_input AS sku, page_id, run_seq, price FROM (
  SELECT *, row_number() OVER (PARTITION BY lower(company), lower(barcode), lower(sku_input)
                               ORDER BY run_seq, page_id) AS rn FROM obs)
WHERE rn = 1
"""

JSON_PRICE_HISTORY_SQL = f"""
WITH {_JSON_PRODUCTS_CTE},
pr AS (SELECT site, url, run_seq, fetched_at, page_id, TRY_CAST(price AS DECIMAL(12,2)) AS price FROM jo),
last AS (SELECT site, url, run_seq, arg_max(price, (fetched_at, page_id)) AS price
         FROM pr WHERE price IS NOT NULL GROUP BY site, url, run_seq)
SELECT site, url, run_seq, price,
       coalesce(lag(price) OVER (PARTITION BY site, url ORDER BY run_seq) <> price, false) AS changed
FROM last
"""

_COLLECTION_CTE = """
cp AS (
  SELECT DISTINCT f.page_id, f.site, f.url, json_extract(f.body, '$.collection') AS col
  FROM fetched_pages f JOIN shop_profiles s USING (site)
  WHERE s.{sel} AND f.http_status = 200 AND f.body IS NOT NULL AND json_valid(f.body)
    AND json_type(f.body) = 'OBJECT' AND json_type(f.body, '$.collection') = 'OBJECT')
"""

COLLECTION_OFFERS_SQL = f"""
WITH {_COLLECTION_CTE.format(sel="layout = 'json_collection'")},
e AS (SELECT page_id, site,
             unnest(map_entries(CAST(json_extract(col, '$.products') AS MAP(VARCHAR, JSON)))) AS kv
      FROM cp WHERE json_type(col, '$.products') = 'OBJECT'),
v AS (SELECT page_id, site, kv.key AS k, kv.value AS p FROM e)
SELECT page_id, k AS product_key, site, json_extract_string(p, '$.ean') AS ean,
       json_extract_string(p, '$.sku') AS sku, json_extract_string(p, '$.title') AS product_name,
       CAST(json_extract(p, '$.price.price') AS VARCHAR) AS price, json_extract_string(p, '$.url') AS url,
       CASE WHEN json_type(p, '$.brand') = 'OBJECT' THEN json_extract_string(p, '$.brand.title')
            WHEN json_type(p, '$.brand') IS NOT NULL THEN '' END AS brand
FROM v
"""

COLLECTION_NEXT_PAGES_SQL = f"""
WITH {_COLLECTION_CTE.format(sel="discovery = 'category'")}
SELECT page_id, site,
       regexp_extract(url, '^(.*/)', 1) || 'page' || CAST(CAST(json_extract(col, '$.page_next') AS DOUBLE) AS BIGINT)
         || '{LISTING_QUERY}' AS next_url
FROM cp
WHERE json_type(col, '$.page_next') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  AND CAST(json_extract(col, '$.page_next') AS DOUBLE) = floor(CAST(json_extract(col, '$.page_next') AS DOUBLE))
  AND json_type(col, '$.products') = 'OBJECT' AND len(json_keys(json_extract(col, '$.products'))) > 0
"""
