"""Catalog jobs: cleaning, SKU keys, the per-shop delta, search terms and catalog checks.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; ``*_SQL`` constants state the same
results in DuckDB SQL over the tables registered as views.
"""

from __future__ import annotations

import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.cells import clean_cell, strip_space
from offerlens.functions.keys import catalog_sku_key, offer_sku_key, offer_sku_status
from offerlens.functions.text import company_label as company_label_of
from offerlens.functions.text import ean13_valid, normalize_space
from offerlens.functions.urls import search_url
from offerlens.operators.delta import catalog_delta as delta_of
from offerlens.operators.delta import new_rows as rows_per_shop
from offerlens.operators.delta import search_terms, searched_catalog, with_catalog_keys
from offerlens.plans import sql_rules as q
from offerlens.session import cut_lineage, spread
from offerlens.sources import tables as t


def _keyed_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return spread(t.clean_catalog(t.catalog_raw(spark, folder))).withColumn("sku_key", catalog_sku_key(F.col("sku")))


def shop_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Per-shop delta with catalog keys: ``site, row_pos, ean, sku, name, sku_key, catalog_key``."""
    shops = t.profiles(spark, folder)
    arch = t.clean_archive(t.archive_raw(spark, folder))
    return with_catalog_keys(delta_of(_keyed_catalog(spark, folder), arch, shops, carry=("sku_key",)), shops)


def written_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog with SKU keys and, per row, the shops that were ``searched`` for it, written once.

    It says the same as `written_delta` in one row per catalog row instead of one per shop and row.
    """
    arch = t.clean_archive(t.archive_raw(spark, folder))
    return cut_lineage(searched_catalog(_keyed_catalog(spark, folder), arch, carry=("sku_key",)))


def written_delta(spark: SparkSession, folder: str, catalog: DataFrame | None = None) -> DataFrame:
    """``shop_delta`` written once to the checkpoint folder, for jobs that read it several times.

    Matching reads the delta once per rule and once more to join pairs back to catalog rows;
    without the write each read would recompute the archive lookups and the per-shop explode.
    A job that already has the `written_catalog` gives it, and only the explode is left to do.
    """
    if catalog is None:
        return cut_lineage(shop_delta(spark, folder))
    shops = t.profiles(spark, folder)
    return with_catalog_keys(rows_per_shop(catalog, shops, carry=("sku_key",)), shops)


def clean_catalog_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog cells as the text barcode, SKU and name that the delta and matching use."""
    return t.clean_catalog(t.catalog_raw(spark, folder))


CLEAN_CATALOG_IDS_SQL = f"""
SELECT row_pos, {q.clean('product_ean')} AS ean, {q.clean('sku')} AS sku,
       {q.clean_name('product_name')} AS name
FROM product_catalog
"""


def catalog_sku_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalog SKU's segment key (``sku_key``) and the whole-SKU key of ``whole`` shops."""
    cat = t.clean_catalog(t.catalog_raw(spark, folder)).where(F.col("sku").isNotNull())
    return cat.select("row_pos", "sku", catalog_sku_key(F.col("sku")).alias("sku_key"),
                      F.col("sku").alias("whole_key"))


CATALOG_SKU_KEYS_SQL = f"""
WITH c AS (SELECT row_pos, {q.clean('sku')} AS sku FROM product_catalog)
SELECT row_pos, sku, {q.catalog_key('sku')} AS sku_key, sku AS whole_key FROM c
WHERE sku IS NOT NULL
"""


def offer_sku_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Status and offer key (weak length 4, and 3 as ``key_n3``) of every distinct sheet SKU."""
    skus = t.sheets_raw(spark, folder).select(strip_space(F.col("sku")).alias("sku")).distinct()
    ok = F.col("sku")
    return skus.select("sku", offer_sku_status(ok).alias("status"),
                       offer_sku_key(ok, 4).alias("sku_key"), offer_sku_key(ok, 3).alias("key_n3"))


OFFER_SKU_KEYS_SQL = f"""
WITH s AS (SELECT DISTINCT {q.strip('sku')} AS sku FROM result_sheet_rows)
SELECT sku, {q.offer_status('sku')} AS status, {q.offer_key('sku', 4)} AS sku_key,
       {q.offer_key('sku', 3)} AS key_n3
FROM s
"""


def catalog_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop, the catalog rows not yet searched there (per-column absence from its archive)."""
    return shop_delta(spark, folder).select("site", "row_pos")


CATALOG_DELTA_SQL = f"""
WITH {q.DELTA_CTES}
SELECT site, row_pos FROM delta
"""


def read_site_archive(spark: SparkSession, folder: str, site: str | None = None) -> DataFrame:
    """One shop's archive of already-searched products, cleaned like the catalog; every shop's
    archive when no ``site`` is given. Repeated rows stay.

    The filter on ``site`` (exact, case-sensitive) is pushed into the scan, so an archive stored
    partitioned by shop is read for that shop only.
    """
    arch = t.archive_raw(spark, folder)
    if site is not None:
        arch = arch.where(F.col("site") == site)
    return arch.select("site", clean_cell(F.col("ean")).alias("ean"),
                       clean_cell(F.col("sku")).alias("sku"), clean_cell(F.col("name")).alias("name"))


READ_SITE_ARCHIVE_SQL = f"""
SELECT site, {q.clean('ean')} AS ean, {q.clean('sku')} AS sku, {q.clean('name')} AS name
FROM search_archive
"""


def search_terms_from_delta(spark: SparkSession, folder: str) -> DataFrame:
    """What each search-driven shop must be searched for: name, barcode and/or catalog key."""
    shops = t.profiles(spark, folder)
    return search_terms(shop_delta(spark, folder), shops)


SEARCH_TERMS_CTE = """
terms AS (
  SELECT d.site, d.row_pos, f.field, f.term
  FROM delta d JOIN shop_profiles s USING (site),
       (VALUES ('name'), ('ean'), ('sku')) f0(field0),
       LATERAL (SELECT f0.field0 AS field,
                       CASE f0.field0 WHEN 'name' THEN d.name WHEN 'ean' THEN d.ean
                                      ELSE d.catalog_key END AS term) f
  WHERE starts_with(s.discovery, 'search')
    AND ((f.field = 'name' AND s.discovery IN ('search_all', 'search_name'))
      OR (f.field = 'ean' AND s.discovery = 'search_all')
      OR (f.field = 'sku' AND s.discovery IN ('search_all', 'search_sku'))))
"""

SEARCH_TERMS_FROM_DELTA_SQL = f"""
WITH {q.DELTA_CTES}, {SEARCH_TERMS_CTE}
SELECT site, row_pos, field, term FROM terms
WHERE term IS NOT NULL AND {q.strip('term')} <> ''
"""


def search_request_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct search URLs per shop, and how many term rows produced each."""
    shops = t.profiles(spark, folder).select("site", "term_separator", "search_template")
    terms = search_terms_from_delta(spark, folder).join(shops, "site")
    url = search_url(F.col("term"), F.col("term_separator"), F.col("search_template"))
    return terms.groupBy("site", url.alias("url")).agg(F.count(F.lit(1)).alias("terms"))


# Terms split on runs of white space (ASCII white space, vertical tab included, and Unicode
# separators), empty pieces dropped, each piece percent-encoded, joined by the shop's separator
# (through a space, which no encoded piece contains).
SEARCH_REQUEST_URLS_SQL = f"""
WITH {q.DELTA_CTES}, {SEARCH_TERMS_CTE},
t AS (SELECT site, term FROM terms WHERE term IS NOT NULL AND {q.strip('term')} <> ''),
u AS (SELECT t.site, replace(s.search_template, '{{term}}', replace(array_to_string(list_transform(
        list_filter(regexp_split_to_array(t.term, '[\\s\\x0B\\pZ]+'), lambda x: x <> ''),
        lambda x: url_encode(x)), ' '), ' ', s.term_separator)) AS url
      FROM t JOIN shop_profiles s USING (site))
SELECT site, url, count(*) AS terms FROM u GROUP BY site, url
"""


def company_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each shop's company label: its address without ``https://www.``."""
    shops = t.profiles(spark, folder)
    return shops.select("site", company_label_of(F.col("base_url")).alias("label"))


COMPANY_LABEL_SQL = """
SELECT site, CASE WHEN starts_with(base_url, 'https://www.') THEN substr(base_url, 13)
                  ELSE base_url END AS label
FROM shop_profiles
"""


def split_offer_eans(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct pipe-joined barcode field and its pieces, numbered from 1."""
    eans = (t.sheets_raw(spark, folder).select(strip_space(F.col("ean")).alias("ean"))
            .where(F.col("ean").isNotNull() & (F.col("ean") != "")).distinct())
    pieces = F.transform(F.split(F.col("ean"), r"\|"), lambda s: strip_space(s))
    return (eans.select("ean", F.posexplode(pieces).alias("i", "part"))
            .where(F.col("part") != "")
            .select("ean", (F.col("i") + 1).cast("int").alias("part_pos"), "part"))


SPLIT_OFFER_EANS_SQL = f"""
WITH e AS (SELECT DISTINCT {q.strip('ean')} AS ean FROM result_sheet_rows),
p AS (SELECT ean, unnest(generate_series(1, len(string_split(ean, '|')))) AS part_pos FROM e
      WHERE ean IS NOT NULL AND ean <> '')
SELECT ean, CAST(part_pos AS INTEGER) AS part_pos, {q.strip("string_split(ean, '|')[part_pos]")} AS part
FROM p WHERE {q.strip("string_split(ean, '|')[part_pos]")} <> ''
"""


def normalize_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet names, SKUs and prices with white space collapsed as the page normalizer does."""
    rows = t.sheets_raw(spark, folder)
    return rows.select("sheet_file", "url", normalize_space(F.col("product_name")).alias("product_name"),
                       normalize_space(F.col("sku")).alias("sku"),
                       normalize_space(F.col("price")).alias("price"))


NORMALIZE_TEXT_FIELDS_SQL = """
SELECT sheet_file, url,
  coalesce(regexp_replace(regexp_replace(product_name, '[ \\t\\r\\n]+', ' ', 'g'), '^ | $', '', 'g'), '') AS product_name,
  coalesce(regexp_replace(regexp_replace(sku, '[ \\t\\r\\n]+', ' ', 'g'), '^ | $', '', 'g'), '') AS sku,
  coalesce(regexp_replace(regexp_replace(price, '[ \\t\\r\\n]+', ' ', 'g'), '^ | $', '', 'g'), '') AS price
FROM result_sheet_rows
"""


def duplicate_catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog lines repeated within one sheet file: copies and the first line number."""
    cat = t.catalog_raw(spark, folder)
    keys = ["source_file", "product_ean", "product_name", "sku"]
    return (cat.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"),
                                   F.min("row_pos").alias("first_row_pos"))
            .where(F.col("copies") > 1))


DUPLICATE_CATALOG_LINES_SQL = """
SELECT source_file, product_ean, product_name, sku, count(*) AS copies, min(row_pos) AS first_row_pos
FROM product_catalog GROUP BY ALL HAVING count(*) > 1
"""


def catalog_id_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows with spreadsheet damage to a barcode or SKU; the first problem that applies."""
    cat = t.catalog_raw(spark, folder)
    e = F.col("product_ean")
    trimmed = strip_space(e)
    sku_t = strip_space(F.col("sku"))
    problem = (F.when(e.isNull() | (trimmed == "") | (F.lower(trimmed) == "nan"), F.lit("missing_ean"))
               .when(e.contains("E+"), F.lit("sci_notation"))
               .when(e.endswith(".0"), F.lit("float_suffix"))
               .when(e != trimmed, F.lit("padded"))
               .when(e.rlike(r"^[0-9]{12}$"), F.lit("short_ean"))
               .when(e.rlike(r"^[0-9]{13}$") & ~ean13_valid(e), F.lit("bad_checksum"))
               .when(F.col("sku").isNull() | (sku_t == ""), F.lit("missing_sku")))
    return cat.select("row_pos", problem.alias("problem")).where(F.col("problem").isNotNull())


_E = "product_ean"
_EAN13_CHECK = (f"(10 - list_sum(list_transform(range(1, 13), lambda i: CAST(substr({_E}, i, 1) AS INT)"
                f" * CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END)) % 10) % 10 = CAST(substr({_E}, 13, 1) AS INT)")

CATALOG_ID_ANOMALIES_SQL = f"""
SELECT row_pos, problem FROM (
  SELECT row_pos, CASE
    WHEN {_E} IS NULL OR {q.strip(_E)} = '' OR lower({q.strip(_E)}) = 'nan' THEN 'missing_ean'
    WHEN contains({_E}, 'E+') THEN 'sci_notation'
    WHEN ends_with({_E}, '.0') THEN 'float_suffix'
    WHEN {_E} <> {q.strip(_E)} THEN 'padded'
    WHEN regexp_full_match({_E}, '[0-9]{{12}}') THEN 'short_ean'
    WHEN regexp_full_match({_E}, '[0-9]{{13}}') AND NOT ({_EAN13_CHECK}) THEN 'bad_checksum'
    WHEN sku IS NULL OR {q.strip('sku')} = '' THEN 'missing_sku'
  END AS problem
  FROM product_catalog)
WHERE problem IS NOT NULL
"""


def archive_coverage_by_shop(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop: archive rows, catalog rows, new (delta) rows, and archive rows for products no
    longer in the catalog (barcode, SKU and name all absent from the cleaned catalog)."""
    shops = t.profiles(spark, folder).select("site")
    cat = t.clean_catalog(t.catalog_raw(spark, folder))
    arch = t.clean_archive(t.archive_raw(spark, folder))
    n_catalog = cat.select(F.count(F.lit(1))).scalar()
    archive_rows = arch.groupBy("site").agg(F.count(F.lit(1)).alias("archive_rows"))
    new_rows = catalog_delta(spark, folder).groupBy("site").agg(F.count(F.lit(1)).alias("new_rows"))
    stale = arch
    for col in ("ean", "sku", "name"):
        listed = cat.where(F.col(col).isNotNull()).select(F.col(col).alias(f"_{col}")).distinct()
        stale = stale.join(listed, stale[col] == listed[f"_{col}"], "left_anti")
    stale_rows = stale.groupBy("site").agg(F.count(F.lit(1)).alias("stale_archive_rows"))
    return (shops.join(archive_rows, "site", "left").join(new_rows, "site", "left")
            .join(stale_rows, "site", "left")
            .select("site", F.coalesce("archive_rows", F.lit(0)).alias("archive_rows"),
                    n_catalog.alias("catalog_rows"), F.coalesce("new_rows", F.lit(0)).alias("new_rows"),
                    F.coalesce("stale_archive_rows", F.lit(0)).alias("stale_archive_rows")))


ARCHIVE_COVERAGE_BY_SHOP_SQL = f"""
WITH {q.DELTA_CTES}
SELECT s.site,
  (SELECT count(*) FROM arch a WHERE a.site = s.site) AS archive_rows,
  (SELECT count(*) FROM cat) AS catalog_rows,
  (SELECT count(*) FROM delta d WHERE d.site = s.site) AS new_rows,
  (SELECT count(*) FROM arch a WHERE a.site = s.site
     AND NOT EXISTS (SELECT 1 FROM cat c WHERE c.ean = a.ean)
     AND NOT EXISTS (SELECT 1 FROM cat c WHERE c.sku = a.sku)
     AND NOT EXISTS (SELECT 1 FROM cat c WHERE c.name = a.name)) AS stale_archive_rows
FROM shop_profiles s
"""


log = logging.getLogger(__name__)

# Declared all-text layout of the catalog sheet exports: cells are never inferred as numbers,
# so leading zeros and long barcodes survive as written.
CATALOG_CELLS = "row_pos bigint, source_file string, product_ean string, product_name string, sku string"
# Columns a sheet export must carry to be ingested: barcode, name and SKU.
REQUIRED_CELLS = ("product_ean", "product_name", "sku")


def read_catalog_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """All catalog sheet exports as one typed catalog: every cell text, file and line kept.

    The export is read with the declared all-text layout. A file whose header lacks the barcode,
    name or SKU column is left out with a warning; it is an error when no file remains. Only
    headers are read for this, and a catalog has few files.
    """
    path = f"{folder.rstrip('/')}/{t.CATALOG}.parquet"
    good = []
    for file in map(unquote, spark.read.parquet(path).inputFiles()):
        missing = set(REQUIRED_CELLS) - set(spark.read.parquet(file).columns)
        if missing:
            log.warning("catalog file %s is left out: no column %s", file, ", ".join(sorted(missing)))
        else:
            good.append(file)
    if not good:
        raise ValueError(f"no file of {path} has the columns {', '.join(REQUIRED_CELLS)}")
    rows = spark.read.schema(CATALOG_CELLS).parquet(*good)
    return rows.select("row_pos", "source_file", clean_cell(F.col("product_ean")).alias("ean"),
                       clean_cell(F.col("sku")).alias("sku"),
                       t.clean_name(F.col("product_name")).alias("name"))


READ_CATALOG_SHEETS_SQL = f"""
SELECT row_pos, source_file, {q.clean('product_ean')} AS ean, {q.clean('sku')} AS sku,
       {q.clean_name('product_name')} AS name
FROM product_catalog
"""
