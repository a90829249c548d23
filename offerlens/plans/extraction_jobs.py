"""Extraction jobs over stored HTML pages: gates, spec values, meta values and offers by layout.

Pages are filtered by shop and selected down to ``page_id, site, body`` (plus the shop's layout)
before any Python runs; copies of a page are removed after extraction, on the small extracted rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.text import price_amount
from offerlens.functions.urls import canonical_url, may_be_product_page
from offerlens.operators import extract as ex
from offerlens.plans.catalog_jobs import shop_delta
from offerlens.session import run_folder
from offerlens.sources import pages as pg
from offerlens.sources import tables as t


def shop_pages(spark: SparkSession, folder: str, shop_filter=None, page_filter=None,
               shop_cols: tuple = ("layout",)) -> DataFrame:
    """Usable fetches ``page_id, site, url, body`` joined to the selected shop columns."""
    shops = t.profiles(spark, folder)
    if shop_filter is not None:
        shops = shops.where(shop_filter)
    pages = pg.usable_fetches(t.pages_raw(spark, folder), "page_id", "site", "url", "body")
    if page_filter is not None:
        pages = pages.where(page_filter)
    return pages.join(shops.select("site", *shop_cols), "site")


def product_page_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each usable page is a product page by its shop's gate."""
    pages = shop_pages(spark, folder).select("page_id", "site", "layout", "body")
    return ex.extract(pages, ex.gate_rows, ex.GATE_SCHEMA).dropDuplicates(["page_id"])


def page_extraction_errors(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Pages that cannot yield an offer, with the first reason that applies; written to a
    quarantine folder beside the offers and read back."""
    shops = t.profiles(spark, folder).select("site", "layout")
    pages = (t.pages_raw(spark, folder).select("page_id", "site", "http_status", "body")
             .join(shops, "site"))
    errors = ex.extract(pages, ex.error_rows, ex.ERROR_SCHEMA).dropDuplicates(["page_id"])
    target = out or run_folder(spark, "quarantine")
    errors.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Bodies that can hold a labeled pair (case-insensitive); other pages are skipped on the JVM.
_PAIR_MARKUP = r"(?i)<(th|dt|div|td)[\s>]"
_META_MARKUP = r"(?i)<meta|<button|itemprop"


def labeled_spec_values(spark: SparkSession, folder: str) -> DataFrame:
    """Label and value pairs of spec tables and lists, per page in document order."""
    pages = (pg.usable_fetches(t.pages_raw(spark, folder), "page_id", "body")
             .where(F.col("body").rlike(_PAIR_MARKUP)))
    return ex.extract(pages, ex.pair_rows, ex.PAIR_SCHEMA).dropDuplicates(["page_id", "pos"])


def meta_values(spark: SparkSession, folder: str) -> DataFrame:
    """OpenGraph, product meta, microdata and cart-button data attributes per page."""
    pages = (pg.usable_fetches(t.pages_raw(spark, folder), "page_id", "body")
             .where(F.col("body").rlike(_META_MARKUP)))
    return ex.extract(pages, ex.meta_rows, ex.META_SCHEMA).dropDuplicates(["page_id", "name"])


def _layout(*layouts):
    return F.col("layout").isin(*layouts)


def marketplace_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Offers of the marketplace layout: spec-list barcode, MPN and brand, title, fragment price."""
    pages = shop_pages(spark, folder, _layout("dl")).select("page_id", "site", "body")
    return ex.extract(pages, ex.marketplace_rows, ex.MARKETPLACE_SCHEMA).dropDuplicates(["page_id"])


def table_layout_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Offers of the four spec-table layouts, by each layout's label rules."""
    pages = shop_pages(spark, folder, _layout(*ex.TABLE_LAYOUTS)).select("page_id", "site", "layout", "body")
    return ex.extract(pages, ex.table_offer_rows, ex.MARKETPLACE_SCHEMA).dropDuplicates(["page_id"])


def attribute_layout_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Offers, with manufacturer number and PLU, of the layouts that keep them in attributes."""
    pages = shop_pages(spark, folder, _layout(*ex.ATTRIBUTE_LAYOUTS), may_be_product_page(F.col("url")))
    return ex.extract(pages.select("page_id", "site", "layout", "body"), ex.attribute_offer_rows,
                      ex.ATTRIBUTE_SCHEMA).dropDuplicates(["page_id"])


def join_price_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Marketplace listing price from its integer and cents fragments."""
    pages = shop_pages(spark, folder, _layout("dl")).select("page_id", "body")
    return ex.extract(pages, ex.price_fragment_rows, ex.PRICE_SCHEMA).dropDuplicates(["page_id"])


def join_title_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Product name from all text fragments of the first heading on PLU-layout pages."""
    pages = shop_pages(spark, folder, _layout("plu")).select("page_id", "body")
    return ex.extract(pages, ex.title_rows, ex.TITLE_SCHEMA).dropDuplicates(["page_id"])


def either_code_match(spark: SparkSession, folder: str) -> DataFrame:
    """PLU-layout pages whose manufacturer number or shop PLU equals a delta SKU of their shop."""
    rule = F.array_contains(F.col("match_rules"), "either_code")
    pages = shop_pages(spark, folder, rule).select("page_id", "site", "body")
    codes = ex.extract(pages, ex.plu_rows, ex.PLU_SCHEMA).dropDuplicates(["page_id"])
    skus = (shop_delta(spark, folder).where(F.col("sku").isNotNull())
            .select("site", F.col("sku").alias("code")).distinct().withColumn("_hit", F.lit(True)))
    by_mpn = codes.join(skus.withColumnRenamed("code", "mpn").withColumnRenamed("_hit", "_m"),
                        ["site", "mpn"], "left")
    both = by_mpn.join(skus.withColumnRenamed("code", "plu").withColumnRenamed("_hit", "_p"),
                       ["site", "plu"], "left")
    return (both.where(F.col("_m").isNotNull() | F.col("_p").isNotNull())
            .select("page_id", "site", "mpn", "plu"))


def page_offers(spark: SparkSession, folder: str, shop_filter=None, urls: DataFrame | None = None,
                form: Callable[[Column], Column] = canonical_url, copies: bool = False) -> DataFrame:
    """Offers of stored pages of the selected shops (all by default), in one pass over the bodies.

    Search results, sitemaps and home pages are left out before any page is parsed. Offers of pages outside
    ``urls`` (``site, url``), if given, are left out afterwards, so that no page body is shuffled; both sides are
    compared in ``form``. Each offer carries its fetch: ``page_id, run_seq, site, url, fetched_at, layout``.
    ``product_key`` names the products of a JSON collection page; ``mpn`` and ``plu`` are the manufacturer number
    and the shop's own code where a layout has them. ``amount`` is the price as a number, null for texts that are none.

    Pages that were delivered twice give their offers once, or each time with ``copies``. That saves a shuffle
    of all offers, for jobs whose result is the same either way: maxima, minima and distinct values.
    """
    shops = t.profiles(spark, folder).select("site", "layout", "discovery")
    pages = pg.usable_fetches(t.pages_raw(spark, folder), "page_id", "run_seq", "site", "url", "fetched_at", "body")
    pages = pages.join(shops if shop_filter is None else shops.where(shop_filter), "site").where(
        F.col("layout").startswith("json") | may_be_product_page(F.col("url")))
    rows = offer_rows(pages)
    if urls is not None:
        wanted = urls.select("site", form(F.col("url")).alias("_form")).distinct()
        rows = rows.withColumn("_form", form(F.col("url"))).join(wanted, ["site", "_form"], "left_semi").drop("_form")
    return rows if copies else without_copies(rows)


def offer_rows(pages: DataFrame) -> DataFrame:
    """`page_offers` of usable fetches that carry their shop's ``layout``, copies included."""
    rows = ex.extract(pages.select("page_id", "run_seq", "site", "url", F.col("fetched_at").cast("string").alias("fetched"),
                                   "layout", "body"), ex.page_offer_rows, ex.PAGE_OFFER_SCHEMA)
    amount = F.when(F.col("json_number"), F.col("price").try_cast("decimal(12,2)")).otherwise(price_amount(F.col("price")))
    # The amount comes first, so that it is worked out once and not in every later step that reads it.
    return (rows.withColumn("amount", amount).withColumn("fetched_at", F.col("fetched").cast(pages.schema["fetched_at"].dataType))
            .drop("fetched", "json_number"))


def without_copies(offers: DataFrame) -> DataFrame:
    """Each offer of a page once, however often the page was delivered."""
    return offers.dropDuplicates(["page_id", "product_key"])


def extract_offers_all_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Name, price, barcode, SKU and brand of every stored product page, by its shop's layout."""
    return page_offers(spark, folder).select("page_id", "site", "layout", "product_key", "product_name", "price",
                                             "ean", "sku", "brand", "mpn", "plu")
