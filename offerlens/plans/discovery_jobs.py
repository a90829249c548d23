"""URL discovery over stored pages: sitemaps, listings, pagination, menus and reachability."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions.urls import SEARCH_PATH, canonical_url, drop_fragment
from offerlens.operators import extract as ex
from offerlens.operators.discovery import reachable_listings
from offerlens.plans.catalog_jobs import search_request_urls
from offerlens.plans.extraction_jobs import shop_pages
from offerlens.plans.page_jobs import LISTING_QUERY, collection_next_pages
from offerlens.session import cut_lineage, run_folder
from offerlens.sources import pages as pg
from offerlens.sources import tables as t

# A numbered result page carries a page parameter; first-level listings do not.
PAGE_PARAM = r"[?&]p="

# Query string that asks a product page for its JSON document.
JSON_QUERY = "?format=json"


def _sitemap_pages(spark: SparkSession, folder: str, discovery: str) -> DataFrame:
    """Usable fetches of a shop's own sitemap addresses, for shops with ``discovery``."""
    maps = (t.profiles(spark, folder).where(F.col("discovery") == discovery)
            .select("site", F.explode("sitemap_urls").alias("url")))
    pages = pg.usable_fetches(t.pages_raw(spark, folder), "page_id", "site", "url", "body")
    return pages.join(maps, ["site", "url"], "left_semi")


def sitemap_locs(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, site, pos, url, well_formed`` for every ``loc`` of every stored sitemap, once
    per page (copies removed). A malformed sitemap gives one row with ``well_formed`` false."""
    pages = _sitemap_pages(spark, folder, "sitemap").select("page_id", "site", "body")

    def rows(row):
        out = ex.sitemap_rows(row)
        return [(pid, site, i, url, ok) for i, (pid, site, url, ok) in enumerate(out)]

    schema = "page_id long, site string, pos int, url string, well_formed boolean"
    return ex.extract(pages, rows, schema).dropDuplicates(["page_id", "pos"])


def is_product_url(url):
    return url.contains(".html") | url.contains("/product")


def sitemap_product_urls(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Product URLs of stored XML sitemaps, with how often they are listed.

    Sitemaps that are not well-formed XML yield nothing; their page ids are written to a
    quarantine folder. The parsed locs are materialized once so that the quarantine write and the
    result do not parse twice.
    """
    locs = cut_lineage(sitemap_locs(spark, folder))
    bad = locs.where(~F.col("well_formed")).select("page_id", "site")
    bad.write.mode("overwrite").parquet(quarantine or run_folder(spark, "sitemap_quarantine"))
    return (locs.where("well_formed").groupBy("site", "url")
            .agg(F.count(F.lit(1)).alias("listed"))
            .withColumn("is_product", is_product_url(F.col("url"))))


def rendered_sitemap_urls(spark: SparkSession, folder: str) -> DataFrame:
    """URLs shown as span text in browser-rendered sitemaps, with how often they appear."""
    pages = _sitemap_pages(spark, folder, "rendered_sitemap").select("page_id", "site", "body")

    def rows(row):
        return [(pid, site, i, url) for i, (pid, site, url) in enumerate(ex.span_url_rows(row))]

    spans = ex.extract(pages, rows, "page_id long, site string, pos int, url string")
    return (spans.dropDuplicates(["page_id", "pos"]).groupBy("site", "url")
            .agg(F.count(F.lit(1)).alias("listed")))


def listing_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored listing page: product links, next link and numbered links (absolute)."""
    search = F.col("discovery").startswith("search")
    pages = shop_pages(spark, folder, search, F.col("url").contains(SEARCH_PATH),
                       shop_cols=("base_url", "layout"))

    def rows(row):
        return [(*facts, row["url"], row["layout"]) for facts in ex.listing_rows(row)]

    return ex.extract(pages.select("page_id", "site", "url", "base_url", "layout", "body"), rows,
                      f"{ex.LISTING_SCHEMA}, url string, layout string").where("page_id IS NOT NULL").dropDuplicates(["page_id"])


def listing_product_links(spark: SparkSession, folder: str) -> DataFrame:
    """Product links of stored search-result pages, absolute, numbered from 1 per page."""
    facts = listing_facts(spark, folder)
    return (facts.select("page_id", "site", F.posexplode("links").alias("i", "url"))
            .select("page_id", "site", (F.col("i") + 1).cast("int").alias("pos"), "url"))


def listing_next_links(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing page's next-page link, and whether the page listed products."""
    facts = listing_facts(spark, folder)
    return facts.where("has_next").select("page_id", "site", "next_url",
                                          (F.size("links") > 0).alias("has_products"))


def _numbered(facts: DataFrame) -> DataFrame:
    """``site, page_id, url`` of the numbered links on first-level listings."""
    first_level = facts.where((F.col("layout") == "th_maker") & ~F.col("url").rlike(PAGE_PARAM))
    return first_level.select("site", "page_id", F.explode("numbered").alias("url"))


def numbered_listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered result-page links of first-level listing pages of numbered-pagination shops,
    one level deep, with the number of listing pages linking to each."""
    return (_numbered(listing_facts(spark, folder))
            .groupBy("site", "url").agg(F.count_distinct("page_id").alias("source_pages")))


def outstanding_crawl_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every URL still to fetch, with the first reason that applies.

    ``retry``: fetched, but never with a usable answer, and not gone (404) at last. Never fetched:
    ``search`` for searches of new products, ``listing`` for further listing pages, ``page`` for product
    pages that listings or sitemaps name. URLs are compared in their canonical form, within their shop.
    The state of a URL is an aggregate over its fetches and reads no page body; only listings, menus and
    sitemaps are parsed.
    """
    facts = cut_lineage(listing_facts(spark, folder))
    shops = t.profiles(spark, folder).select("site", "layout")
    links = (facts.select("site", F.explode("links").alias("url"))
             .unionByName(sitemap_product_urls(spark, folder).select("site", "url"))
             .unionByName(rendered_sitemap_urls(spark, folder).select("site", "url")).join(shops, "site"))
    as_json = F.concat(drop_fragment(F.col("url")), F.lit(JSON_QUERY))
    pages = links.select("site", F.when(F.col("layout") == "json_product", as_json).otherwise(F.col("url")).alias("url"))
    listings = (facts.select("site", F.col("next_url").alias("url"))
                .unionByName(collection_next_pages(spark, folder).select("site", F.col("next_url").alias("url")))
                .unionByName(_numbered(facts).select("site", "url"))
                .unionByName(category_listing_urls(spark, folder).select("site", "url")))
    searches = search_request_urls(spark, folder).select("site", "url")
    found = reduce(DataFrame.unionByName, (urls.where("url <> ''").withColumn("rank", F.lit(rank))
                                           for rank, urls in enumerate((searches, listings, pages))))
    found = found.groupBy("site", canonical_url(F.col("url")).alias("url")).agg(F.min("rank").alias("rank"))
    fetched = t.pages_raw(spark, folder).groupBy("site", canonical_url(F.col("url")).alias("url")).agg(
        F.max(pg.is_usable()).alias("usable"), F.max(F.struct("fetched_at", "page_id", "http_status")).alias("last"))
    reasons = F.array(*map(F.lit, ("search", "listing", "page")))
    reason = F.when(F.col("usable").isNull(), F.get(reasons, F.col("rank"))).otherwise(F.lit("retry"))
    return (found.join(fetched, ["site", "url"], "full")
            .where("usable IS NULL OR (NOT usable AND last.http_status <> 404)").select("site", "url", reason.alias("reason")))


def category_listing_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Shop menu links turned into page-1 URLs of their JSON collection listings."""
    category = F.col("discovery") == "category"
    pages = shop_pages(spark, folder, category, shop_cols=("base_url",))
    home = pages.where(F.col("url") == F.concat(F.col("base_url"), F.lit("/"))).select("site", "body")
    links = ex.extract(home, ex.menu_rows, ex.MENU_SCHEMA).distinct()
    return links.select("site", F.concat("href", F.lit("page1" + LISTING_QUERY)).alias("url"),
                        F.col("href").alias("base_url_of_listing")).dropDuplicates(["site", "url"])


def resolve_requested_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Sitemap product URLs paired with their latest stored page; the rest are still to fetch."""
    requests = (sitemap_product_urls(spark, folder).where("is_product").select("site", "url")
                .withColumn("_u", drop_fragment(F.col("url"))))
    pages = (pg.usable_fetches(t.pages_raw(spark, folder), "site", "url", "page_id")
             .select("site", drop_fragment(F.col("url")).alias("_u"), "page_id")
             .groupBy("site", "_u").agg(F.max("page_id").alias("page_id")))
    return (requests.join(pages, ["site", "_u"], "left")
            .select("site", "url", "page_id", F.col("page_id").isNull().alias("pending")))


# `reachable_product_pages` follows pagination at most this many listings deep from a search seed.
MAX_LISTING_DEPTH = 50


def searched_product_pages(spark: SparkSession, folder: str, max_depth: int | None = None) -> DataFrame:
    """Product URLs reachable from search seeds through stored pagination, with their depth and
    whether a usable page is stored for them. Pagination is followed to its end, or at most
    ``max_depth`` listings deep."""
    facts = cut_lineage(listing_facts(spark, folder).withColumn("curl", canonical_url(F.col("url"))))
    seeds = search_request_urls(spark, folder).select("site", canonical_url(F.col("url")).alias("curl"))
    next_edges = (facts.where(F.col("next_url").isNotNull())
                  .select("site", "curl", canonical_url(F.col("next_url")).alias("dst")))
    numbered_edges = (facts.where((F.col("layout") == "th_maker") & ~F.col("url").rlike(PAGE_PARAM))
                      .select("site", "curl", F.explode("numbered").alias("dst"))
                      .select("site", "curl", canonical_url(F.col("dst")).alias("dst")))
    stored = facts.select("site", "curl").distinct()
    reached = reachable_listings(seeds, stored, next_edges.unionByName(numbered_edges),
                                 max_depth)
    links = facts.select("site", "curl", F.explode("links").alias("url"))
    product_depth = (links.join(reached, ["site", "curl"])
                     .groupBy("site", "url").agg(F.min("depth").cast("int").alias("depth")))
    usable = (pg.usable_fetches(t.pages_raw(spark, folder), "site", "url")
              .select("site", canonical_url(F.col("url")).alias("_c")).distinct()
              .withColumn("stored", F.lit(True)))
    return (product_depth.withColumn("_c", canonical_url(F.col("url")))
            .join(usable, ["site", "_c"], "left")
            .select("site", "url", "depth", F.coalesce("stored", F.lit(False)).alias("stored")))


def reachable_product_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Product URLs at most ``MAX_LISTING_DEPTH`` listings away from a search seed."""
    return searched_product_pages(spark, folder, MAX_LISTING_DEPTH)
