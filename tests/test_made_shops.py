"""Jobs over a few shops and pages made up here, with the expected rows written by hand."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

import pytest

from offerlens.plans import discovery_jobs as dj
from offerlens.plans import extraction_jobs as ej

CATALOG = "row_pos long, source_file string, product_ean string, product_name string, sku string"
ARCHIVE = "site string, ean string, sku string, name string"
SHOPS = ("site string, base_url string, company string, layout string, discovery string, term_separator string, "
         "search_template string, sitemap_urls array<string>, catalog_sku_rule string, offer_weak_len int, "
         "missing_marker string, match_rules array<string>, dedup_urls boolean, page_size int")
PAGES = ("page_id long, run_seq long, site string, url string, fetched_at timestamp, http_status int, "
         "content_type string, body string")
STORE = ("id long, company string, barcode_input string, sku_input string, product_name string, price string, "
         "brand string, sku_match string, barcode_match string")

EEND, BOOT = "8712345678906", "4006381333931"
CONTAINS = ["sku_contains", "ean_contains"]


def _shop(site, layout, discovery, rules, sitemaps=None):
    search = discovery.startswith("search")
    base = f"https://www.{site}.example"
    return (site, base, site.capitalize(), layout, discovery, "+" if search else None,
            base + "/zoeken?q={term}" if search else None, [f"{base}/{s}" for s in sitemaps] if sitemaps else None,
            "whole", 4, "Empty!", rules, True, 36)


def _listing(products=(), following=None, numbered=()):
    links = "".join(f'<li><a href="{href}">x</a></li>' for href in products)
    more = "".join(f'<a href="{href}">n</a>' for href in numbered)
    then = f'<li class="item next"><a href="{following}">&gt;</a></li>' if following else ""
    return f'<ul class="products list">{links}</ul><ul>{then}</ul>{more}'


def _table(name, price, **cells):
    rows = "".join(f"<tr><th>{label.replace('_', ' ')}</th><td>{value}</td></tr>" for label, value in cells.items())
    return (f'<div class="product-info-main"><h1><span>{name}</span></h1><span class="price">{price}</span></div>'
            f"<table>{rows}</table>")


def _product(ean, price):
    return json.dumps({"product": {"ean": ean, "sku": "J-1", "fulltitle": "Boot", "price": {"price": price}, "brand": False}})


ODD_MARKUP = "<![foo[bar]]>"
ZOEK, KAART, JS = "https://www.zoek.example", "https://www.kaart.example", "https://www.js.example"
BODIES = [
    # A search of a shop with numbered pages: 1 leads to 2 by its next link and to 3 by its number.
    ("zoek", f"{ZOEK}/zoeken?q=Badeend", _listing(["/a.html"], "/zoeken?q=Badeend&p=2", ["/zoeken?q=Badeend&p=3"])),
    ("zoek", f"{ZOEK}/zoeken?p=2&q=Badeend", _listing(["/b.html#top"])),
    ("zoek", f"{ZOEK}/zoeken?q=Badeend&p=3", _listing([f"{ZOEK}/c.html"], "/zoeken?q=Badeend&p=4", ["/zoeken?q=Badeend&p=9"])),
    ("zoek", f"{ZOEK}/zoeken?q=Badeend&p=4", _listing(["/d.html"])),
    ("zoek", f"{ZOEK}/a.html", ODD_MARKUP + f'<h1>Eend</h1><div x-text="price">12,50</div>'
                               f"<table><tr><th>EAN</th><td>{EEND}</td></tr></table>"),
    ("kaart", f"{KAART}/map", f"<span>{KAART}/eend.html#x</span><span>no address</span><span> {KAART}/weg.html </span>"),
    ("kaart", f"{KAART}/eend.html", _table("Eend", "9,95", **{"Art.nr.": "BAD-7001"})),
    ("kaart", f"{KAART}/Eend.html", _table("Not listed", "9,95", **{"Art.nr.": "BAD-7001"})),
    ("js", f"{JS}/sitemap.xml", '<urlset xmlns="http://www.sitemaps.org/schemas/sitemap/0.9">'
                                f"<url><loc>{JS}/boot.html</loc></url><url><loc>{JS}/zeil.html</loc></url></urlset>"),
    ("js", f"{JS}/boot.html?format=json", _product(f"{BOOT} | {EEND}", 12.5)),
    ("js", f"{JS}/deep.html?format=json", "[" * 200_000),
    ("menu", "https://www.menu.example/", '<li class="item"><a href="https://www.menu.example/bad">b</a><a href="">-</a></li>'),
    ("plu", "https://www.plu.example/x.html", '<button data-id="5" data-brand="Zee"></button><meta property="og:title" content="T">'
                                              '<table><tr><td data-th="PLU">BAD-7001</td></tr></table>'),
]


@pytest.fixture(scope="module")
def made(spark):
    folder = tempfile.mkdtemp(prefix="made-shops-")
    pages = [(i, 1, site, url, datetime(2026, 1, 5, i), 200, "text/html", body) for i, (site, url, body) in enumerate(BODIES, 1)]
    pages += [pages[0], (20, 2, "kaart", f"{KAART}/weg.html", datetime(2026, 1, 12), 404, None, None),
              (21, 2, "js", f"{JS}/zeil.html?format=json", datetime(2026, 1, 12), 503, None, None),
              (22, 2, "kaart", f"{KAART}/eend.html", datetime(2026, 1, 13), 200, "text/html",
               _table("Eend", "8,95", **{"Art.nr.": "BAD-7001"}))]
    tables = {
        "shop_profiles": ([_shop("zoek", "th_maker", "search_name", CONTAINS), _shop("js", "json_product", "sitemap", CONTAINS, ["sitemap.xml"]),
                           _shop("kaart", "th_equal", "rendered_sitemap", CONTAINS, ["map"]), _shop("menu", "json_collection", "category", ["raw_ids"]),
                           _shop("plu", "plu", "search_name", ["either_code"])], SHOPS),
        "product_catalog": ([(1, "a", EEND, "Badeend", "BAD-7001"), (2, "a", BOOT, None, None), (3, "b", EEND, "Badeend", "BAD-7001")], CATALOG),
        "search_archive": ([], ARCHIVE),
        "fetched_pages": (pages, PAGES),
        "stored_matches": ([(7, "Zoek", EEND, "Empty!", "Eend", "11,-", None, "", ""), (8, "JS", f"{BOOT} | {EEND}", "Invalid", "Boot", "12,50", "", "", "")], STORE),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder



def _rows(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_links_of_listings_menus_and_rendered_sitemaps(spark, made):
    assert _rows(dj.listing_product_links(spark, made)) == [
        (1, "zoek", 1, f"{ZOEK}/a.html"), (2, "zoek", 1, f"{ZOEK}/b.html#top"), (3, "zoek", 1, f"{ZOEK}/c.html"),
        (4, "zoek", 1, f"{ZOEK}/d.html")]
    assert _rows(dj.listing_next_links(spark, made)) == [
        (1, "zoek", f"{ZOEK}/zoeken?q=Badeend&p=2", True), (3, "zoek", f"{ZOEK}/zoeken?q=Badeend&p=4", True)]
    assert [r[:2] for r in _rows(dj.numbered_listing_pages(spark, made))] == [
        ("zoek", f"{ZOEK}/zoeken?q=Badeend&p={n}") for n in (2, 3)]
    assert _rows(dj.rendered_sitemap_urls(spark, made)) == [("kaart", f"{KAART}/eend.html#x", 1), ("kaart", f"{KAART}/weg.html", 1)]
    assert [r.url for r in dj.category_listing_urls(spark, made).collect()] == [
        "https://www.menu.example/badpage1.html?format=json&limit=100"]


def test_pages_that_cannot_be_read_are_set_aside(spark, made):
    reasons = {r.page_id: r.reason for r in ej.page_extraction_errors(spark, made).collect()}
    assert {i: reasons.get(i) for i in (5, 7, 10, 11, 20, 21)} == {
        5: None, 7: None, 10: None, 11: "not_json", 20: "status", 21: "status"}
    gates = {r.page_id: r.is_product for r in ej.product_page_gate(spark, made).collect()}
    assert gates[5] and gates[10] and not gates[11]


def test_meta_values_and_either_code(spark, made):
    assert _rows(ej.meta_values(spark, made).where("page_id = 13")) == [
        (13, "data-brand", "Zee"), (13, "data-id", "5"), (13, "og:title", "T")]
    assert _rows(ej.either_code_match(spark, made)) == [(13, "plu", None, "BAD-7001")]


def test_requested_pages_and_what_is_still_to_fetch(spark, made):
    assert _rows(dj.resolve_requested_pages(spark, made)) == [("js", f"{JS}/boot.html", None, True), ("js", f"{JS}/zeil.html", None, True)]
    assert _rows(dj.outstanding_crawl_requests(spark, made)) == [
        ("js", f"{JS}/zeil.html?format=json", "retry"),
        ("menu", "https://www.menu.example/badpage1.html?format=json&limit=100", "listing"),
        ("plu", "https://www.plu.example/zoeken?q=Badeend", "search"),
        *(("zoek", f"{ZOEK}/{page}.html", "page") for page in "bcd")]


def test_page_bodies_are_read_once(spark, made):
    plan = ej.page_offers(spark, made)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("http_status") and plan.count("Relation [page_id") == 1


def test_no_page_body_is_shuffled_to_find_listed_pages(spark, made):
    """Discovered addresses are compared with the small offers that were read from the pages."""
    urls = dj.rendered_sitemap_urls(spark, made)
    plan = ej.page_offers(spark, made, urls=urls)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftSemi") < plan.index("MapInArrow")
