"""Column rules on small rows built here, odd rows included."""

from __future__ import annotations

from decimal import Decimal
from urllib.parse import quote

import pytest
import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st_
from pyspark.sql import functions as F

from offerlens.functions.cells import clean_cell, clean_name
from offerlens.functions.keys import catalog_sku_key, offer_sku_key, offer_sku_status
from offerlens.functions.text import (company_label, ean13_valid, join_price, normalize_space,
                                      price_amount, split_barcodes)
from offerlens.functions.urls import canonical_url, encoded_term, percent_encode, search_url
from offerlens.plans.catalog_jobs import READ_SITE_ARCHIVE_SQL, read_site_archive

from conftest import assert_same

# SKU, catalog key (weak length 3), offer key (weak length 4).
KEY_EXAMPLES = [
    ("26168GN", "26168GN", "26168GN"),
    ("59703EU-Geel", "59703EU", "59703EU"),
    ("TF-600026", "600026", "600026"),
    ("OA-S-P-SET", "OA-S-P-SET", "OA-S-P-SET"),
    ("LK-2500", "2500", "LK-2500"),
    ("5650-20-EU", "5650", "5650-20-EU"),
    ("EV75CBX/ASF/EU", "EV75CBX", "EV75CBX"),
    ("12345/67890", "12345", "67890"),
    ("AB/12345/C", "12345", "AB/12345/C"),
    ("58152EU-blauw/geel", "58152EU", "58152EU"),
    ("art. 12345", "art. 12345", "12345"),
    ("ab 123", "ab 123", "ab 123"),
    ("n.v.t.", "n.v.t.", None),
    ("X1", "X1", None),
    ("12345-", "12345", "12345"),
    ("-123", "-123", "-123"),
]


def test_sku_keys(spark):
    df = spark.createDataFrame(KEY_EXAMPLES, "sku string, ck string, ok string")
    rows = df.select("sku", "ck", "ok", catalog_sku_key(F.col("sku")).alias("c"),
                     offer_sku_key(F.col("sku")).alias("o")).collect()
    for r in rows:
        assert r.c == r.ck, r
        assert r.o == r.ok, r


def test_offer_status_and_weak_length(spark):
    df = spark.createDataFrame([(None,), ("",), ("X1",), ("abc",), ("LK-250",), ("LK-2500",)], "sku string")
    out = {r.sku: (r.st, r.k3) for r in df.select(
        "sku", offer_sku_status(F.col("sku")).alias("st"), offer_sku_key(F.col("sku"), 3).alias("k3")).collect()}
    assert out[None] == ("missing", None)
    assert out[""] == ("missing", None)
    assert out["X1"] == ("invalid", None)
    assert out["abc"] == ("invalid", None)
    assert out["LK-2500"] == ("ok", "2500")
    assert out["LK-250"] == ("ok", "LK-250")


def test_clean_cells(spark):
    cells = [(" 5900265087820.0 ",), ("nan",), ("NaN",), ("None",), ("0",), ("",), (None,),
             (" 87.12345E+12",), ("012345678905",), ("TF-1.0",), ("5648328.0",)]
    df = spark.createDataFrame(cells, "c string")
    got = [r.v for r in df.select(clean_cell(F.col("c")).alias("v")).collect()]
    assert got == ["5900265087820", None, None, None, None, None, None, "87.12345E+12",
                   "012345678905", "TF-1.0", "5648328"]
    names = spark.createDataFrame([(" Tent 2.0 ",), ("nan",)], "c string")
    assert [r.v for r in names.select(clean_name(F.col("c")).alias("v")).collect()] == ["Tent 2.0", None]


@pytest.mark.parametrize("text,amount", [
    (" 1.299,-\n", Decimal("1299.00")), ("345,-", Decimal("345.00")), ("\n   39,95 ", Decimal("39.95")),
    ("49.90", Decimal("49.90")), ("€ 31,82", Decimal("31.82")), ("45", None), ("abc", None),
    ("12.345,67", Decimal("12345.67")),
])
def test_price_amount(spark, text, amount):
    df = spark.createDataFrame([(text,)], "p string")
    assert df.select(price_amount(F.col("p")).alias("a")).first().a == amount


def test_text_rules(spark):
    df = spark.createDataFrame([([" 19 ", "95 ", "x"], " a \t b\r\n c ", "1|2 | |3",
                                 "https://www.shop.example", "4006381333931")],
                               "f array<string>, t string, e string, u string, b string")
    r = df.select(join_price(F.col("f")).alias("p"), normalize_space(F.col("t")).alias("n"),
                  split_barcodes(F.col("e")).alias("s"), company_label(F.col("u")).alias("c"),
                  ean13_valid(F.col("b")).alias("v")).first()
    assert (r.p, r.n, r.s, r.c, r.v) == ("19.95", "a b c", ["1", "2", "3"], "shop.example", True)


def test_urls(spark):
    df = spark.createDataFrame([("HTTPS://WWW.A.example/Path?b=2&a=1#frag",),
                                ("https://x.example/p#top",), ("https://x.example/z?q=a&limit=3&p=2",)], "u string")
    got = [r.c for r in df.select(canonical_url(F.col("u")).alias("c")).collect()]
    assert got == ["https://www.a.example/Path?a=1&b=2", "https://x.example/p",
                   "https://x.example/z?limit=3&p=2&q=a"]
    terms = spark.createDataFrame([("Koelmar & zonen  bv*~", "+", "https://x/zoeken?q={term}&l=36"),
                                   ("Crème  brûlée", "%20", "https://x/q={term}")], "t string, s string, p string")
    urls = [r.u for r in terms.select(search_url(F.col("t"), F.col("s"), F.col("p")).alias("u")).collect()]
    assert urls == ["https://x/zoeken?q=Koelmar+%26+zonen+bv%2A~&l=36", "https://x/q=Cr%C3%A8me%20br%C3%BBl%C3%A9e"]
    enc = spark.createDataFrame([("a-b_c.d~e f",)], "t string").select(percent_encode(F.col("t")).alias("e")).first().e
    assert enc == "a-b_c.d~e%20f" or enc == "a-b_c.d~e+f"


def _expected_encoding(term: str, sep: str) -> str:
    tokens = [t for t in regex.split(r"[\s\p{Z}]+", term) if t]
    return sep.join(quote(t, safe="-_.~") for t in tokens)


@settings(max_examples=1, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(terms=st_.lists(st_.text(alphabet=" \t\n\xa0 +&*~%/éü½-_.aZ9", max_size=12), min_size=30, max_size=30))
def test_encoded_term_equals_token_by_token_encoding(spark, terms):
    rows = [(t, sep) for t in terms + ["", "  ", "a+b", " x  y "] for sep in ("+", "%20", "-")]
    df = spark.createDataFrame(rows, "t string, s string")
    got = [r.e for r in df.select(encoded_term(F.col("t"), F.col("s")).alias("e")).collect()]
    assert got == [_expected_encoding(t, s) for t, s in rows]


def test_read_site_archive_reads_one_shop(spark, small):
    site = read_site_archive(spark, small).groupBy("site").count().orderBy(F.desc("count"), "site").first().site
    assert_same(read_site_archive(spark, small, site), READ_SITE_ARCHIVE_SQL + f" WHERE site = '{site}'", small)
    assert read_site_archive(spark, small, site + "-none").count() == 0
