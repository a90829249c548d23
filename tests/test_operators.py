"""Operators against brute-force versions on small rows built here, odd rows included."""

from __future__ import annotations

import os
import re
import tempfile
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st_

from pyspark.sql import functions as F

from offerlens.operators import matching
from offerlens.operators import store as st
from offerlens.operators.containment import contained_pairs
from offerlens.operators.delta import catalog_delta, new_rows, with_catalog_keys
from offerlens.operators.discovery import reachable_listings
from offerlens.plans import discovery_jobs, page_jobs

CODES = st_.text(alphabet="AB12-", min_size=1, max_size=4)
VALUES = st_.one_of(st_.none(), st_.text(alphabet="AB12-/", min_size=0, max_size=9))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(codes=st_.lists(st_.tuples(st_.sampled_from("xy"), CODES), max_size=8),
       values=st_.lists(st_.tuples(st_.sampled_from("xy"), VALUES), max_size=10))
def test_containment_equals_plain_contains_join(spark, codes, values):
    code_df = spark.createDataFrame(sorted(set(codes)), "site string, code string")
    rows = [(s, i, v) for i, (s, v) in enumerate(values)]
    value_df = spark.createDataFrame(rows, "site string, row_pos long, value string")
    got = Counter(tuple(r) for r in contained_pairs(code_df, value_df, ["site"], "code", "value",
                                                     ["row_pos"]).collect())
    expected = Counter((s, c, v, i) for s, c in set(codes) for s2, i, v in rows
                       if s == s2 and v is not None and c in v)
    assert got == expected


def test_containment_plan_has_no_nested_loop(spark):
    codes = spark.createDataFrame([("x", "12")], "site string, code string")
    values = spark.createDataFrame([("x", 1, "A123")], "site string, row_pos long, value string")
    plan = contained_pairs(codes, values, ["site"], "code", "value", ["row_pos"])._jdf \
        .queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def _brute_delta(catalog, archive, sites):
    out = Counter()
    for site in sites:
        arch = [a for a in archive if a[0] == site]
        for row_pos, ean, sku, name in catalog:
            present = [any(a[k] == v for a in arch) for k, v in ((1, ean), (2, sku), (3, name))]
            if not all(present):
                out[(site, row_pos)] += 1
    return out


def test_delta_is_per_column_with_null_equal_null(spark):
    # A row whose three values sit in three different archive rows is not new; NULL meets NULL.
    catalog = [(1, "e1", "s1", "n1"), (2, "e1", "s2", "n1"), (3, None, "s1", "n1"),
               (4, None, None, None), (5, "e1", "s1", "n1"), (6, "e9", "s9", "n9")]
    archive = [("a", "e1", None, "x"), ("a", "q", "s1", "n1"), ("a", None, "s9", None),
               ("b", None, None, None), ("b", "e1", "s1", "n1")]
    sites = ["a", "b", "c"]
    cat = spark.createDataFrame(catalog, "row_pos long, ean string, sku string, name string")
    arch = spark.createDataFrame(archive, "site string, ean string, sku string, name string")
    shops = spark.createDataFrame([(s,) for s in sites], "site string")
    got = Counter((r.site, r.row_pos) for r in catalog_delta(cat, arch, shops).collect())
    assert got == _brute_delta(catalog, archive, sites)


def test_number_rows_gap_free_over_partitions(spark):
    rows = spark.range(0, 1000, numPartitions=7).select(F.col("id").alias("k"))
    ids = sorted(r.id for r in st.number_rows(rows, 41, order=["k"]).collect())
    assert ids == list(range(42, 1042))
    by_key = {r.k: r.id for r in st.number_rows(rows, 0, order=["k"]).collect()}
    assert all(by_key[k] == k + 1 for k in range(1000))


def test_first_per_key_takes_smallest_order_with_hot_key(spark):
    rows = [("hot", r, 100 - r, f"p{r}") for r in range(300)] + [("cold", 5, 1, "c5"), ("cold", 4, 9, "c4")]
    df = spark.createDataFrame(rows, "k string, run long, page long, price string").repartition(5)
    got = {r.k: r.price for r in st.first_per_key(df, "k", ["run", "page"]).collect()}
    assert got == {"hot": "p0", "cold": "c4"}


def _reached(spark, seeds: str, stored: str, edges: list[str], max_depth=None) -> dict[str, int]:
    def frame(rows, columns):
        return spark.createDataFrame([("s", *row) for row in rows], "site string, " + columns)

    found = reachable_listings(frame(seeds, "curl string"), frame(stored, "curl string"),
                               frame(edges, "curl string, dst string"), max_depth)
    return {row.curl: row.depth for row in found.collect()}


def test_reachability_with_a_cycle_missing_pages_and_a_depth_limit(spark):
    # a, b and c form a cycle, f is not stored, g lies beyond the limit, z is no stored seed.
    assert _reached(spark, "az", "abcgh", ["ab", "bc", "ca", "af", "ch", "hg"], 3) == {"a": 0, "b": 1, "c": 2, "h": 3}


def test_a_listing_reached_by_a_shortcut_is_still_followed(spark):
    # Next links lead from 1 to 4; a numbered link leads from 1 to 3.
    assert _reached(spark, "1", "1234", ["12", "23", "34", "13"]) == {"1": 0, "2": 1, "3": 1, "4": 2}


def _executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small):
    plan = page_jobs.canonical_url_dedup(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "body" not in plan and "content_type" not in plan


def test_reachability_without_limit_follows_a_chain_to_its_end(spark):
    nodes = "abcdefghijkl"
    assert _reached(spark, "a", nodes, [a + b for a, b in zip(nodes[:-1], nodes[1:])]) == {n: i for i, n in enumerate(nodes)}


def test_pairs_with_the_searched_catalog_are_those_with_the_delta(spark):
    shops = spark.createDataFrame([("x", "whole"), ("y", "segment"), ("z", "segment")], "site string, catalog_sku_rule string")
    catalog = spark.createDataFrame(
        [(1, "871", "AB-1234", "a", "1234", ["z"]), (2, "871", "AB-1234", "a", "1234", []), (3, None, None, None, None, []),
         (4, "99871", "1234-AB", None, "1234", ["x", "y", "z"]), (5, "", "B-12345", "b", "12345", ["y"])],
        "row_pos long, ean string, sku string, name string, sku_key string, searched array<string>")
    delta = with_catalog_keys(new_rows(catalog, shops, carry=("sku_key",)), shops)
    rules = ["sku_contains", "ean_contains"]
    offers = spark.createDataFrame(
        [(site, rule, rules, key, ean) for site, rule in (("x", "whole"), ("y", "segment"), ("z", "segment"))
         for key, ean in (("B-1", "871"), ("1234", "87|5|71"), ("1234", None), (None, ""), ("", "0"))]
        + [("x", "whole", ["raw_ids"], "5", "1")],
        "site string, catalog_sku_rule string, match_rules array<string>, offer_key string, ean_t string")
    for pairs in (matching.sku_pairs, matching.ean_pairs):
        found, expected = (pairs(offers, rows) for rows in (catalog, delta))
        assert found.columns == expected.columns
        assert Counter(found.collect()) == Counter(expected.collect()) and expected.count() > 3


def test_listings_are_read_in_one_scan_of_the_pages(spark, small):
    plan = _executed_plan(discovery_jobs.listing_facts(spark, small))
    assert plan.count("FileScan parquet [page_id") == 1
