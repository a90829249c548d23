"""Sketch-based reports against exact answers computed here, within their stated error."""

from __future__ import annotations

from collections import defaultdict

import regex

from offerlens.plans import report_jobs
from offerlens.sources import tables as t


def _strip(v):
    return None if v is None else regex.sub(r"^[\s\p{Z}\x85]+|[\s\p{Z}\x85]+$", "", v)


def _sheet_rows_by_shop(spark, folder):
    shops = [(r.base_url + "/", r.site) for r in t.profiles(spark, folder).collect()]
    out = defaultdict(list)
    for r in t.sheets_raw(spark, folder).collect():
        site = next((s for prefix, s in shops if r.url.startswith(prefix)), None)
        if site is not None:
            out[site].append(r)
    return out


def test_approx_distinct_keys_within_five_percent(spark, medium):
    exact = {site: (len(rows), len({(_strip(r.ean) and _strip(r.ean).lower(),
                                     _strip(r.sku) and _strip(r.sku).lower()) for r in rows}))
             for site, rows in _sheet_rows_by_shop(spark, medium).items()}
    got = {r.site: (r.offers, r.distinct_keys)
           for r in report_jobs.approx_distinct_offer_keys(spark, medium).collect()}
    assert set(got) == set(exact)
    for site, (offers, distinct) in exact.items():
        assert got[site][0] == offers
        assert abs(got[site][1] - distinct) <= 0.05 * distinct


def test_approx_quantiles_rank_within_one_percent(spark, medium):
    amounts = defaultdict(list)
    priced = report_jobs.parse_price_text(spark, medium).collect()
    amount_of = {r.price: r.amount for r in priced}
    for site, rows in _sheet_rows_by_shop(spark, medium).items():
        for r in rows:
            a = amount_of.get(r.price)
            if a is not None:
                amounts[site].append(a)
    got = {r.site: r for r in report_jobs.approx_price_quantiles(spark, medium).collect()}
    assert set(got) == {s for s, v in amounts.items() if v}
    for site, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[site].n == n
        for q, value in ((0.5, got[site].p50), (0.9, got[site].p90)):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n) + 1
