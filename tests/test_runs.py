"""Laws of the end-to-end runs on the smallest tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from offerlens.operators.delta import catalog_delta
from offerlens.plans.extraction_jobs import extract_offers_all_layouts, page_offers
from offerlens.sources import tables as t


def test_listings_and_sitemaps_give_no_offers(spark, small):
    offers = extract_offers_all_layouts(spark, small).where("NOT layout LIKE 'json%'")
    urls = t.pages_raw(spark, small).select("page_id", "url")
    found = offers.join(urls, "page_id")
    assert found.count() > 0
    assert found.where("url LIKE '%/zoeken?%' OR url LIKE '%.xml'").count() == 0
