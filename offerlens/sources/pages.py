"""Stored pages: the crawler's responses as a table.

A fetch is *usable* when it has HTTP status 200 and a body. The crawler may deliver a response
twice with the same ``page_id``; such rows are identical copies, so any step may de-duplicate on
``page_id`` alone. Extraction jobs parse first and de-duplicate the small extracted rows afterwards,
so page bodies are never shuffled just to drop copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_COLUMNS = ["page_id", "run_seq", "site", "url", "fetched_at", "content_type", "body"]


def is_usable() -> F.Column:
    return (F.col("http_status") == 200) & F.col("body").isNotNull()


def usable_fetches(pages: DataFrame, *columns: str) -> DataFrame:
    """Usable fetches with only ``columns`` (copies of a page still present)."""
    return pages.where(is_usable()).select(*(columns or PAGE_COLUMNS))


def usable_pages(pages: DataFrame) -> DataFrame:
    """One row per usable ``page_id``, columns unchanged. Shuffles bodies: prefer
    ``usable_fetches`` followed by a de-duplication of the extracted rows."""
    return usable_fetches(pages).dropDuplicates(["page_id"])


def quarantined_fetches(pages: DataFrame) -> DataFrame:
    """``page_id, site, url, http_status``: fetches that are not usable, once per page."""
    return (pages.where(~is_usable()).select("page_id", "site", "url", "http_status")
            .dropDuplicates(["page_id"]))


def write_pages_with_quarantine(pages: DataFrame, target: str) -> tuple[str, str]:
    """Split stored fetches into ``<target>/pages`` (usable, one per page) and
    ``<target>/quarantine`` (page_id and status of the rest). Returns both paths."""
    good, bad = f"{target}/pages", f"{target}/quarantine"
    usable_pages(pages).write.mode("overwrite").parquet(good)
    quarantined_fetches(pages).write.mode("overwrite").parquet(bad)
    return good, bad
