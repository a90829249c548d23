"""offerlens: find a retailer's catalog products, and their prices, in other web shops.

The library works on tables of already-fetched pages. It detects new catalog entries per shop,
derives search, sitemap and pagination URLs, extracts offers from HTML and JSON, normalizes
article numbers, matches offers to the catalog by barcode or article number, and keeps a
deduplicated store of the results. Every step is a DataFrame or Structured Streaming job.

Layout:

- ``functions``: ``Column -> Column`` rules (cell cleaning, SKU keys, URLs, prices, text) and the
  small per-page HTML helper used inside Arrow-batched UDFs.
- ``sources``: readers for the input tables and stored pages.
- ``operators``: DataFrame -> DataFrame steps (delta, discovery, extraction, matching, store).
- ``plans``: named jobs of ``(spark, tables_dir)`` and the end-to-end shop runs.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
