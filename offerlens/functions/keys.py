"""SKU keys: the informative segment of an article number.

Catalog and shop SKUs carry prefixes and suffixes (``TF-600026``, ``2306510-zwart/geel``,
``art. 12345``). Matching uses one segment of them. A segment is *weak* when it has at most ``n``
characters or consists only of letters; a hyphen takes precedence over a slash.

Catalog rule (``n = 3``): with a separator, candidates are segment 1 then segment 2; the first
that is not weak wins, else the whole SKU. Without a separator the SKU stays whole.

Offer rule (``n = 4`` by default): with ``-`` as for the catalog; with ``/`` the candidates are the
*last* segment then the first. Without a separator an alphanumeric SKU stays whole; otherwise its
digits decide: none gives no key, 1 to 4 keep the whole SKU, 5 or more give the digits. An offer SKU
that is missing or shorter than 4 characters has no key at all.

Both rules keep case, and neither rule is symmetric with the other (``LK-2500`` gives catalog key
``2500`` but offer key ``LK-2500``); the thresholds are parameters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_OFFER_SKU_LEN = 4


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def is_weak(segment: Column, weak_len) -> Column:
    """A segment of at most ``weak_len`` characters, or of letters only, carries no information."""
    return (F.length(segment) <= _lit(weak_len)) | segment.rlike(r"^\p{L}+$")


def _first_strong(first: Column, second: Column, whole: Column, weak_len) -> Column:
    return (F.when(~is_weak(first, weak_len), first)
            .when(~is_weak(second, weak_len), second)
            .otherwise(whole))


def _part(c: Column, sep: str, idx: int) -> Column:
    return F.split_part(c, F.lit(sep), F.lit(idx))


def catalog_sku_key(sku: Column, weak_len=3) -> Column:
    """Search and match key of a cleaned catalog SKU."""
    dash = F.instr(sku, "-") > 0
    slash = F.instr(sku, "/") > 0
    return (F.when(sku.isNull(), F.lit(None))
            .when(dash, _first_strong(_part(sku, "-", 1), _part(sku, "-", 2), sku, weak_len))
            .when(slash, _first_strong(_part(sku, "/", 1), _part(sku, "/", 2), sku, weak_len))
            .otherwise(sku))


def catalog_key_for_rule(sku: Column, rule: Column) -> Column:
    """Catalog key under a shop's ``catalog_sku_rule``: ``whole`` keeps the SKU, ``split`` segments it."""
    return F.when(rule == "whole", sku).otherwise(catalog_sku_key(sku))


def offer_sku_status(sku: Column) -> Column:
    """``missing`` (NULL or empty), ``invalid`` (under 4 characters) or ``ok`` for a trimmed shop SKU."""
    return (F.when(sku.isNull() | (sku == ""), F.lit("missing"))
            .when(F.length(sku) < MIN_OFFER_SKU_LEN, F.lit("invalid"))
            .otherwise(F.lit("ok")))


def offer_sku_key(sku: Column, weak_len=4) -> Column:
    """Match key of a trimmed shop SKU; NULL when the SKU has no usable key."""
    dash = F.instr(sku, "-") > 0
    slash = F.instr(sku, "/") > 0
    digits = F.regexp_replace(sku, r"[^0-9]", "")
    n_digits = F.length(digits)
    return (F.when(offer_sku_status(sku) != "ok", F.lit(None))
            .when(dash, _first_strong(_part(sku, "-", 1), _part(sku, "-", 2), sku, weak_len))
            .when(slash, _first_strong(_part(sku, "/", -1), _part(sku, "/", 1), sku, weak_len))
            .when(sku.rlike(r"^[\p{L}\p{N}]+$"), sku)
            .when(n_digits == 0, F.lit(None))
            .when(n_digits <= 4, sku)
            .otherwise(digits))
