"""Matching offers to the per-shop catalog delta.

Offers carry the shop's raw barcode and SKU. Rules, each enabled per shop by ``match_rules``:

- ``sku_contains``: the offer's SKU key is a substring of the delta row's catalog key;
- ``ean_contains``: the offer's barcode (or one piece of a pipe-joined field) is a substring of
  the delta row's barcode;
- ``any_ean``: a piece of a pipe-joined barcode equals a barcode anywhere in the full catalog;
- ``cross_field``: the shop's manufacturer number is inside a delta barcode or catalog key;
- ``exact_keys``: barcode equals barcode, or offer key (weak length 3) equals catalog key;
- ``raw_ids`` / ``either_code``: raw values equal delta values (semi joins).

Pairs are computed per distinct (shop, code), not per offer row, and joined back to the offer rows
afterwards: repeated offers share their code's pairs, and no offer row ever needs an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.cells import strip_space
from offerlens.functions.keys import offer_sku_key, offer_sku_status
from offerlens.functions.text import split_barcodes
from offerlens.functions.urls import origin
from offerlens.operators.containment import contained_pairs


def assign_shop(rows: DataFrame, shops: DataFrame, url_col: str = "url") -> DataFrame:
    """Attach the shop whose ``base_url + '/'`` begins the row's URL.

    Shop addresses are origins (scheme and host), so the URL's origin is an equality key; the
    prefix test then confirms the match. ``rows`` must not carry shop columns of the same names.
    """
    shop_cols = shops.select(F.col("base_url").alias("_origin"), "site", "base_url", "company",
                             "missing_marker", "offer_weak_len", "catalog_sku_rule", "match_rules",
                             "layout", "discovery")
    return (rows.withColumn("_origin", origin(F.col(url_col)))
            .join(shop_cols, "_origin")
            .where(F.col(url_col).startswith(F.concat(F.col("base_url"), F.lit("/"))))
            .drop("_origin"))


def sheet_offers(sheets: DataFrame, shops: DataFrame) -> DataFrame:
    """Result-sheet rows as offers of their shop, with trimmed ids and the offer SKU key.

    Adds ``ean_t``, ``sku_t`` (trimmed), ``sku_status``, ``offer_key`` (the shop's weak length)
    and ``key_n3`` (weak length 3). The sheet's own ``site`` label is kept as ``sheet_site``.
    """
    return with_offer_keys(assign_shop(sheets.withColumnRenamed("site", "sheet_site"), shops))


def with_offer_keys(offers: DataFrame) -> DataFrame:
    """Add trimmed ids (``ean_t``, ``sku_t``), ``sku_status``, ``offer_key`` (the shop's weak
    length) and ``key_n3`` (weak length 3) to offers that carry their shop's columns."""
    stripped = (offers.withColumn("ean_t", strip_space(F.col("ean")))
                .withColumn("sku_t", strip_space(F.col("sku"))))
    sku_t = F.col("sku_t")
    return (stripped
            .withColumn("sku_status", offer_sku_status(sku_t))
            .withColumn("offer_key", offer_sku_key(sku_t, F.col("offer_weak_len")))
            .withColumn("key_n3", offer_sku_key(sku_t, 3)))


def shop_offers(offers: DataFrame, shops: DataFrame) -> DataFrame:
    """Offers that already name their shop (``site``), with the shop's columns and offer keys."""
    cols = shops.select("site", "base_url", "company", "missing_marker", "offer_weak_len",
                        "catalog_sku_rule", "match_rules", "discovery")
    return with_offer_keys(offers.join(cols, "site"))


# Input columns that tell offer rows apart, cheap to hash: the offer item of a page, its URL.
SPREAD_COLUMNS = ("item", "url")


def left_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """``rows.join(lookup, keys, "left")`` for a ``lookup`` with no NULL keys.

    A row with a NULL key cannot match, yet a plain shuffled join would send every such row of a
    shop (offers without a SKU or barcode, possibly a third of them) to one partition. Such rows
    carry a salt, a hash of their ``SPREAD_COLUMNS`` (all columns when they have none), as an
    extra join key, so they spread over all partitions; every other row carries 0, as does every
    lookup row.
    """
    spread_by = [c for c in SPREAD_COLUMNS if c in rows.columns] or rows.columns
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    salt = F.when(any_null, F.xxhash64(*[F.col(c) for c in spread_by])).otherwise(F.lit(0).cast("long"))
    return (rows.withColumn("_salt", salt)
            .join(lookup.withColumn("_salt", F.lit(0).cast("long")), [*keys, "_salt"], "left")
            .drop("_salt"))


def has_rule(rule: str):
    return F.array_contains(F.col("match_rules"), rule)


def _shop_pairs(codes: DataFrame, delta: DataFrame, code: str, value: str, kind: tuple = ()) -> DataFrame:
    """``site, code, value, row_pos``: delta rows of a code's shop whose ``value`` contains it, within equal ``kind``.

    A ``delta`` with ``searched`` shops is matched once for all shops, and then only rows new for the shop are kept.
    """
    if "searched" not in delta.columns:
        return contained_pairs(codes, delta.select("site", *kind, "row_pos", value), ["site", *kind], code, value, ["row_pos"])
    rows = contained_pairs(codes.select(*kind, code).distinct(), delta.select(*kind, "row_pos", "searched", value),
                           list(kind), code, value, ["row_pos", "searched"])
    return (codes.join(rows, [*kind, code]).where(~F.array_contains("searched", F.col("site")))
            .select("site", code, value, "row_pos"))


def sku_pairs(offers: DataFrame, delta_keyed: DataFrame) -> DataFrame:
    """``site, offer_key, row_pos, catalog_key``: each distinct offer key and the delta rows of its
    shop whose catalog key contains it.

    ``delta_keyed`` has the new rows of each ``site``, or the catalog with its ``sku_key`` and the shops that were
    ``searched`` for each row, which takes far fewer rows.
    """
    codes = offers.where(has_rule("sku_contains") & F.col("offer_key").isNotNull() & (F.col("offer_key") != ""))
    if "searched" not in delta_keyed.columns:
        return _shop_pairs(codes.select("site", "offer_key").distinct(), delta_keyed, "offer_key", "catalog_key")
    whole = F.coalesce(F.col("catalog_sku_rule") == "whole", F.lit(False)).alias("whole")
    keys = delta_keyed.select("row_pos", "searched", F.inline(F.array(
        F.struct(F.lit(True).alias("whole"), F.col("sku").alias("catalog_key")),
        F.struct(F.lit(False).alias("whole"), F.col("sku_key").alias("catalog_key")))))
    return _shop_pairs(codes.select("site", "offer_key", whole).distinct(), keys, "offer_key", "catalog_key", ("whole",))


def barcode_pieces(offers: DataFrame, rule: str) -> DataFrame:
    """Distinct ``site, ean_t, piece`` for shops with ``rule``: the trimmed barcode split on '|'."""
    return (offers.where(has_rule(rule) & F.col("ean_t").isNotNull() & (F.col("ean_t") != ""))
            .select("site", "ean_t").distinct()
            .select("site", "ean_t", F.explode(split_barcodes(F.col("ean_t"))).alias("piece")))


def ean_pairs(offers: DataFrame, delta: DataFrame) -> DataFrame:
    """``site, ean_t, row_pos, catalog_ean``: each distinct offer barcode and the delta rows of its
    shop whose barcode contains it (or one of its pieces); a row hit by several pieces counts once.

    ``delta`` may also be the catalog with the shops ``searched``, as in `sku_pairs`.
    """
    pieces = barcode_pieces(offers, "ean_contains")
    hits = _shop_pairs(pieces.select("site", "piece").distinct(), delta.withColumn("catalog_ean", F.col("ean")),
                       "piece", "catalog_ean")
    return (pieces.join(hits, ["site", "piece"])
            .select("site", "ean_t", "row_pos", "catalog_ean").distinct())


def any_ean_hits(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct ``site, ean_t`` of multi-barcode fields with a piece equal to any catalog barcode."""
    pieces = barcode_pieces(offers.where(F.col("ean_t").contains("|")), "any_ean")
    known = catalog.where(F.col("ean").isNotNull()).select(F.col("ean").alias("piece")).distinct()
    return pieces.join(known, "piece", "left_semi").select("site", "ean_t").distinct()


def ordered_list(pairs: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """Per key, the comma-joined ``value``s in ``row_pos`` order, duplicates kept.

    ``collect_list`` combines map-side before the shuffle; the list is the output value itself.
    """
    collected = F.array_sort(F.collect_list(F.struct("row_pos", value)))
    return pairs.groupBy(*keys).agg(
        F.array_join(F.transform(collected, lambda s: s[value]), ",").alias(alias))


def matched_offers(offers: DataFrame, delta_keyed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Offers of containment-rule shops with at least one pair or ``any_ean`` hit, once per offer
    row, with ``sku_matches`` and ``ean_matches`` lists and the ``any_ean`` flag.

    ``delta_keyed`` is what `sku_pairs` takes.
    """
    cand = offers.where(has_rule("sku_contains") | has_rule("ean_contains"))
    sku_lists = ordered_list(sku_pairs(cand, delta_keyed), ["site", "offer_key"], "catalog_key",
                             "sku_matches")
    ean_lists = ordered_list(ean_pairs(cand, delta_keyed), ["site", "ean_t"], "catalog_ean",
                             "ean_matches")
    any_hits = any_ean_hits(cand, catalog).withColumn("any_ean", F.lit(True))
    # Both barcode lookups share their key: joined to each other first (one row per distinct
    # barcode), so the offers are shuffled once for barcodes and once for SKU keys.
    by_barcode = ean_lists.join(any_hits, ["site", "ean_t"], "full")
    return (left_lookup(left_lookup(cand, sku_lists, ["site", "offer_key"]), by_barcode, ["site", "ean_t"])
            .where(F.col("sku_matches").isNotNull() | F.col("ean_matches").isNotNull()
                   | F.col("any_ean").isNotNull())
            .withColumn("sku_matches", F.coalesce("sku_matches", F.lit("")))
            .withColumn("ean_matches", F.coalesce("ean_matches", F.lit("")))
            .withColumn("any_ean", F.coalesce("any_ean", F.lit(False))))


def cross_field_pairs(offers: DataFrame, delta_keyed: DataFrame) -> DataFrame:
    """``site, url, code, field, row_pos``: the trimmed shop SKU (manufacturer number) inside a
    delta barcode (``ean``) or catalog key (``sku``)."""
    cand = offers.where(has_rule("cross_field") & F.col("sku_t").isNotNull() & (F.col("sku_t") != ""))
    codes = cand.select("site", F.col("sku_t").alias("code")).distinct()
    in_ean = contained_pairs(codes, delta_keyed.select("site", "row_pos", F.col("ean").alias("hay")),
                             ["site"], "code", "hay", ["row_pos"]).withColumn("field", F.lit("ean"))
    in_key = contained_pairs(codes, delta_keyed.select("site", "row_pos",
                                                       F.col("catalog_key").alias("hay")),
                             ["site"], "code", "hay", ["row_pos"]).withColumn("field", F.lit("sku"))
    hits = in_ean.unionByName(in_key).select("site", "code", "field", "row_pos")
    return (cand.select("site", "url", F.col("sku_t").alias("code"))
            .join(hits, ["site", "code"]).select("site", "url", "code", "field", "row_pos"))


def exact_key_pairs(offers: DataFrame, delta_keyed: DataFrame) -> DataFrame:
    """``site, url, field, row_pos``: equal barcode, or offer key (weak length 3) equal to the
    catalog segment key. Exact and case-sensitive; NULL and empty never match."""
    cand = offers.where(has_rule("exact_keys"))
    by_ean = (cand.where(F.col("ean_t").isNotNull() & (F.col("ean_t") != ""))
              .select("site", "url", F.col("ean_t").alias("v"))
              .join(delta_keyed.where(F.col("ean").isNotNull())
                    .select("site", F.col("ean").alias("v"), "row_pos"), ["site", "v"])
              .select("site", "url", F.lit("ean").alias("field"), "row_pos"))
    by_key = (cand.where(F.col("key_n3").isNotNull() & (F.col("key_n3") != ""))
              .select("site", "url", F.col("key_n3").alias("v"))
              .join(delta_keyed.where(F.col("sku_key").isNotNull())
                    .select("site", F.col("sku_key").alias("v"), "row_pos"), ["site", "v"])
              .select("site", "url", F.lit("sku").alias("field"), "row_pos"))
    return by_ean.unionByName(by_key)


def raw_id_matches(offers: DataFrame, delta: DataFrame) -> DataFrame:
    """Offer rows of ``raw_ids`` shops whose trimmed barcode or SKU equals a delta value of their
    shop; each kept once. Two semi joins against distinct delta values, then a union of flags."""
    cand = offers.where(has_rule("raw_ids"))
    eans = delta.where(F.col("ean").isNotNull()).select("site", F.col("ean").alias("ean_t")).distinct()
    skus = delta.where(F.col("sku").isNotNull()).select("site", F.col("sku").alias("sku_t")).distinct()
    eans = eans.withColumn("_e", F.lit(True))
    skus = skus.withColumn("_s", F.lit(True))
    return (left_lookup(left_lookup(cand, eans, ["site", "ean_t"]), skus, ["site", "sku_t"])
            .where(F.col("_e").isNotNull() | F.col("_s").isNotNull()).drop("_e", "_s"))
