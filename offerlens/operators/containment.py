"""Containment join as an equi-join.

Matching asks whether a short code (an offer's SKU key or barcode) occurs *inside* a catalog value.
A plain ``contains`` join condition has no equality, so Spark can only run it as a nested loop or a
cartesian product: cost offers x catalog. Instead each catalog value is expanded into its
substrings whose lengths occur among the codes, and the substrings are joined to the codes by
equality. A value of length L yields at most L(L+1)/2 substrings, usually far fewer, because only
lengths present among the codes are generated. The result is exact: every pair the ``contains``
join would produce, and no other. Substrings are de-duplicated within one catalog row, so a code
that occurs twice in one value pairs once, while repeated catalog rows still pair once each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _substrings(value: Column, lengths: Column) -> Column:
    """Distinct substrings of ``value`` whose lengths are in ``lengths``."""
    n = F.length(value)
    usable = F.filter(lengths, lambda l: l <= n)
    per_len = F.transform(usable, lambda l: F.transform(
        F.sequence(F.lit(1), n - l + 1), lambda i: F.substr(value, i, l)))
    return F.array_distinct(F.flatten(per_len))


def containment(codes: DataFrame, values: DataFrame) -> DataFrame:
    """Distinct ``(value, code)`` pairs where ``code`` is a substring of ``value``.

    ``codes`` has one column ``code`` and ``values`` one column ``value``, both distinct and
    non-empty. Substrings are generated once per distinct value, whatever number of shops or rows
    share it, and only for the lengths that occur among the codes. The join is a semi join, so that Spark may
    broadcast the codes but never the substrings, whose size it cannot foresee.
    """
    lengths = codes.select(F.collect_set(F.length("code"))).scalar()
    subs = (values.withColumn("_lengths", lengths)
            .select("value", F.explode(_substrings(F.col("value"), F.col("_lengths"))).alias("code")))
    return subs.join(codes, "code", "left_semi").select("value", "code")


def contained_pairs(codes: DataFrame, values: DataFrame, keys: list[str], code: str, value: str,
                    carry: list[str]) -> DataFrame:
    """Pairs where ``codes[code]`` is a substring of ``values[value]`` within equal ``keys``.

    ``codes`` holds distinct ``keys + [code]`` (NULL and empty codes must be removed by the caller:
    the empty string is inside everything). ``values`` holds ``keys + [value] + carry``.
    Returns ``keys + [code, value] + carry``.

    The containment test runs once on distinct codes and distinct values; the result is then
    joined back to the keyed rows by equality: to the codes first, so that a short code of one shop does
    not multiply the values of all others.
    """
    distinct_codes = codes.select(F.col(code).alias("code")).distinct()
    distinct_values = (values.where(F.col(value).isNotNull())
                       .select(F.col(value).alias("value")).distinct())
    hits = containment(distinct_codes, distinct_values).select(
        F.col("value").alias(value), F.col("code").alias(code))
    return (codes.select(*keys, code).join(hits, code).join(values, [*keys, value])
            .select(*keys, code, value, *carry))
