"""The deduplicated match store: keys, first-wins inserts and surrogate ids.

A store row is keyed by company, barcode and SKU compared without case. Inserting never updates:
a key already stored keeps its row, so a price found later does not replace the stored one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.cells import strip_space
from offerlens.functions.keys import MIN_OFFER_SKU_LEN
from offerlens.session import cut_lineage


def store_key(company: Column, barcode: Column, sku: Column) -> Column:
    """``lower(company)|lower(barcode)|lower(sku)``."""
    return F.concat_ws("|", F.lower(company), F.lower(barcode), F.lower(sku))


def store_ids(ean: Column, sku: Column, marker: Column) -> tuple[Column, Column]:
    """Barcode and SKU as a store row writes them: trimmed; the shop's missing marker when absent;
    ``Invalid`` for a SKU under 4 characters."""
    e, s = strip_space(ean), strip_space(sku)
    barcode = F.when(e.isNull() | (e == ""), marker).otherwise(e)
    sku_input = (F.when(s.isNull() | (s == ""), marker)
                 .when(F.length(s) < MIN_OFFER_SKU_LEN, F.lit("Invalid")).otherwise(s))
    return barcode, sku_input


def first_per_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the one smallest in ``order``.

    Done as ``min`` over a struct led by the order columns: a partial aggregate that combines
    map-side, so a key holding a third of all rows never lands whole in one task.
    """
    rest = [c for c in rows.columns if c != key and c not in order]
    first = rows.groupBy(key).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return first.select(key, *[F.col(f"_first.{c}").alias(c) for c in order + rest])


def number_rows(rows: DataFrame, start: Column | int, order: list[str] | None = None) -> DataFrame:
    """Add ``id`` = start + 1, start + 2, ... without gaps, in ``order`` if given.

    No global window (it would pull every row into one task). Rows are sorted by range (a
    distributed sort) when an order is given, materialized in the checkpoint folder so that a
    recomputation cannot change their placement, and counted per partition; each partition's
    offset is the running total of the counts before it. Only one row per partition reaches the
    small offsets table.
    """
    ordered = rows.orderBy(*order) if order else rows
    placed = cut_lineage(ordered.withColumn("_part", F.spark_partition_id())
                         .withColumn("_mono", F.monotonically_increasing_id()))
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_lo"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_lo", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn("id", (start_col + F.col("_off") + (F.col("_mono") - F.col("_lo")) + 1)
                        .cast("long"))
            .drop("_part", "_mono", "_lo", "_off"))


def new_store_rows(candidates: DataFrame, stored_keys: DataFrame, order: list[str]) -> DataFrame:
    """Candidates (with ``store_key``) whose key is not stored, one per key: the first in
    ``order`` (arrival order: run, page, position). ``stored_keys`` has one column ``store_key``."""
    fresh = candidates.join(stored_keys, "store_key", "left_anti")
    return first_per_key(fresh, "store_key", order).select(*candidates.columns)
