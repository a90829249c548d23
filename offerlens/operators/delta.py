"""Catalog delta: per shop, the catalog rows that shop has not been searched for yet.

A catalog row is new for a shop when its barcode is absent from the shop's archive barcodes, OR
its SKU is absent from the archive SKUs, OR its name is absent from the archive names. Each column
is compared on its own, exactly and case-sensitively, and NULL equals NULL here. This is not a
whole-row anti join: a row whose three values occur in three different archive rows is not new.

Plan: the archive is aggregated per (column, value) into the set of shops holding that value, so
each lookup has one row per distinct value and the catalog joins it by equality. NULL values never
match in that join (the lookup holds none) and carry a per-row salt in the join key, so a hot NULL
never lands in one task; the shops holding a NULL in a column come from a one-row scalar subquery
instead. The catalog row is then not new for the shops present in
all three sets, and new for every other shop. The shop list and every per-row set are bounded by
the number of shops, so nothing grows with the data except the joined tables themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.cells import strip_space
from offerlens.functions.keys import catalog_sku_key

DELTA_COLUMNS = ("ean", "sku", "name")


def _shops_holding(catalog: DataFrame, archive: DataFrame, col: str) -> DataFrame:
    """Add ``<col>_sites``: the shops whose archive holds the catalog row's value of ``col``.

    The join key is the value plus a salt: 0 for every value, the row's ``row_pos`` for a NULL.
    A NULL never matches (the lookup holds no NULL), and in a shuffled join the NULL rows spread
    over all partitions instead of hashing to one.
    """
    salt = f"_{col}_salt"
    lookup = (archive.where(F.col(col).isNotNull())
              .groupBy(F.col(col).alias(f"_{col}_value"))
              .agg(F.collect_set("site").alias(f"_{col}_hits"))
              .withColumn(salt, F.lit(0).cast("long")))
    null_holders = archive.where(F.col(col).isNull()).select(F.collect_set("site")).scalar()
    salted = catalog.withColumn(salt, F.when(F.col(col).isNull(), F.col("row_pos")).otherwise(F.lit(0))
                                .cast("long"))
    joined = salted.join(lookup, (salted[col] == lookup[f"_{col}_value"]) & (salted[salt] == lookup[salt]),
                         "left")
    sites = (F.when(F.col(col).isNull(), null_holders)
             .otherwise(F.coalesce(F.col(f"_{col}_hits"), F.array().cast("array<string>"))))
    return (joined.withColumn(f"_{col}_sites", sites)
            .drop(f"_{col}_value", f"_{col}_hits", salted[salt], lookup[salt]))


def searched_catalog(catalog: DataFrame, archive: DataFrame, carry: tuple = ()) -> DataFrame:
    """``row_pos, ean, sku, name`` (and the ``carry`` columns) of the catalog with ``searched``: the shops for
    which a row is not new. All shops' deltas in as many rows as the catalog has."""
    arch = archive.select("site", *DELTA_COLUMNS)
    cat = catalog.select("row_pos", *DELTA_COLUMNS, *carry)
    for col in DELTA_COLUMNS:
        cat = _shops_holding(cat, arch, col)
    covered = F.array_intersect(F.array_intersect(F.col("_ean_sites"), F.col("_sku_sites")),
                                F.col("_name_sites"))
    return cat.select("row_pos", *DELTA_COLUMNS, *carry, covered.alias("searched"))


def catalog_delta(catalog: DataFrame, archive: DataFrame, shops: DataFrame,
                  carry: tuple = ()) -> DataFrame:
    """``site, row_pos, ean, sku, name`` (and the ``carry`` columns of the catalog) for each shop
    and each catalog row that is new for it.

    ``catalog`` and ``archive`` are cleaned (``sources.tables.clean_catalog`` / ``clean_archive``);
    ``shops`` needs a ``site`` column. Repeated catalog lines stay, each with its own ``row_pos``.
    Values derived from a catalog row alone (its SKU key) belong in ``carry``: computed once per
    row here instead of once per (shop, row) after the explode.
    """
    return new_rows(searched_catalog(catalog, archive, carry), shops, carry)


def new_rows(searched: DataFrame, shops: DataFrame, carry: tuple = ()) -> DataFrame:
    """`catalog_delta` from a catalog that has, per row, the shops that were ``searched`` for it."""
    all_sites = shops.select(F.array_sort(F.collect_set("site"))).scalar()
    return (searched
            .select("row_pos", *DELTA_COLUMNS, *carry, F.explode(F.array_except(all_sites, F.col("searched"))).alias("site"))
            .select("site", "row_pos", *DELTA_COLUMNS, *carry))


def with_catalog_keys(delta: DataFrame, shops: DataFrame) -> DataFrame:
    """Add ``sku_key`` (segment rule) and ``catalog_key`` (the shop's ``catalog_sku_rule``).

    A ``sku_key`` the delta already carries is used as it is.
    """
    rules = shops.select("site", "catalog_sku_rule")
    keyed = delta if "sku_key" in delta.columns else delta.withColumn("sku_key", catalog_sku_key(F.col("sku")))
    whole = F.col("catalog_sku_rule") == "whole"
    return (keyed.join(rules, "site")
            .select(*keyed.columns, F.when(whole, F.col("sku")).otherwise(F.col("sku_key")).alias("catalog_key")))


def search_terms(delta_keyed: DataFrame, shops: DataFrame) -> DataFrame:
    """``site, row_pos, field, term``: what each search-driven shop must be queried with.

    ``search_sku`` shops search by catalog key, ``search_all`` by name, barcode and key, and
    ``search_name`` by name. Terms that are NULL or blank after trimming are dropped.
    """
    disc = shops.where(F.col("discovery").startswith("search")).select("site", "discovery")
    d = delta_keyed.join(disc, "site")
    fields = F.array(
        F.struct(F.lit("name").alias("field"), F.col("name").alias("term"),
                 F.col("discovery").isin("search_all", "search_name").alias("use")),
        F.struct(F.lit("ean").alias("field"), F.col("ean").alias("term"),
                 (F.col("discovery") == "search_all").alias("use")),
        F.struct(F.lit("sku").alias("field"), F.col("catalog_key").alias("term"),
                 F.col("discovery").isin("search_all", "search_sku").alias("use")),
    )
    return (d.select("site", "row_pos", F.inline(fields))
            .where(F.col("use") & F.col("term").isNotNull() & (strip_space(F.col("term")) != ""))
            .select("site", "row_pos", "field", "term"))
