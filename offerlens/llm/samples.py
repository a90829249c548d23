"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``text, label`` of at most ``limit`` labelled documents, chosen by a hash of their id.

    The chosen ids are few enough to be broadcast, so the documents are only scanned.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.expr(label).isNotNull()).select(
        "doc_id", F.expr(label).cast("int").alias("label")).dropDuplicates(["doc_id"]).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
