"""Exact token counts of a corpus for every context limit, from one histogram of lengths.

Texts are encoded once and only their lengths kept: documents per length. Everything else follows
from sums over that small table. With a context limit L, a document of n tokens contributes
min(n, L); over all documents that is the tokens of the shorter ones plus L for each other.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.session import cut_lineage
from offerlens.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: How this vocabulary cuts a text before merging bytes; part of the encoding.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = 1024              # lengths summed together before the sums over all lengths


def _counter(ranks_file: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_file.splitlines())}
        encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        seen: dict[int, int] = {}
        for batch in batches:
            for text in batch.column(0):
                n = len(encode(text.as_py() or ""))
                seen[n] = seen.get(n, 0) + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.int64()), pa.array(seen.values(), pa.int64())], ["n_tokens", "n_docs"])
    return run


def length_histogram(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``n_tokens, n_docs``: documents (``text``) per encoded length; null texts have length 0.

    ``vocabulary`` is a file of byte-pair ranks that the driver can read; it is sent to the tasks.
    """
    with open(vocabulary, "rb") as f:
        ranks = f.read()
    counted = docs.select("text").mapInArrow(_counter(ranks), "n_tokens long, n_docs long")
    return counted.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """For every length L that occurs: what a corpus cut at L tokens per document holds.

    ``docs_longer`` have more than L tokens, ``tokens_within`` is the total of all others,
    ``tokens_at_limit`` the total with every document cut to L, and ``quantile`` the share of
    documents of at most L tokens. Lengths are summed in groups first, so no task gets them all.
    """
    groups = histogram.groupBy(F.floor(F.col("n_tokens") / GROUP).alias("g")).agg(
        F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens"))
    before = Window.orderBy("g").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    groups = groups.select("g", F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("docs_before"),
                           F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("tokens_before"),
                           F.sum("docs").over(everything).alias("docs"))
    upto = Window.partitionBy("g").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    rows = histogram.withColumn("g", F.floor(F.col("n_tokens") / GROUP)).join(groups, "g")
    rows = rows.withColumn("docs_upto", F.col("docs_before") + F.sum("n_docs").over(upto)).withColumn(
        "tokens_within", F.col("tokens_before") + F.sum(F.col("n_docs") * F.col("n_tokens")).over(upto))
    longer = F.col("docs") - F.col("docs_upto")
    return rows.select("n_tokens", "n_docs", longer.alias("docs_longer"), "tokens_within",
                       (F.col("tokens_within") + longer * F.col("n_tokens")).alias("tokens_at_limit"),
                       (F.col("docs_upto") / F.col("docs")).alias("quantile"))


def tokens_at_limits(histogram: DataFrame, limits: list[int]) -> dict[int, int]:
    """Total tokens when every document is cut to each of the limits."""
    sums = histogram.agg(*(F.sum(F.col("n_docs") * F.least(F.col("n_tokens"), F.lit(x))) for x in limits)).first()
    return {limit: total or 0 for limit, total in zip(limits, sums, strict=True)}


def length_quantiles(histogram: DataFrame, shares: list[float]) -> dict[float, int]:
    """Smallest length that at least each share of the documents does not exceed."""
    rows = context_totals(histogram).agg(*(
        F.min(F.when(F.col("quantile") >= x, F.col("n_tokens"))) for x in shares)).first()
    return dict(zip(shares, rows, strict=True))


def corpus_token_totals(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token totals of the documents for every context limit.

    ``vocabulary`` defaults to a multilingual one in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return context_totals(cut_lineage(length_histogram(read_table(spark, folder, "documents"), vocabulary)))
