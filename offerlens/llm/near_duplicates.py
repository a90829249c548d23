"""Similarity join of documents on word n-grams, by MinHash banding with exact verification.

Two documents are linked when the Jaccard similarity of their sets of word n-grams reaches a
threshold. Documents with equal sets form one *text*; only texts are compared.

1. Every text gets a MinHash signature, cut into bands. Texts that agree in a band share a bucket.
   The number of rows per band is the largest that still finds a pair at the threshold with the
   wanted probability (`band_plan`).
2. Texts connected by buckets form a *family*, so every candidate pair lies within one family.
3. Within a family all pairs are compared on the full n-gram sets. A large family is cut into blocks
   of limited size and each task compares two of them, so no task holds a whole family. Pairs are
   never written out: a task returns one row per text, with the number of its links and one text it is
   connected to, which is enough to join similar texts into classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators.components import components
from offerlens.llm.storage import written
from offerlens.llm.text_blocks import blocks, mix, shingles
from offerlens.session import cut_lineage
from offerlens.sources.tables import read_table

NGRAM = 5
THRESHOLD = 0.8
RECALL = 0.999
MAX_HASHES = 320
BLOCK_GRAMS = 1 << 19    # n-grams of the texts in one block of a family
TEXT_GRAMS = 256         # added to each text's n-grams, so that a block holds at most 2,048 texts or so
COLUMNS = 2048           # n-grams counted in one matrix product


def band_plan(threshold: float = THRESHOLD, recall: float = RECALL,
              max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """``bands, rows``: the most selective banding that finds a pair at the threshold with
    probability ``recall`` using at most ``max_hashes`` hash functions."""
    for rows in range(max_hashes, 0, -1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-threshold ** rows))) if threshold < 1 else 1
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("max_hashes is too small for this recall")


def _signer(n: int, bands: int, rows: int):
    rng = np.random.default_rng(7)
    factor = rng.integers(0, 1 << 31, (bands * rows, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shift = rng.integers(0, 1 << 32, (bands * rows, 1), dtype=np.uint32)
    salt = np.arange(1, bands + 1, dtype=np.uint64)

    def sign(grams: np.ndarray) -> np.ndarray:
        low = np.full(bands * rows, 0xFFFFFFFF, np.uint32)
        short = (grams >> np.uint64(32)).astype(np.uint32)
        for k in range(0, len(short), 2048):                 # keeps the table in the cache
            low = np.minimum(low, (short[k:k + 2048] * factor + shift).min(axis=1))
        keys = salt
        for column in low.reshape(bands, rows).T.astype(np.uint64):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
        return keys

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for block in blocks(batch.column(1)):
                sets, sizes, keys = [], [], []
                for i in range(len(block.rows)):
                    grams = shingles(block.hashes[block.first_word[i]:block.first_word[i + 1]], n)
                    sizes.append(len(grams))
                    if len(grams):
                        total = mix(np.array([np.bitwise_xor.reduce(mix(grams)), grams.sum()]))
                        sets.append(total.tobytes())
                        keys.append(sign(grams).view(np.int64))
                    else:
                        sets.append(None)
                        keys.append(None)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(block.rows.start, len(block.rows)), pa.array(sets, pa.binary()),
                     pa.array(sizes, pa.int32()), pa.array(keys, pa.list_(pa.int64()))],
                    ["doc_id", "text_key", "n_grams", "bands"])
    return run


def _gram_sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch.drop_columns(["text"])
            for block in blocks(batch.column("text")):
                grams = [shingles(block.hashes[a:b], n).view(np.int64)
                         for a, b in zip(block.first_word[:-1], block.first_word[1:], strict=True)]
                rows = others.slice(block.rows.start, len(block.rows))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(grams, pa.list_(pa.int64()))], [*rows.schema.names, "grams"])
    return run


def _shared_grams(sets: pa.ListArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many n-grams each set at ``left`` has in common with each at ``right``."""
    owner = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    _, gram, uses = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    common = uses > 1
    number = np.cumsum(common) - 1
    owner, gram = owner[common[gram]], number[gram[common[gram]]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(common.sum()), COLUMNS):
        i, j = np.searchsorted(gram, (low, low + COLUMNS))
        has = np.zeros((len(sets), gram[j - 1] - low + 1), np.float32)
        has[owner[i:j], gram[i:j] - low] = 1
        shared += has[left] @ has[right].T
    return shared


def _pieces(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it is connected to."""
    first = np.arange(len(linked))
    seen = ~linked.any(axis=1)
    for start in range(len(linked)):
        new = np.array([] if seen[start] else [start], np.int64)
        while len(new):
            seen[new] = True
            first[new] = start
            new = np.flatnonzero(linked[new].any(axis=0) & ~seen)
    return first


def _compare(threshold: float):
    """Compare the texts of two blocks, or of one with itself, on their full n-gram sets."""
    def run(table: pa.Table) -> pa.Table:
        ids, rows = np.unique(table.column("doc_id").to_numpy(), return_index=True)
        table = table.take(rows)
        sets, part = table.column("grams").combine_chunks(), table.column("part").to_numpy()
        left, right = (np.flatnonzero(part == table.column(side)[0].as_py()) for side in ("low", "high"))
        shared = _shared_grams(sets, left, right).astype(float)
        sizes = sets.value_lengths().to_numpy()
        linked = np.zeros((len(ids), len(ids)), bool)
        linked[np.ix_(left, right)] = shared / (sizes[left, None] + sizes[right] - shared) >= threshold
        linked |= linked.T
        np.fill_diagonal(linked, False)
        some = linked.any(axis=1)
        return pa.table({"a": ids[some], "b": ids[_pieces(linked)][some], "n_links": linked.sum(axis=1)[some]})
    return run


def near_duplicates(docs: DataFrame, n: int = NGRAM, threshold: float = THRESHOLD,
                    recall: float = RECALL) -> DataFrame:
    """Classes of similar documents: one row per row of ``docs`` (``doc_id, text``).

    ``class_id`` is the smallest ``doc_id`` of the class, ``n_links`` how many other texts are
    similar to the document's text, ``n_copies`` how many documents have the same n-grams. A text of fewer than ``n`` words is one n-gram. Null, empty and blank texts have none:
    each such document is a class of its own. Rows without a ``doc_id`` are left out. Further
    columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    bands, rows = band_plan(threshold, recall)
    signed = cut_lineage(docs.mapInArrow(
        _signer(n, bands, rows), "doc_id long, text_key binary, n_grams int, bands array<long>"))

    copies = signed.where("text_key IS NOT NULL").groupBy("text_key").agg(
        F.min(F.struct("doc_id", "n_grams", "bands")).alias("r"), F.count("*").alias("n_copies"))
    keys = copies.select(F.col("r.doc_id").alias("t"), F.explode("r.bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("t").alias("b"), F.max("t").alias("last")).where("b < last")
    families = components(keys.join(buckets, "key").select(F.col("t").alias("a"), "b"))

    members = cut_lineage(families.join(copies.select(F.col("r.doc_id").alias("node"), "r.n_grams"), "node").select(
        F.col("node").alias("doc_id"), F.col("component").alias("family"), "n_grams"))
    parts = F.ceil(F.sum(F.col("n_grams") + TEXT_GRAMS) / BLOCK_GRAMS).cast("int")
    large = members.groupBy("family").agg(parts.alias("parts")).where("parts > 1")       # few: each fills a block
    placed = members.join(F.broadcast(large), "family", "left").select(
        "doc_id", "family", F.coalesce("parts", F.lit(1)).alias("parts")).withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    grams = docs.join(placed, "doc_id").select("doc_id", "family", "parts", "part", "text").mapInArrow(
        _gram_sets(n), "doc_id long, family long, parts int, part int, grams array<long>")
    blocked = grams.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "family", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        "doc_id", "part", "grams")
    links = written(blocked.groupBy("family", "low", "high").applyInArrow(
        _compare(threshold), "a long, b long, n_links long"), "similar-texts")
    classes = components(links)

    degrees = links.groupBy(F.col("a").alias("t")).agg(F.sum("n_links").alias("n_links"))
    texts = copies.select("text_key", F.col("r.doc_id").alias("t"), "n_copies").join(
        classes.withColumnRenamed("node", "t"), "t", "left").join(degrees, "t", "left")
    return signed.select("doc_id", "text_key").join(texts, "text_key", "left").select(
        "doc_id", F.coalesce("component", "t", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document: which documents say the same, copies included."""
    return near_duplicates(read_table(spark, folder, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of every near-duplicate class."""
    first = near_duplicates(docs).where("class_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)
