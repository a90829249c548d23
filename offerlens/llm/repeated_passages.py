"""Remove passages that an earlier document already has.

A byte goes when it lies in a string of `LENGTH` bytes that also starts in a document with a smaller
id. All strings are judged on the texts as they came in.

Most of a text is unique, so strings are not compared one by one. Each string of `LENGTH` bytes has
a *key*: the smallest hash among the shorter strings inside it. Neighbouring strings mostly share
their key, and equal strings always do. A *stretch* is a run of strings with one key. Only stretches
whose key occurs in several documents matter. Equal ones belong to the smallest document that has
them. Where stretches of one key differ, as at the ends of a passage, their strings are compared.

Owners are minima per stretch or string, which combine before the shuffle, so a passage in a third of
all documents is no larger a group than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.storage import passing, written
from offerlens.llm.text_blocks import hash_spans, text_bytes, window_hashes
from offerlens.sources.tables import read_table

LENGTH = 50
PARTS = 4            # strings are shuffled in so many parts, one after the other, to need less disk
INNER = 20           # length of the shorter strings; longer ones repeat less often by chance


def _keys(data: np.ndarray) -> np.ndarray:
    """The key of every string of `LENGTH` bytes."""
    low, have, want = window_hashes(data, INNER), 1, LENGTH - INNER + 1
    while have < want:
        step = min(have, want - have)
        low, have = np.minimum(low[:-step], low[step:]), have + step
    return low


def _rows(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    data, offsets = text_bytes(column)
    for i in range(len(column)):
        if offsets[i + 1] - offsets[i] >= LENGTH:
            yield i, data[offsets[i]:offsets[i + 1]]


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where each stretch of neighbouring strings with one key begins."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def _table(parts: list[tuple[np.ndarray, ...]], schema: str) -> Iterator[pa.RecordBatch]:
    """One batch of the rows of all parts, whose arrays are the columns of ``schema``."""
    if parts:
        fields = [field.split() for field in schema.split(", ")]
        kinds = {"long": np.int64, "int": np.int32, "boolean": np.bool_}
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(column).astype(kinds[kind], copy=False))
             for column, (_, kind) in zip(zip(*parts, strict=True), fields, strict=True)], [name for name, _ in fields])


KEYS = "key long, doc_id long"


def _document_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        parts = []
        for i, data in _rows(batch.column(1)):
            keys = _keys(data)
            keys = np.unique(keys[_runs(keys)]).view(np.int64)
            parts.append((keys, np.full(len(keys), ids[i])))
        yield from _table(parts, KEYS)


def _shared_keys(docs: DataFrame) -> DataFrame:
    """``doc_id, keys``: the keys of a document that other documents have too.

    The keys are shuffled once for both sides of the join. That needs equal filters on both, so those that Spark
    would add to one side only are given here.
    """
    keys = docs.mapInArrow(_document_keys, KEYS).where("key IS NOT NULL AND doc_id IS NOT NULL").repartition("key")
    several = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    return keys.join(several.select("key").hint("shuffle_hash"), "key").groupBy("doc_id").agg(
        F.collect_list("key").alias("keys"))


STRETCH = "key long, content long, doc_id long, start int, size int"


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches whose key is among the third column's; ``content`` is the hash of their bytes."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        parts = []
        for i, data in _rows(batch.column(1)):
            wanted = batch.column(2)[i].values.to_numpy(zero_copy_only=False).view(np.uint64)
            keys = _keys(data)
            starts = _runs(keys)
            sizes = np.diff(np.append(starts, len(keys)))
            found = np.isin(keys[starts], wanted)
            starts, sizes = starts[found], sizes[found]
            contents = hash_spans(data, starts, starts + sizes + LENGTH - 1)
            parts.append((keys[starts].view(np.int64), contents.view(np.int64), np.full(len(starts), ids[i]),
                          starts, sizes))
        yield from _table(parts, STRETCH)


STRING = "string long, doc_id long, start int, later boolean"


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each string of the stretches that the third column lists for a document."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        parts = []
        for i, data in _rows(batch.column(1)):
            start, size, later = (x.to_numpy(zero_copy_only=False) for x in batch.column(2)[i].values.flatten())
            places = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            hashes = window_hashes(data, LENGTH)[places]
            parts.append((hashes.view(np.int64), np.full(len(places), ids[i]), places, np.repeat(later, size)))
        yield from _table(parts, STRING)


def _judged(stretches: DataFrame) -> DataFrame:
    """``doc_id, start, size, later`` of the stretches that are gone or need a closer look.

    ``later`` is null where a smaller document has the whole stretch. Other stretches are the first of their kind
    and listed if their key also has unlike ones; ``later`` says whether a smaller document has one of these.
    """
    contents = stretches.groupBy("content").agg(
        F.min("key").alias("key"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    with passing(contents, "stretch-contents") as contents:
        several = contents.groupBy("key").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a < b")
        known = contents.join(several, "key", "left").where("first < last OR a IS NOT NULL").select(
            "content", "first", (F.col("first") > F.col("a")).alias("later"))
        return written(stretches.join(known, "content").where("doc_id > first OR later IS NOT NULL").select(
            "doc_id", "start", "size", F.when(F.col("doc_id") == F.col("first"), F.col("later")).alias("later")),
            "judged-stretches")


def _shared_strings(docs: DataFrame, unlike: DataFrame) -> DataFrame:
    """``doc_id, start`` of the strings in ``unlike`` stretches that a smaller document has in another stretch."""
    unlike = unlike.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "later")).alias("stretches"))
    strings = docs.join(unlike, "doc_id").select("doc_id", "text", "stretches").mapInArrow(_strings, STRING)
    shared = []
    with passing(strings, "unlike-strings") as strings:
        for part in range(PARTS):
            some = strings.where(F.pmod("string", F.lit(PARTS)) == part)
            owners = some.groupBy("string").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
            with passing(owners.where("owner < last").drop("last"), "string-owners") as owners:
                shared.append(written(some.where("later").join(owners.hint("shuffle_hash"), "string").where(
                    "owner < doc_id").select("doc_id", "start"), "shared-strings"))
    return reduce(DataFrame.unionByName, shared)


def _gone(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: the strings that a smaller document has, as first start and last start."""
    stretches = docs.join(_shared_keys(docs), "doc_id").select("doc_id", "text", "keys").mapInArrow(_stretches, STRETCH)
    with passing(stretches, "repeated-stretches") as stretches:
        judged = _judged(stretches)
    whole = judged.where("later IS NULL").select("doc_id", "start", (F.col("start") + F.col("size") - 1).alias("end"))
    single = _shared_strings(docs, judged.where("later IS NOT NULL")).withColumn("end", F.col("start"))
    return whole.unionByName(single).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _cut(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, int]:
    """Bytes left without the strings that start from ``first`` to ``last``, and the number of gaps."""
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, last + LENGTH, -1)
    gone = np.cumsum(edges[:-1]) > 0
    return data[~gone], int(gone[:1].sum() + np.count_nonzero(gone[1:] & ~gone[:-1]))


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        rows = []
        for i in range(len(batch)):
            own, gone = data[offsets[i]:offsets[i + 1]], batch.column(2)[i].values
            kept, spans = _cut(own, *(x.to_numpy(zero_copy_only=False) for x in gone.flatten())) if gone else (own, 0)
            kept = kept.tobytes()
            rows.append((len(own), len(own) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for each row of ``doc_id, text``.

    ``kept`` holds the bytes left, which may begin or end inside a character. Ids must be unique and
    not null. A null text is empty; texts shorter than `LENGTH` lose nothing. Further columns are
    ignored.
    """
    docs = docs.select("doc_id", "text")
    return docs.join(_gone(docs), "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _remaining, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier one already has, and a digest of the rest."""
    return without_repeats(read_table(spark, folder, "documents")).drop("kept")


def remove_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of earlier ones; those with nothing left are dropped.

    A character that lost some of its bytes goes too.
    """
    kept = without_repeats(docs).where("n_removed = 0 OR n_removed < n_bytes").select(
        "doc_id", F.expr("try_validate_utf8(cast(kept AS string))").alias("_valid"),
        F.expr("make_valid_utf8(cast(kept AS string))").alias("_kept"))
    text = F.coalesce("_valid", F.replace("_kept", F.lit("�"), F.lit("")))
    return docs.drop("text").join(kept.select("doc_id", text.alias("text")), "doc_id").withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)
