"""Quality grades by ordinal regression on hashed text.

Ratings have an order but no distances. A cumulative-link model learns one score per text, from
weights shared by all grades, and ordered thresholds that cut it into grades: the probability of a
grade above k is ``sigmoid(score - threshold[k])``. That gives an expected grade to rank by and tail
probabilities to select by.

Features are a text's words, their shapes (first and last byte, length) and whether a word repeats
the one before, each hashed to a weight and averaged over the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from offerlens.llm.samples import labelled_texts
from offerlens.llm.text_blocks import Block, blocks, mix
from offerlens.sources.tables import read_table

TRAINING_DOCUMENTS = 8_000
SLOTS = 1 << 16
KINDS = 3
#: Grades from the labels: 0 unusable, 1 readable but toxic, 2 good.
GRADE = "quality + quality * (1 - toxic)"


class GradeModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def _features(block: Block) -> np.ndarray:
    """Slots of each word's features, one row per word."""
    h, s, e = block.hashes, block.starts, block.ends
    if not len(h):
        return np.empty((0, KINDS), np.int32)
    shape = (block.data[s].astype(np.uint64) >> np.uint64(5)) | (block.data[e - 1].astype(np.uint64) << np.uint64(3)) | (
        np.minimum(e - s, 15).astype(np.uint64) << np.uint64(11))
    again = np.concatenate([[False], h[1:] == h[:-1]])
    again[block.first_word[:-1][np.diff(block.first_word) > 0]] = False
    slots = np.stack([h, mix(shape + np.uint64(1 << 40)), again.astype(np.uint64)], axis=1)
    return (slots & np.uint64(SLOTS - 1)).astype(np.int32)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(0)):
            slots = _features(block)
            rows = [slots[a:b].tobytes() for a, b in zip(block.first_word[:-1], block.first_word[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.binary()), batch.column(1).slice(block.rows.start, len(rows))],
                ["slots", "label"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_grades(labelled: DataFrame, grades: int, epochs: int = 12, rate: float = 0.5) -> GradeModel:
    """Learn from rows ``text, label`` with labels 0 to ``grades - 1``, few enough for one machine."""
    rows = labelled.select("text", "label").mapInArrow(_feature_rows, "slots binary, label int").collect()
    rows = [r for r in rows if len(r.slots) and 0 <= r.label < grades]
    rng = np.random.default_rng(3)
    weights, squares = np.zeros(SLOTS), np.full(SLOTS, 1e-6)
    labels = np.array([r.label for r in rows])
    share = np.array([(np.sum(labels > k) + 0.5) / (len(rows) + 1) for k in range(grades - 1)])
    thresholds = -np.log(share / (1 - share))
    for _ in range(epochs if rows else 0):
        order = rng.permutation(len(rows))
        for part in np.array_split(order, max(1, len(rows) // 64)):
            slots = [np.frombuffer(rows[i].slots, np.int32) for i in part]
            n = np.array([len(x) for x in slots])
            flat, owner = np.concatenate(slots), np.repeat(np.arange(len(part)), n)
            score = np.bincount(owner, weights[flat], len(part)) / n * KINDS
            y = labels[part]
            above = _sigmoid(score[:, None] - thresholds)                   # P(grade > k)
            tails = np.column_stack([np.ones(len(y)), above, np.zeros(len(y))])
            slope = tails * (1 - tails)
            at = np.arange(len(y))
            p = np.maximum(tails[at, y] - tails[at, y + 1], 1e-9)
            gradient = (slope[at, y] - slope[at, y + 1]) / p                # of the log-likelihood by the score
            step = np.bincount(flat, (gradient / n * KINDS)[owner], SLOTS)
            squares += step ** 2
            weights += rate * step / np.sqrt(squares)
            moves = np.array([np.sum(np.where(y == k, slope[:, k + 1] / p, 0) - np.where(y == k + 1, slope[:, k + 1] / p, 0))
                              for k in range(grades - 1)])
            thresholds = np.maximum.accumulate(thresholds + 0.05 * moves / len(y))
    return GradeModel(weights.astype(np.float32), thresholds)


def grade_texts(docs: DataFrame, model: GradeModel) -> DataFrame:
    """``doc_id, expected_grade, tails``: the probabilities of a grade above 0, above 1 and so on.

    Null and blank texts have grade 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for block in blocks(batch.column(1)):
                n = np.diff(block.first_word)
                total = np.concatenate([[0], np.cumsum(m.weights[_features(block)].sum(axis=1, dtype=np.float64))])
                score = (total[block.first_word[1:]] - total[block.first_word[:-1]]) / np.maximum(n, 1)
                tails = _sigmoid(score[:, None] - m.thresholds) * (n > 0)[:, None]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.rows.start, len(n)), pa.array(tails.sum(axis=1)),
                     pa.array(list(tails), pa.list_(pa.float64()))], ["doc_id", "expected_grade", "tails"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, expected_grade double, tails array<double>")


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether it is probably usable."""
    docs = read_table(spark, folder, "documents")
    model = fit_grades(labelled_texts(docs, read_table(spark, folder, "labels"), GRADE, TRAINING_DOCUMENTS), 3)
    return grade_texts(docs, model).selectExpr(
        "doc_id", "expected_grade", "tails[0] AS p_usable", "tails[1] AS p_good", "tails[0] >= 0.5 AS kept")
