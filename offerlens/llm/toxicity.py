"""Toxicity by two language models: does a text read more like toxic or like ordinary documents?

Each class has a Kneser-Ney model, learned from labelled documents: a word counts by the number of
different words it follows, so one text that repeats a word proves little. The discounted counts of
a class back off to counts shared by both classes, and a class keeps its own count of a word only
where it is far from the shared one. So rare words, and the languages or topics that one class has
more of, do not add up to a verdict. The score compares the log-likelihoods per word.

Words are counted in hashed slots, so the model has one size whatever it has read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.samples import labelled_texts
from offerlens.llm.text_blocks import blocks, mix, shingles
from offerlens.sources.tables import read_table

TRAINING_DOCUMENTS = 12_000
DEPARTURES = (2, 3, 5)    # a class keeps its own count of a word only beyond this factor of the shared one
FOLDS = 4
WORD_SLOTS = 1 << 20
DISCOUNT = 0.75
UNSEEN = 0.05            # share of the shared counts set aside for words never seen


class ToxicityModel(NamedTuple):
    """Per word slot the log-likelihood ratio of the classes, and what makes it a probability."""

    ratios: np.ndarray
    slope: np.ndarray
    offset: float


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(WORD_SLOTS - 1)).astype(np.int64)


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(0), plain=True):
            words = [block.hashes[a:b].tobytes()
                     for a, b in zip(block.first_word[:-1], block.first_word[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), batch.column(1).slice(block.rows.start, len(words))],
                ["words", "label"])


def _continuations(texts: list[np.ndarray]) -> np.ndarray:
    """Per word slot, how many different words come before it."""
    if not texts:
        return np.zeros(WORD_SLOTS)
    hashes = np.concatenate(texts)
    before = np.roll(hashes, 1)
    starts = np.cumsum([0, *map(len, texts)])[:-1]
    before[starts[starts < len(hashes)]] = 0
    _, where = np.unique(mix(before * np.uint64(3) + hashes), return_index=True)
    return np.bincount(_slots(hashes[where]), minlength=WORD_SLOTS).astype(float)


def _kneser_ney(classes: list[np.ndarray], departure: float) -> np.ndarray:
    """Log-likelihood ratio of the second class to the first, from the continuation counts of both."""
    shared = sum(classes)
    shared += max(UNSEEN * shared.sum(), 1) / WORD_SLOTS
    shared /= shared.sum()
    logs = []
    for counts in classes:
        total = max(counts.sum(), 1)
        freed = np.minimum(counts, DISCOUNT).sum() / total or 1
        expected = shared * total
        usual = (counts <= departure * (expected + 1)) & (counts >= expected / departure - 1)
        logs.append(np.log(np.where(usual, shared, np.maximum(counts - DISCOUNT, 0) / total + freed * shared)))
    return (logs[1] - logs[0]).astype(np.float32)


def _differences(ratios: np.ndarray, hashes: np.ndarray, first_word: np.ndarray) -> np.ndarray:
    """Per text: the log-likelihood ratio per word, and the same over its root of the length."""
    n = np.maximum(np.diff(first_word), 1)
    total = np.concatenate([[0.0], np.cumsum(ratios[_slots(hashes)], dtype=np.float64)])
    total = total[first_word[1:]] - total[first_word[:-1]]
    return np.stack([total / n, total / np.sqrt(n)], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Weights and offset of a lightly damped logistic regression, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    damping = np.diag([1e-3] * (len(w) - 1) + [1e-6])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + damping, x.T @ (y - p) - damping @ w)
    return w[:-1], float(w[-1])


def _fold(words: np.ndarray) -> int:
    """The fold of a text. Near copies nearly always share one, or models would be judged by texts they know."""
    return int(shingles(words, 5)[0] >> np.uint64(3)) % FOLDS if len(words) else 0


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from rows ``text, label`` (1 toxic, 0 ordinary), few enough for one machine.

    Each fold of the texts is read by models of the other folds. These readings choose among `DEPARTURES`
    and set the scale of the score; the final models learn from all texts. Without examples of both classes
    every score is the share of toxic ones.
    """
    rows = labelled.select("text", "label").mapInArrow(_word_hashes, "words binary, label int").collect()
    texts = [np.frombuffer(r.words, np.uint64) for r in rows]
    y = np.array([r.label == 1 for r in rows], float)
    if not 0 < y.sum() < len(y):
        share = (y.sum() + 0.5) / (len(y) + 1)
        return ToxicityModel(np.zeros(WORD_SLOTS, np.float32), np.zeros(2), float(np.log(share / (1 - share))))
    folds = np.array([_fold(t) for t in texts])

    def counts(chosen: np.ndarray) -> list[np.ndarray]:
        return [_continuations([texts[i] for i in np.flatnonzero(chosen & (y == c))]) for c in (0, 1)]

    others = [counts(folds != k) for k in range(FOLDS)]
    fits = []
    for departure in DEPARTURES:
        x = np.empty((len(texts), 2))
        for k in range(FOLDS):
            ratios = _kneser_ney(others[k], departure)
            for i in np.flatnonzero(folds == k):
                x[i] = _differences(ratios, texts[i], np.array([0, len(texts[i])]))
        slope, offset = _logistic(x, y)
        fits.append((np.logaddexp(0, (1 - 2 * y) * (x @ slope + offset)).sum(), departure, slope, offset))
    _, departure, slope, offset = min(fits, key=lambda fit: fit[:2])
    return ToxicityModel(_kneser_ney(counts(y >= 0), departure), slope, offset)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score``: the probability that ``text`` is toxic; null is scored like empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for block in blocks(batch.column(1), plain=True):
                x = _differences(m.ratios, block.hashes, block.first_word)
                score = 1 / (1 + np.exp(-np.clip(x @ m.slope + m.offset, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.rows.start, len(score)), pa.array(score)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out)
    model = fit_toxicity(labelled_texts(docs, labels, "toxic", TRAINING_DOCUMENTS))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
