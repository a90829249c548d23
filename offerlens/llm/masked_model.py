"""Score documents by how well each word can be told from the words on both sides.

A small network reads the words in a window around a masked word and gives the probability of the
word itself. The sum of these conditional log-probabilities over a document is its pseudo
log-likelihood: fluent text scores high, lists, boilerplate fragments and noise score low.

The network predicts codes. Frequent words have one each, the others share hashed codes, and a word's
probability is that of its code times its own share of the code's occurrences. The shares come from the
counts of all words, a table that grows with the corpus and stays distributed. A code has two digits, so
the output is two small softmaxes instead of one large one: the first digit given the context, then the
second given both.

Training masks every word of every document in turn: each task improves its own copy of the network on the
words of its documents, and the copies are averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.storage import written
from offerlens.llm.text_blocks import blocks, mix
from offerlens.sources.tables import read_table

DIGITS = 64                    # codes are DIGITS x DIGITS
FREQUENT = 3072                # words with a code of their own
WIDTH = 16
OFFSETS = (-2, -1, 1, 2)
BATCH = 2048
TRAINING_BATCH = 1024
RATE = 1.0
PARTS = 16                     # pieces in which the copies are averaged

_CODES = DIGITS * DIGITS
_ONES = np.ones(DIGITS, np.float32)
_ROWS = len(OFFSETS) * (_CODES + 1)
_PAIRS = np.arange(_ROWS * WIDTH // 2).reshape(_ROWS, WIDTH // 2)      # a row's numbers, two by two
_TABLES = np.arange(0, _ROWS, _CODES + 1)[:, None]    # where each offset's rows begin in all context rows
# The last row of "first" is its bias.
_SHAPES = {"context": (_ROWS, WIDTH), "first": (WIDTH + 1, DIGITS), "given": (DIGITS, WIDTH), "second": (WIDTH, DIGITS),
           "second_bias": (DIGITS, DIGITS)}


class MaskedModel(NamedTuple):
    """The frequent words' hashes, how often each code occurs, the network, and ``word, n`` of all words."""

    vocabulary: np.ndarray
    code_counts: np.ndarray
    flat: np.ndarray
    word_counts: DataFrame


_N = np.arange(BATCH * len(OFFSETS) + 1)
_STEPS = (1 / np.maximum(np.maximum(8 * np.sqrt(_N), _N), 1)).astype(np.float32)     # what a summed change of n words counts for


class Network:
    """The network's arrays, all views of one flat array, and room for up to ``BATCH`` words.

    The room is used again for each batch, as fresh memory would cost about as much time as the arithmetic.
    """

    def __init__(self, flat: np.ndarray):
        self.flat, at = flat, 0
        for name, shape in _SHAPES.items():
            size = int(np.prod(shape))
            setattr(self, name, flat[at:at + size].reshape(shape))
            at += size
        self.room = [np.ones((BATCH, width), np.float32) for width in (WIDTH + 1, WIDTH, WIDTH, DIGITS, DIGITS, DIGITS)]
        self.changes = np.empty((len(OFFSETS), BATCH, WIDTH), np.float32)
        self.places = np.empty((len(OFFSETS) * BATCH, WIDTH // 2), np.int64)

    def logs(self, context: np.ndarray, codes: np.ndarray, rate: float = 0.0) -> np.ndarray:
        """Log-probability of each code given its context; with a rate, also learn from them."""
        n = len(codes)
        one, two = codes // DIGITS, codes % DIGITS
        at, rows = np.arange(n), context + _TABLES
        known, both, other, p, q, bias = (x[:n] for x in self.room)
        hidden = known[:, :WIDTH]                      # the last column stays 1, for the bias
        np.take(self.context, rows[0], axis=0, out=both, mode="clip")
        for row in rows[1:]:
            both += np.take(self.context, row, axis=0, out=other, mode="clip")
        np.tanh(both, out=hidden)
        np.take(self.given, one, axis=0, out=both, mode="clip")
        both += hidden
        np.matmul(known, self.first, out=p)
        np.matmul(both, self.second, out=q)
        q += np.take(self.second_bias, one, axis=0, out=bias, mode="clip")
        chosen = p[at, one] + q[at, two]
        for x in (p, q):
            if n and x.max() > 80:                     # beyond that, the sums could overflow
                np.minimum(x, 80, out=x)
            np.exp(x, out=x)
        sum_p, sum_q = p @ _ONES, q @ _ONES
        if rate:
            p *= (-1 / sum_p)[:, None]
            q *= (-1 / sum_q)[:, None]
            p[at, one] += 1
            q[at, two] += 1
            down = np.matmul(p, self.first[:WIDTH].T, out=other)
            down += q @ self.second.T
            down *= 1 - hidden ** 2
            has = bias.reshape(DIGITS, n)              # the biases are no longer needed
            has[:] = 0
            has[one, at] = 1
            per_digit = has @ q
            back = per_digit @ self.second.T
            self.first += rate / n * (known.T @ p)
            self.second += rate / n * (both.T @ q)
            # The changes of one code are summed; frequent codes move no faster than others, and none beyond its mean change.
            step = rate * _STEPS[np.bincount(rows.ravel())[rows]]
            changes = self.changes.reshape(-1)[:rows.size * WIDTH]
            np.multiply(step[:, :, None], down, out=changes.reshape(len(OFFSETS), n, WIDTH))
            # Two numbers are added at once, as the parts of a complex one.
            places = np.take(_PAIRS, rows.ravel(), axis=0, out=self.places[:rows.size], mode="clip")
            np.add.at(self.context.reshape(-1).view(np.complex64), places.ravel(), changes.view(np.complex64))
            step = rate * _STEPS[np.bincount(one, minlength=DIGITS)][:, None]
            self.given += step * back
            self.second_bias += step * per_digit
        return chosen - np.log(sum_p) - np.log(sum_q)


def _coder(vocabulary: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Codes of word hashes; ``vocabulary`` holds the frequent words' hashes, most frequent first."""
    order = np.argsort(vocabulary)
    known = vocabulary[order]
    # Hashes are even, so their first 16 bits lead to one or a few frequent words, the first of which stands here.
    begins = np.searchsorted(known >> np.uint64(48), np.arange((1 << 16) + 1, dtype=np.uint64))
    most = int(np.diff(begins).max())

    def code(hashes: np.ndarray) -> np.ndarray:
        out = (FREQUENT + mix(hashes) % np.uint64(_CODES - FREQUENT)).astype(np.int64)
        place = begins[hashes >> np.uint64(48)]
        for k in range(most):
            at = np.minimum(place + k, len(known) - 1)
            out = np.where(known[at] == hashes, order[at], out)
        return out
    return code


def _contexts(codes: np.ndarray, first_word: np.ndarray) -> np.ndarray:
    """Codes around every word, a row per offset; beyond the ends of a text stands one more code."""
    out = np.full((len(OFFSETS), len(codes)), _CODES, np.int64)
    low, high = first_word[:-1], first_word[1:]
    for row, offset in zip(out, OFFSETS, strict=True):
        if offset < 0:
            row[-offset:] = codes[:offset]
        else:
            row[:-offset] = codes[offset:]
        for k in range(abs(offset)):                   # words so near an end that the offset leaves their text
            near = low + k if offset < 0 else high - 1 - k
            row[near[(near >= low) & (near < high)]] = _CODES
    return out


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(b.hashes, return_counts=True) for b in blocks(batch.column(0))]
        if found:
            words, where = np.unique(np.concatenate([w for w, _ in found]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([n for _, n in found]), len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _code_counts(code: Callable[[np.ndarray], np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CODES, np.int64)
        for batch in batches:
            words, n = (batch.column(i).to_numpy() for i in range(2))
            np.add.at(total, code(words.view(np.uint64)), n)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(_CODES)), pa.array(total)], ["code", "n"])
    return run


def _rare_words(code: Callable[[np.ndarray], np.ndarray]):
    """``doc_id, word, times`` for the words of each text that share their code with others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                rare = np.flatnonzero(code(block.hashes) >= FREQUENT)
                text, words = np.searchsorted(block.first_word, rare, "right") - 1, block.hashes[rare]
                # One key sorts several times faster than two. If different words share it, one may only get more rows.
                order = np.argsort((text.astype(np.uint64) << np.uint64(44)) | (words >> np.uint64(20)))
                text, words = text[order], words[order]
                new = np.ones(len(order), bool)
                new[1:] = (text[1:] != text[:-1]) | (words[1:] != words[:-1])
                starts = np.flatnonzero(new)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text[starts] + block.rows.start)), pa.array(words[starts].view(np.int64)),
                     pa.array(np.diff(starts, append=len(order)))], ["doc_id", "word", "times"])
    return run


def _trainer(code: Callable[[np.ndarray], np.ndarray], start: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen, rng = Network(start.copy()), 0, np.random.default_rng(11)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def learn() -> int:
            context, codes = (np.concatenate(x, axis=-1) for x in zip(*waiting, strict=True))
            order = rng.permutation(len(codes))       # neighbours are much alike and would pull the network one way
            context, codes = context[:, order], codes[order]
            for i in range(0, len(codes), TRAINING_BATCH):
                network.logs(context[:, i:i + TRAINING_BATCH], codes[i:i + TRAINING_BATCH], RATE)
            waiting.clear()
            return len(codes)

        for batch in batches:
            for block in blocks(batch.column(0)):
                codes = code(block.hashes)
                waiting.append((_contexts(codes, block.first_word), codes))
                if sum(len(c) for _, c in waiting) >= BATCH:
                    seen += learn()
        if waiting:
            seen += learn()
        if seen:
            for part, piece in enumerate(np.array_split(network.flat, PARTS)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part]), pa.array([float(seen)]), pa.array([(piece * np.float32(1)).tobytes()])],
                    ["part", "weight", "piece"])
    return run


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted sums of the pieces of each part, one piece in memory at a time."""
    sums: dict[int, list] = {}
    for batch in batches:
        for part, weight, piece in zip(*(batch.column(i) for i in range(3)), strict=True):
            total = sums.setdefault(part.as_py(), [0.0, 0.0])
            total[0] += weight.as_py()
            total[1] = total[1] + weight.as_py() * np.frombuffer(piece.as_py(), np.float32).astype(float)
    for part, (weight, total) in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([part]), pa.array([weight]), pa.array([(total / weight).astype(np.float32).tobytes()])],
            ["part", "weight", "piece"])


def fit_masked_model(docs: DataFrame) -> MaskedModel:
    """Learn from the column ``text``."""
    texts = docs.select("text")
    counts = written(texts.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")),
                     "word-counts")
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    vocabulary = np.array([r.word for r in frequent], np.int64).view(np.uint64)
    code = _coder(vocabulary)
    code_counts = np.zeros(_CODES, np.int64)
    for r in counts.mapInArrow(_code_counts(code), "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect():
        code_counts[r.code] = r.n
    rng = np.random.default_rng(11)
    flat = (rng.standard_normal(sum(int(np.prod(s)) for s in _SHAPES.values())) * 0.05).astype(np.float32)
    network = Network(flat)
    share = np.maximum(code_counts, 0.5).reshape(DIGITS, DIGITS)          # starts at the plain frequencies
    network.first[WIDTH] = np.log(share.sum(axis=1) / share.sum())
    network.second_bias[:] = np.log(share / share.sum(axis=1, keepdims=True))
    schema = "part long, weight double, piece binary"
    copies = texts.mapInArrow(_trainer(code, flat), schema)
    # Two levels, so that no task averages the copies of all tasks.
    near = copies.repartition("part", F.spark_partition_id() % 32).mapInArrow(_average, schema)
    parts = near.repartition(PARTS, "part").mapInArrow(_average, schema).collect()
    if parts:
        flat = np.concatenate([np.frombuffer(r.piece, np.float32) for r in sorted(parts, key=lambda r: r.part)])
    return MaskedModel(vocabulary, code_counts, flat, counts)


def masked_scores(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """``doc_id, n_words, log_likelihood, per_word`` for every ``doc_id``.

    Null and blank texts score 0. Rows that share a ``doc_id``, or have none, are scored as one document. A
    word that the model never met counts like one it met once.
    """
    code, flat = _coder(model.vocabulary), model.flat
    shared_by = np.log(np.maximum(model.code_counts, 1))
    shared_by[:FREQUENT] = 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(flat)
        for batch in batches:
            for block in blocks(batch.column(1)):
                codes = code(block.hashes)
                context = _contexts(codes, block.first_word)
                logs = [network.logs(context[:, i:i + BATCH], codes[i:i + BATCH]) - shared_by[codes[i:i + BATCH]]
                        for i in range(0, len(codes), BATCH)]
                total = np.concatenate([[0.0], np.cumsum(np.concatenate([*logs, np.empty(0)]), dtype=np.float64)])
                n = np.diff(block.first_word)
                total = total[block.first_word[1:]] - total[block.first_word[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.rows.start, len(n)), pa.array(n.astype(np.int64)), pa.array(total)],
                    ["doc_id", "n_words", "alone"])

    docs = docs.select("doc_id", "text")
    # As if each rare word occurred once in the corpus; then what the words' real counts add. No rare word is a
    # hot key, as thousands are more frequent. Whole thousandths fill less of a shuffle than doubles.
    alone = docs.mapInArrow(run, "doc_id long, n_words long, alone double")
    counted = docs.mapInArrow(_rare_words(code), "doc_id long, word long, times long").join(
        model.word_counts.where("n > 1").hint("shuffle_hash"), "word").select(
        "doc_id", F.round(F.col("times") * F.ln("n") * 1000).cast("long").alias("counted"))
    counted = counted.groupBy("doc_id").agg(F.sum("counted").alias("counted"))
    total = F.sum("alone") + F.coalesce(F.sum("counted"), F.lit(0)) / 1000
    return (alone.unionByName(counted, allowMissingColumns=True).groupBy("doc_id")
            .agg(F.sum("n_words").alias("n_words"), total.alias("log_likelihood"))
            .withColumn("per_word", F.col("log_likelihood") / F.greatest("n_words", F.lit(1))))


def document_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo log-likelihood of every document under a model of the whole corpus."""
    docs = read_table(spark, folder, "documents")
    return masked_scores(docs, fit_masked_model(docs))
