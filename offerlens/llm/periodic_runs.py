"""Find and cut passages in which the same few words come again and again.

A *run* is a stretch of words with a period: words that far apart are equal, and no neighbouring word
continues it. Every run holds a Lyndon word of the length of its period, its *root*, and that root is
the longest Lyndon word at its place under one of two opposite orders of the words. So the roots are
read off two Lyndon arrays, and each is extended to both sides as far as the words agree.

The Lyndon arrays come from the grouping phase of Baier's suffix sorting (CPM 2016), which needs no
suffix array. A document is handled by the task that reads it; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

REPEATS = 4                # times that a run must repeat its period
LENGTH = 6                 # words that it must have
_MIX = np.uint64(0x9E3779B97F4A7C15)


def lyndon_lengths(codes: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each place of a sequence of whole numbers.

    Suffixes are grouped by a common start, at first their first number. Groups are taken from the
    largest down. Each suffix of a group lengthens the start of the nearest suffix before it that is
    still waiting; those that were lengthened leave their group and form new ones just above it, more
    often lengthened ones higher. When a suffix is taken, the start of its group is its Lyndon word.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    starts = np.flatnonzero(np.diff(codes[order], prepend=codes[order[:1]] - 1))
    groups = [part.tolist() for part in np.split(order + 1, starts[1:])]     # places count from 1
    ends = np.append(starts[1:], n).tolist()
    sizes = [len(group) for group in groups]
    group_at = dict(zip(ends, range(len(groups)), strict=True))
    group_of = [0] * (n + 1)
    for number, group in enumerate(groups):
        for i in group:
            group_of[i] = number
    length = [1] * (n + 1)
    before, after = list(range(-1, n + 1)), list(range(1, n + 3))            # those still waiting
    top = n
    while top:
        current = group_at[top]
        members = [i for i in groups[current] if group_of[i] == current]
        top -= len(members)
        times: dict[int, int] = {}
        for i in members:
            left, right = before[i], after[i]
            after[left], before[right] = right, left
            if left:
                times[left] = times.get(left, 0) + 1
        size = length[members[0]]
        moved: dict[tuple[int, int], list[int]] = {}
        for i, count in times.items():
            length[i] += count * size
            moved.setdefault((-count, group_of[i]), []).append(i)
        for (_, old), places in sorted(moved.items()):
            group_at[ends[old]] = len(groups)
            for i in places:
                group_of[i] = len(groups)
            groups.append(places)
            sizes.append(len(places))
            ends.append(ends[old])
            ends[old] -= len(places)
            sizes[old] -= len(places)
            if sizes[old]:
                group_at[ends[old]] = old
    return np.array(length[1:])


def _common_start(a: np.ndarray, b: np.ndarray) -> int:
    at, step, size = 0, 32, min(len(a), len(b))
    while at < size:
        end = min(at + step, size)
        differ = a[at:end] != b[at:end]
        if differ.any():
            return at + int(differ.argmax())
        at, step = end, 2 * step
    return size


def _runs_of(codes: np.ndarray, repeats: int, length: int) -> set[tuple[int, int, int]]:
    found = set()
    for ordered in (codes, -codes):
        sizes = lyndon_lengths(ordered)
        places = np.arange(len(codes))
        inside = places + sizes < len(codes)
        places, sizes = places[inside], sizes[inside]
        again = codes[places] == codes[places + sizes]
        known: dict[int, int] = {}                          # per period, where its last run ends
        for i, period in zip(places[again].tolist(), sizes[again].tolist(), strict=True):
            if i + period <= known.get(period, 0):
                continue
            start = i - _common_start(codes[:i][::-1], codes[:i + period][::-1])
            end = i + period + _common_start(codes[i:], codes[i + period:])
            if end - start >= 2 * period:
                known[period] = end
            if end - start >= max(length, repeats * period):
                found.add((start, end - start, period))
    return found


def word_runs(words: list, repeats: int = REPEATS, length: int = LENGTH) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs in ``words`` of at least ``length`` words that repeat
    their smallest period ``repeats`` times or more, by start, then period.

    Any three neighbouring words of such a run occur ``repeats - 1`` times or more, so only stretches
    of such words are looked at. ``repeats`` is at least 2 and ``length`` at least 4.
    """
    if len(words) < max(length, repeats):
        return []
    numbers: dict = {}
    codes = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    if len(numbers) == len(words):
        return []
    keys = codes.astype(np.uint64)
    keys = (keys[:-2] * _MIX + keys[1:-1]) * _MIX + keys[2:]          # equal for equal words at least
    others = min(repeats - 1, length - 2) - 1
    in_order = np.sort(keys)
    frequent = in_order[others:][in_order[others:] == in_order[:len(keys) - others]]
    if not len(frequent):
        return []
    edges = np.flatnonzero(np.diff(np.isin(keys, frequent).astype(np.int8), prepend=0, append=0))
    found = []
    for low, high in edges.reshape(-1, 2).tolist():
        if high + 2 - low >= length:
            found += [(low + start, size, period)
                      for start, size, period in _runs_of(codes[low:high + 2], repeats, length)]
    return sorted(found, key=lambda run: (run[0], run[2]))


RUNS = "array<struct<start: long, length: long, period: long>>"
_ARROW_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _find(repeats: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, kept = [], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode().split()       # at space and the controls 9 to 13
                found = word_runs(words, repeats, length)
                for start, size, period in found:
                    words[start + period:start + size] = [None] * (size - period)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                kept.append(b" ".join([w for w in words if w is not None] if found else words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(runs, _ARROW_RUNS), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])
    return run


def periodic_runs(docs: DataFrame, repeats: int = REPEATS, length: int = LENGTH) -> DataFrame:
    """``doc_id, runs, collapsed`` for each row of ``docs`` (``doc_id, text``).

    ``runs`` lists the runs of the text's words; words are numbered from 0. ``collapsed`` is the text with
    only the first period of each run left, its words joined by single spaces. Null, empty and blank
    texts have no run and an empty ``collapsed``. Repeated rows and null ids are kept as they are;
    further columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _find(repeats, length), f"doc_id long, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run, and digests of all runs and of the collapsed text, per document.

    Of runs with equal length the one that starts first counts, then the one with the smaller period.
    The longest run's columns are null for a document without runs. ``runs_sha256`` is taken over lines
    ``start,length,period``.
    """
    found = periodic_runs(docs)
    longest = "array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))"
    lines = "concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')))"
    return found.selectExpr("doc_id", "cast(size(runs) AS long) AS n_runs", f"{longest} AS l",
                            f"sha2({lines}, 256) AS runs_sha256", "sha2(collapsed, 256) AS collapsed_sha256").selectExpr(
        "doc_id", "n_runs", "-l.start AS start", "l.length AS length", "-l.period AS period",
        "1000 * l.length DIV -l.period AS exponent_milli", "runs_sha256", "collapsed_sha256")
