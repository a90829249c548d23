"""Periodic runs against a brute-force search over all periods and places."""

from __future__ import annotations

import random

import numpy as np
import pytest

from offerlens.llm.periodic_runs import lyndon_lengths, periodic_runs, run_report, word_runs


def _longest_lyndon(words: list, i: int) -> int:
    end = i + 1
    while end < len(words) and words[i:] < words[end:]:
        end += 1
    return end - i


def _brute_runs(words: list, repeats: int, length: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            size = end + period - start
            if end > start and size >= max(length, repeats * period):
                found.setdefault((start, size), period)
            start = end + 1
    return sorted(((start, size, period) for (start, size), period in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_lyndon_lengths_and_runs_equal_brute_force(letters):
    rng = random.Random(letters)
    for _ in range(400):
        words = [rng.randrange(letters) for _ in range(rng.randint(1, 36))]
        if rng.random() < 0.5:
            period = rng.randint(1, 6)
            words += [words[-1 - i % min(period, len(words))] for i in range(rng.randint(0, 30))]
        assert lyndon_lengths(np.array(words)).tolist() == [_longest_lyndon(words, i) for i in range(len(words))]
        for repeats, length in ((4, 6), (2, 4), (3, 5)):
            assert word_runs(words, repeats, length) == _brute_runs(words, repeats, length)


def test_texts_keep_the_first_period_of_each_run(spark):
    # Made-up texts, odd ones included.
    texts = [(1, "go a b a b a b a b stop"), (2, "x " * 7), (3, None), (4, ""), (5, " \t\n"), (6, "no  loop\nhere"),
             (7, "\x85é " * 6), (7, "\x85é " * 6), (None, "a a a a a a")]
    docs = spark.createDataFrame([(i, text, "de", 0) for i, text in texts], "doc_id long, text string, lang string, runs int")
    rows = sorted(periodic_runs(docs).collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    assert [r.collapsed for r in rows] == ["go a b stop", "x", "", "", "", "no loop here", "\x85é", "\x85é", "a"]
    assert [tuple(run) for run in rows[0].runs] == [(1, 8, 2)]
    assert [len(r.runs) for r in rows] == [1, 1, 0, 0, 0, 0, 1, 1, 1]


def test_report_names_the_longest_run_and_takes_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c"), (2, "a b")], "doc_id long, text string")
    first, second = run_report(docs).orderBy("doc_id").collect()
    assert tuple(first)[1:6] == (2, 6, 8, 2, 4000)
    assert tuple(second)[1:6] == (0, None, None, None, None)
    assert run_report(docs.limit(0)).count() == 0
