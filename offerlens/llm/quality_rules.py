"""Weakly supervised quality rules: rules vote, and agreement between them decides.

Each rule looks at one property of a text and votes good, bad or abstains. Nobody says how far a
rule can be trusted: expectation-maximisation estimates, from how often the rules agree over all
documents, how often each votes "good" on good and on bad documents. A document's posterior
probability of being good then weighs all its votes, so one clumsy rule cannot reject a good text.

Everything runs as built-in column expressions. The estimation itself works on the counts of vote
patterns, of which there are at most ``3 ** len(RULES)`` whatever the size of the table.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.session import cut_lineage
from offerlens.sources.tables import read_table

SPACES = " \t\n\x0b\x0c\r"
MIN_WORDS = 50            # shorter texts fail before any vote
MAX_REPEAT_PERCENT = 50   # so do texts with a larger share of words in repeated 3-word windows

#: Each rule: name, measured share, "good" at or below, "bad" from. Between the two it abstains.
RULES = (
    ("symbols", "n_symbols / n_words", 0.02, 0.1),
    ("shouting", "n_capitals / word_chars", 0.12, 0.3),
    ("repeated_lines", "n_dup_lines / n_lines", 0.05, 0.3),
    ("repeated_words", "n_repeat_words / n_words", 0.1, 0.25),
    ("separators", "n_separators / n_words", 0.02, 0.15),
    ("long_words", "abs(word_chars / n_words - 6)", 3.0, 5.0),
)


class RuleModel(NamedTuple):
    """Share of good documents, and per rule how often good and bad ones get the vote "good"."""

    prior: float
    good: tuple[float, ...]
    bad: tuple[float, ...]


def _removed(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def text_measures(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the measures of every text; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    spaces = sum((F.length(text) - F.length(F.replace(text, F.lit(c), F.lit(""))) for c in SPACES), F.lit(0))
    df = docs.select(
        *keep, F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
            F.split(trimmed, "[ \\t-\\r]+")).alias("_words"), lines.alias("_lines"),
        (F.length(text) - spaces).cast("long").alias("word_chars"),
        _removed(text, "[#*$%&|<>]+").cast("long").alias("n_symbols"),
        _removed(text, "[\\p{Lu}!]+").cast("long").alias("n_capitals"),
        _removed(text, "\\|+").cast("long").alias("n_separators"))
    windows = F.when(F.size("_words") < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("_words") - 3, F.lit(0))),
        lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))))
    df = df.select(
        *keep, "word_chars", "n_symbols", "n_capitals", "n_separators", windows.alias("_windows"),
        F.size("_words").cast("long").alias("n_words"), F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))
    # Windows sorted by value, then place: equal neighbours are the repeated ones.
    placed = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
        F.transform("_windows", lambda x, i: F.struct(x.alias("h"), i.alias("i")))))
    df = df.withColumn("_placed", placed)
    repeated = F.filter("_placed", lambda x, i: F.coalesce(x.h == F.get("_placed", i + 1).h, F.lit(False))
                        | F.coalesce(x.h == F.get("_placed", F.when(i > 0, i - 1)).h, F.lit(False)))
    df = df.withColumn("_places", F.sort_array(F.transform(repeated, lambda x: x.i)))
    covered = F.aggregate(
        F.transform("_places", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("_places", i + 1) - x, F.lit(3)))),
        F.lit(0), lambda total, x: total + x)
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "_windows", "_placed", "_places")


def _votes() -> list[Column]:
    """1 good, 0 bad, null abstains; texts without words get no vote."""
    out = []
    for _, share, good, bad in RULES:
        value = F.when(F.col("n_words") > 0, F.expr(share))
        out.append(F.when(value <= good, 1).when(value >= bad, 0))
    return out


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def fit_rules(measures: DataFrame, rounds: int = 200) -> RuleModel:
    """Estimate the rules' reliability from the vote patterns of all measured documents."""
    names = [name for name, *_ in RULES]
    counted = measures.select(*(v.alias(n) for v, n in zip(_votes(), names, strict=True))).groupBy(
        *names).count().collect()                # at most 3 ** len(RULES) rows
    patterns = [(tuple(row[:-1]), row[-1]) for row in counted]
    prior, good, bad = 0.8, [0.99] * len(names), [0.8] * len(names)
    for _ in range(rounds):
        weight = [[1.0, 0.1, 1.0, 1.0] for _ in names]     # good votes and votes, of good, then of bad
        share, total = 1.0, 2.0
        for votes, n in patterns:
            p = n * _posterior(votes, prior, good, bad)
            share, total = share + p, total + n
            for w, v in zip(weight, votes, strict=True):
                if v is not None:
                    w[0], w[1], w[2], w[3] = w[0] + p * v, w[1] + p, w[2] + (n - p) * v, w[3] + n - p
        prior = share / total
        good = [min(0.999, w[0] / (w[1] + 1)) for w in weight]
        bad = [min(max(0.001, w[2] / (w[3] + 1)), g) for w, g in zip(weight, good, strict=True)]
    return RuleModel(prior, tuple(good), tuple(bad))


def _posterior(votes, prior, good, bad) -> float:
    odds = math.log(prior / (1 - prior))
    for v, g, b in zip(votes, good, bad, strict=True):
        if v is not None:
            odds += math.log(g / b) if v else math.log((1 - g) / (1 - b))
    return 1 / (1 + math.exp(-odds))


def quality(model: RuleModel) -> Column:
    """Posterior probability that a measured document is good."""
    odds = F.lit(math.log(model.prior / (1 - model.prior)))
    for vote, g, b in zip(_votes(), model.good, model.bad, strict=True):
        odds += F.when(vote == 1, math.log(g / b)).when(vote == 0, math.log((1 - g) / (1 - b))).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def judge(measures: DataFrame, model: RuleModel) -> DataFrame:
    """Add ``base_failed``, ``quality`` and ``kept`` to measured documents."""
    return measures.withColumn("base_failed", base_failed()).withColumn("quality", quality(model)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, quality probability and verdict of every document."""
    measures = cut_lineage(text_measures(read_table(spark, folder, "documents"), ["doc_id"]))
    return judge(measures, fit_rules(measures)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "quality")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the rules reject.

    Texts and measures are written side by side and read back: no text is shuffled, none is measured
    twice, and repeated or missing ids cannot go wrong.
    """
    held = docs.select("text", F.struct("*").alias("document"))        # columns named like a measure stay apart
    measures = cut_lineage(text_measures(held, ["document"]))
    return judge(measures, fit_rules(measures)).where("kept").select("document.*")
