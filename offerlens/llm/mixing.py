"""Mix documents so that each domain gets its share of the training tokens.

A document may belong to several domains (a German page quoting English), so membership is soft: a
naive Bayes classifier, taught by the documents whose domain is known, gives every document a
probability for each domain. Each document then gets a rate, how often it should be read. Rates
are never negative, start at one, and are moved by projected gradient steps until the expected
tokens of every domain meet their targets.

Everything runs as built-in column expressions. A step needs only the domains' token totals, one
small aggregate; a rate is a function of a document's own probabilities and the steps so far, so
no rates are stored or joined.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.session import cut_lineage
from offerlens.sources.tables import read_table

#: Wanted share of the training tokens per language.
LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
BUCKETS = 1024            # words are counted by hash
LABELLED_DOCUMENTS = 4000  # about so many labelled documents teach the classifier
SPARE = 1.01              # a free total is this much larger, so that shared documents stay at one read
SPACES = " \t\n\x0b\x0c\r"


class DomainModel(NamedTuple):
    """Domains, their log shares, and per bucket the log probability of its words in each domain."""

    domains: tuple[str, ...]
    prior: tuple[float, ...]
    words: tuple[tuple[float, ...], ...]


def _words(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def _bucket(word: Column) -> Column:
    return F.hash(word).bitwiseAND(BUCKETS - 1)


def fit_domains(labelled: DataFrame, domains: list[str], sample: int = LABELLED_DOCUMENTS) -> DomainModel:
    """Learn from rows ``text, domain``; about ``sample`` of them, chosen by hash, are used.

    Rows without text or with another domain are ignored. A domain without rows gets only what
    smoothing gives it.
    """
    labelled = labelled.select("text", "domain").where(F.col("domain").isin(domains) & F.col("text").isNotNull())
    part = max(1, labelled.select("domain").count() // sample)
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(part)) == 0)
    rows = chosen.select("domain", F.explode(_words(F.col("text"))).alias("w")).groupBy(
        "domain", _bucket(F.col("w")).alias("b")).count().collect()          # at most domains x BUCKETS
    counts = np.full((BUCKETS, len(domains)), 0.5)
    for domain, b, n in rows:
        counts[b, domains.index(domain)] += n
    share = counts.sum(axis=0) / counts.sum()
    logs = np.log(counts / counts.sum(axis=0))
    logs -= logs.mean(axis=1, keepdims=True)
    return DomainModel(tuple(domains), tuple(np.log(share).tolist()), tuple(map(tuple, logs.tolist())))


def with_domains(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Add ``n_tokens`` and ``domains``, the probability of each domain in the model's order."""
    k = len(model.domains)
    buckets = F.transform(_words(F.col("text")), _bucket)
    df = docs.withColumn("_buckets", buckets)

    def score(i: int) -> Column:
        table = F.from_json(F.lit(str([x[i] for x in model.words])), "array<double>")
        return F.aggregate("_buckets", F.lit(model.prior[i]), lambda total, b: total + F.get(table, b))

    df = df.select(*docs.columns, F.size("_buckets").cast("long").alias("n_tokens"),
                   F.array(*map(score, range(k))).alias("_scores"))
    powers = F.array(*(F.exp(F.get("_scores", F.lit(i)) - F.array_max("_scores")) for i in range(k)))
    df = df.withColumn("_powers", powers)
    total = sum((F.get("_powers", F.lit(i)) for i in range(1, k)), F.get("_powers", F.lit(0)))
    return df.withColumn("domains", F.transform("_powers", lambda x: x / total)).drop("_scores", "_powers")


def _rate(steps: list[np.ndarray]) -> Column:
    rate = F.lit(1.0)
    for step in steps:
        move = sum((F.get("domains", F.lit(i)) * F.lit(float(s)) for i, s in enumerate(step)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - move)
    return rate


def fit_rates(members: DataFrame, shares: list[float], total: float | None = None,
              tolerance: float = 1e-6, max_steps: int = 50) -> list[np.ndarray]:
    """Steps whose rates bring the expected tokens of each domain to its share of ``total``.

    Least squares over the domains' relative errors, by gradient steps in the metric of the
    documents that can still move, projected to rates of zero or more. Without ``total`` the mix is
    as large as needed for no domain to shrink, so documents are repeated rather than thrown away.
    A domain without tokens cannot be raised and stays at zero.
    """
    k = len(shares)
    tokens, member = F.col("n_tokens"), [F.get("domains", F.lit(i)) for i in range(k)]
    steps: list[np.ndarray] = []
    wanted = np.array(shares, float) / sum(shares)
    target = None
    while len(steps) < max_steps:
        rate = _rate(steps)
        sums = members.withColumn("_rate", rate).agg(
            *(F.sum(tokens * m * F.col("_rate")) for m in member),
            *(F.sum(F.when(F.col("_rate") > 0, tokens * a * b)) for a in member for b in member)).first()
        have = np.array([x or 0.0 for x in sums[:k]])
        metric = np.array([x or 0.0 for x in sums[k:]]).reshape(k, k)
        if target is None:
            present = (wanted > 0) & (have > 0)
            largest = (have[present] / wanted[present]).max() if present.any() else 0.0
            target = wanted * (largest * SPARE if total is None else total)
        error = have - target
        if not have.sum() or np.abs(error[present]).max(initial=0) <= tolerance * target.sum():
            break
        steps.append(np.linalg.lstsq(metric, error * (have > 0), rcond=1e-12)[0])
    return steps


def with_rates(members: DataFrame, steps: list[np.ndarray]) -> DataFrame:
    """Add ``rate`` and ``copies``: the rate rounded up or down at random, by a hash of the row."""
    chance = F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(1_000_000)) / 1_000_000
    return members.withColumn("rate", _rate(steps)).withColumn(
        "copies", F.floor(F.col("rate") + chance).cast("long"))


def _language_model(docs: DataFrame) -> DomainModel:
    return fit_domains(docs.select("text", F.col("lang").alias("domain")), list(LANGUAGE_SHARES))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should be read for the languages to get their token shares."""
    docs = read_table(spark, folder, "documents")
    model = _language_model(docs)
    members = cut_lineage(with_domains(docs.select("doc_id", "source", "text"), model).drop("text"))
    rates = with_rates(members, fit_rates(members, list(LANGUAGE_SHARES.values())))
    return rates.select("doc_id", "source", "n_tokens", *(
        F.get("domains", F.lit(i)).alias(f"p_{d}") for i, d in enumerate(model.domains)), "rate", "copies")


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix wants it, numbered by ``copy``.

    ``n_tokens``, ``rate`` and ``copy`` take the place of columns of these names in ``docs``.
    """
    model = _language_model(docs)
    held = docs.select("doc_id", "text", F.struct("*").alias("document"))
    members = cut_lineage(with_domains(held, model).drop("text"))
    mixed = with_rates(members, fit_rates(members, list(LANGUAGE_SHARES.values()))).where("copies > 0")
    own = [f"document.{c}" for c in docs.columns if c not in ("n_tokens", "rate", "copy")]
    return mixed.select(*own, "n_tokens", "rate", F.explode(
        F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
