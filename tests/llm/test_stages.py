"""Pipeline stages on tables whose own columns are named like the stages' measures."""

from __future__ import annotations

import random

from offerlens.llm import mixing, quality_rules


def test_stages_keep_columns_named_like_their_measures(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(f"word{rng.randrange(500)}" for _ in range(90)), lang, "s", i, i) for i, lang in enumerate(["en", "de"] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words long, n_tokens long")
    kept = quality_rules.keep_good_documents(spark, docs, "")
    assert kept.columns == docs.columns and all(row.n_words == row.n_tokens == row.doc_id for row in kept.collect())
    mixed = mixing.mix_languages(spark, docs, "")
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_words", "n_tokens", "rate", "copy"]
    assert {row.n_tokens for row in mixed.collect()} == {90}
