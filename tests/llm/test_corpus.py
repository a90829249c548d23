"""Corpus operators against brute force, round trips and held-out accuracy, on small built rows."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from offerlens.llm import (decontamination, masked_model, mixing, near_duplicates, quality_grades, quality_rules,
                           repeated_passages, token_counts, toxicity, warc)

SCHEMA = "doc_id long, text string, lang string, n_words string"     # n_words clashes with results


def words(rng: random.Random, n: int, size: int = 900) -> str:
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared passages, and odd ones."""
    rng = random.Random(5)
    out: dict[int, str | None] = {i: words(rng, 120) for i in range(20)}
    out[20] = out[3]
    near = out[4].split()
    near[60] = "changed"
    out[21] = " ".join(near)
    out[22] = words(rng, 30) + " " + " ".join(out[5].split()[20:60]) + " " + words(rng, 30)
    out |= {23: None, 24: "", 25: " \t\n ", 26: "one two", 27: "one two", 28: "é" * 300, 29: "é" * 200,
            30: "same same " * 5000, 31: "x" * 40_000}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "?") for i, t in texts.items()], SCHEMA)


def test_near_duplicates_equal_brute_force(docs, texts):
    def grams(text):
        w = (text or "").split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: grams(t) for i, t in texts.items()}
    expected = {i: min([i] + [j for j, s in sets.items() if g and s and len(g & s) >= 0.8 * len(g | s)])
                for i, g in sets.items()}
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: r.class_id for i, r in got.items()} == expected
    assert got[21].n_links == 1 and got[20].n_copies == 2 and got[20].n_links == 0


def test_large_near_duplicate_group_is_one_class(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_GRAMS", 20_000)      # several blocks
    rng = random.Random(1)
    base = words(rng, 200).split()
    rows = []
    for i in range(150):
        own = list(base)
        own[rng.randrange(200)] = f"edit{i}"
        rows.append((i, " ".join(own)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.class_id, r.n_links) for r in found.collect()} == {(0, 149)}


def test_similar_texts_meet_in_a_crowded_bucket(spark, monkeypatch):
    """Thirty pairs of similar texts share one bucket with each other, and no pair has the same hub."""
    def sign_alike(n, bands, rows):
        def run(batches):
            for batch in signer(n, bands, rows)(batches):
                column = pa.array([[1]] * len(batch), pa.list_(pa.int64()))
                yield batch.set_column(3, "bands", column)
        return run

    signer = near_duplicates._signer
    monkeypatch.setattr(near_duplicates, "_signer", sign_alike)
    rng = random.Random(4)
    rows = []
    for i in range(30):
        text = words(rng, 120)
        rows += [(i, text), (100 + i, text + " more")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (near_duplicates.BLOCK_GRAMS, 2000):       # one block, then many
        monkeypatch.setattr(near_duplicates, "BLOCK_GRAMS", size)
        found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(df).collect()}
        assert found == {i: i % 100 for i, _ in rows}


def test_band_plan_reaches_recall():
    bands, rows = near_duplicates.band_plan(0.8, 0.999, 320)
    assert bands * rows <= 320 and 1 - (1 - 0.8 ** rows) ** bands >= 0.999


def kept_of_passages(texts):
    """What `without_repeats` says of each text, by comparing every string of 50 bytes."""
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for k, s in enumerate(own):
            if s in seen:
                gone[k:k + 50] = True
        seen.update(own)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        spans = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(int)])) == 1))
        expected[i] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return expected


def test_passages_equal_brute_force(docs, texts):
    got = repeated_passages.without_repeats(docs).drop("kept").collect()
    assert {r.doc_id: tuple(r[1:]) for r in got} == kept_of_passages(texts)


def test_passages_in_odd_texts(spark):
    rng = random.Random(5)
    passage, other = (" ".join(words(rng, 40)) for _ in range(2))
    own = [" ".join(words(rng, 12)) for _ in range(8)]
    texts = {1: own[0] + passage + own[1], 2: None, 3: "", 4: passage[:49], 5: other + own[2] + other,
             6: own[3] + passage[20:90] + own[4] + "|" + own[3] + passage[20:90] + own[4],     # cut, and twice in one text
             7: passage[10:80] + other[30:], 8: own[3] + passage[20:90] + own[5], 9: passage, 10: "ab" * 90, 11: "ab" * 80}
    rows = [*texts.items(), (6, texts[6]), (9, texts[9])]      # two rows come twice
    got = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).drop("kept").collect()
    expected = kept_of_passages(texts)
    assert sorted(map(tuple, got)) == sorted((i, *expected[i]) for i, _ in rows)


def test_keys_of_passages_are_shuffled_once(spark, docs):
    docs = docs.select("doc_id", "text")
    stretches = docs.join(repeated_passages._shared_keys(docs), "doc_id")
    spark.conf.set("spark.sql.adaptive.enabled", "false")      # else the plan shows this only after it ran
    try:
        plan = stretches._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("MapInArrow") == 1 and "ReusedExchange" in plan


def test_repeated_words_and_lines(spark):
    rows = [(1, "a b c a b c\nx\nx\n \n#$ y"), (2, None), (3, "one two"), (4, "A A A A")]
    measured = quality_rules.text_measures(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"])
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in measured.collect()}
    assert got == {1: (10, 11, 2, 1, 6), 2: (0, 0, 0, 0, 0), 3: (2, 6, 0, 0, 0), 4: (4, 4, 0, 0, 4)}


def test_rules_keep_good_texts_and_reject_noise(spark):
    rng = random.Random(2)
    good = [(i, words(rng, 200)) for i in range(60)]
    noise = [(100 + i, " ".join(w.upper() + "!!!$$$" for w in words(rng, 200).split())) for i in range(12)]
    df = spark.createDataFrame(good + noise, "doc_id long, text string")
    measures = quality_rules.text_measures(df, ["doc_id"])
    kept = {r.doc_id for r in quality_rules.judge(measures, quality_rules.fit_rules(measures)).where("kept").collect()}
    assert kept == {i for i, _ in good}


def test_benchmark_windows(spark):
    item = "One two, three four five six seven eight nine ten eleven"
    bench = spark.createDataFrame([(7, item), (7, item), (12, "Short ITEM"), (9, None)], "item_id long, text string")
    rows = [(1, "zero " + item.upper() + " twelve"), (2, "a short item here"), (3, None), (4, "nine ten eleven"),
            (5, "short Éitem")]
    got = {r.doc_id: (r.n_words, r.n_hit, list(r.items)) for r in decontamination.contaminated_documents(
        spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()}
    assert got == {1: (13, 11, ["7"]), 2: (4, 2, ["12"]), 3: (0, 0, []), 4: (3, 0, []), 5: (2, 0, [])}


def test_rates_meet_targets(spark):
    rng = random.Random(3)
    rows = [(i, words(rng, 50 + i), "a") for i in range(90)] + [
        (100 + i, words(rng, 80).replace("w", "v"), "b") for i in range(10)] + [(200, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    members = mixing.with_domains(docs, mixing.fit_domains(docs, ["a", "b"]))
    rated = mixing.with_rates(members, mixing.fit_rates(members, [0.5, 0.5])).collect()
    a, b = (sum(r.rate * r.n_tokens * r.domains[k] for r in rated) for k in (0, 1))
    assert a == pytest.approx(b, rel=1e-4) and min(r.rate for r in rated) >= 1


def test_token_totals_for_limits(docs, texts):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    histogram = token_counts.length_histogram(docs, vocabulary).cache()
    lengths = [r.n_tokens for r in histogram.collect() for _ in range(r.n_docs)]
    assert len(lengths) == len(texts)
    for r in token_counts.context_totals(histogram).collect():
        assert r.tokens_at_limit == sum(min(n, r.n_tokens) for n in lengths)
        assert r.docs_longer == sum(n > r.n_tokens for n in lengths)
    assert token_counts.tokens_at_limits(histogram, [100])[100] == sum(min(n, 100) for n in lengths)


def test_toxic_texts_are_found(spark):
    rng = random.Random(4)

    def rows(start, n):                     # made-up texts; "nasty" words stand for insults
        return [(start + i, words(rng, 80) + (" nasty1 w3 nasty2" if i % 8 == 0 else ""), int(i % 8 == 0))
                for i in range(n)]

    model = toxicity.fit_toxicity(spark.createDataFrame(rows(0, 1600), "id long, text string, label int"))
    held = spark.createDataFrame([*rows(1000, 100), (2000, None, 0)], "doc_id long, text string, label int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(held, model).collect()}
    assert all((scores[r.doc_id] >= 0.5) == bool(r.label) for r in held.collect())


def test_grades_keep_their_order(spark):
    rng = random.Random(6)
    marks = ("bad", "fair", "good")
    rows = [(i, words(rng, 40) + f" {marks[i % 3]}" * 10, i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality_grades.fit_grades(df.where("doc_id < 240"), 3)
    assert model.thresholds[0] <= model.thresholds[1]
    graded = quality_grades.grade_texts(df.where("doc_id >= 240"), model).collect()
    means = [np.mean([r.expected_grade for r in graded if r.doc_id % 3 == k]) for k in range(3)]
    assert means[0] + 0.3 < means[1] < means[2] - 0.3


def test_order_of_words_scores_higher_than_noise(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(f"a{(k + i) % 7}" for k in range(150))) for i in range(3000)]
    model = masked_model.fit_masked_model(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1))
    mixed = " ".join(rng.sample(rows[0][1].split(), 150))
    odd = spark.createDataFrame([(1, rows[0][1]), (2, mixed), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r.per_word for r in masked_model.masked_scores(odd, model).collect()}
    assert got[1] > got[2] and got[3] == 0


def test_network_learns_from_every_word():
    code, size = masked_model._coder(np.empty(0, np.uint64)), sum(int(np.prod(s)) for s in masked_model._SHAPES.values())
    texts = [words(random.Random(i), 700) for i in range(5)] + [None, "", "one two"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    parts = list(masked_model._trainer(code, np.zeros(size, np.float32))(iter([batch, batch])))
    assert len(parts) == masked_model.PARTS
    assert {part.column("weight")[0].as_py() for part in parts} == {2 * (5 * 700 + 2)}


def test_learning_uses_its_memory_again():
    """Fresh arrays for each batch would take about as long as the arithmetic."""
    size = sum(int(np.prod(s)) for s in masked_model._SHAPES.values())
    network, codes = masked_model.Network(np.zeros(size, np.float32)), np.arange(masked_model.TRAINING_BATCH)
    context = masked_model._contexts(codes, np.array([0, 1, 1, 3, len(codes)]))
    assert context[:, :4].T.tolist() == [[4096] * 4, [4096, 4096, 2, 4096], [4096, 1, 4096, 4096], [4096, 4096, 4, 5]]
    tracemalloc.start()
    network.logs(context, codes, 1.0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1_000_000


def test_frequent_words_keep_their_codes():
    """Also those whose hashes begin alike."""
    hashes = np.array([7 << 48, (7 << 48) + 5, 3, (7 << 48) + 2, (1 << 64) - 1], np.uint64)
    code = masked_model._coder(hashes)
    assert code(hashes).tolist() == [0, 1, 2, 3, 4]
    assert (code(hashes[:-1] + np.uint64(1)) >= masked_model.FREQUENT).all()


def test_network_stays_stable_on_repetitive_texts(spark):
    """Made-up texts that say one thing over and over do not spoil the scores of the others."""
    rng = random.Random(8)
    rows = [(i, words(rng, 300, 50)) for i in range(40)] + [(100 + i, f"w{i} again " * 20_000) for i in range(3)]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.per_word for r in masked_model.masked_scores(df, masked_model.fit_masked_model(df)).collect()}
    assert min(got[i] for i in range(40)) > -15 and min(got[100 + i] for i in range(3)) > -5


def test_words_that_share_a_code_have_their_own_probability(spark):
    """Two rare words with one code, alone in their texts: their scores differ by their counts alone."""
    names = pa.array([f"rare{i}" for i in range(200)])
    codes = masked_model._coder(np.empty(0, np.uint64))(next(masked_model.blocks(names)).hashes)
    code = np.argmax(np.bincount(codes))
    zebra, quagga = (names[i].as_py() for i in np.flatnonzero(codes == code)[:2])
    rows = [(i, " ".join(f"f{k}" for k in range(masked_model.FREQUENT))) for i in range(5)] + [
        (10, zebra), (11, zebra), (12, quagga), (12, None), (None, f"{quagga} {zebra}"), (None, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in masked_model.masked_scores(df, masked_model.fit_masked_model(df)).collect()}
    assert len(got) == 9 and got[12].n_words == 1 and got[None].n_words == 2
    assert got[10].log_likelihood == pytest.approx(got[11].log_likelihood)
    assert got[10].log_likelihood - got[12].log_likelihood == pytest.approx(np.log(3 / 2), abs=2e-3)


def test_archives_round_trip(spark, tmp_path):
    rng = random.Random(9)
    rows = [(1, "http://a", "x" * 100), (2, None, "x" * 100), (3, "http://c", None), (4, "http://d", ""),
            (5, "http://e", "é\r\n\r\nWARC/1.1\r\n" * 4000), (6, "http://f", words(rng, 20_000))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "archive"))
    got = {int(r.record_id.split(":")[2]): r for r in warc.read_pages(spark, str(tmp_path / "archive")).collect()}
    assert all(r.complete for r in got.values()) and len(got) == len(rows)
    assert {i for i, r in got.items() if r.record_type == "revisit"} == {1, 3}
    for i, _, html in rows:
        data = (html or "").encode()
        assert got[i].payload_bytes == len(data) and got[i].digest == "sha1:" + warc.payload_digest(data)
        assert got[i].record_type == "revisit" or bytes(got[i].payload) == data


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.without_repeats(none).count() == 0
    assert decontamination.contaminated_documents(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    measures = quality_rules.text_measures(none, ["doc_id"])
    assert quality_rules.judge(measures, quality_rules.fit_rules(measures)).count() == 0
    assert masked_model.masked_scores(none, masked_model.fit_masked_model(none)).count() == 0
    members = mixing.with_domains(none, mixing.fit_domains(none.withColumnRenamed("lang", "domain"), ["a", "b"]))
    assert mixing.with_rates(members, mixing.fit_rates(members, [1, 1])).count() == 0
