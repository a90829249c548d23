"""Chunk-wise encoding against the tokenizer library on whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from offerlens.llm import shared_chunks as sc


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], sc.VOCABULARY)


@pytest.fixture(scope="module")
def codec(vocabulary) -> sc.Codec:
    with open(vocabulary, encoding="utf-8") as f:
        return sc.Codec(f.read())


def _passage(rng: random.Random, words: int) -> str:
    """Made-up text with odd spaces, signs, letters and a special token."""
    kinds = ["the", "Größe", "don't", "12,50", "...", "日本", "\n\n", "\t", "  ", "\xa0", "<|endoftext|>", "'re", "é", "x" * 40]
    return "".join(rng.choice(kinds) + rng.choice(["", " ", " "]) for _ in range(words))


def test_texts_with_known_chunks_encode_as_whole_texts(codec, vocabulary):
    library, rng = Tokenizer.from_file(vocabulary), random.Random(3)
    for _ in range(150):
        data = _passage(rng, rng.randint(1, 900)).encode()
        edges = sc.cuts(np.frombuffer(data, np.uint8), np.array([0, len(data)])).tolist()
        edges += [i for i in (rng.randrange(len(data)) for _ in range(9)) if data[i] & 0xC0 != 0x80]
        edges = sorted(set(edges))
        known = [(a, codec.encode(data[a:b].decode()).tobytes()) for a, b in zip(edges[:-1], edges[1:], strict=True)
                 if rng.random() < 0.8]
        ids = sc.encode_with(codec, data, known)
        assert ids.tolist() == library.encode(data.decode(), add_special_tokens=False).ids
        assert codec.decode(ids) == data.decode()


def test_a_known_chunk_that_disagrees_is_encoded_anew(codec):
    data = b" ".join(b"word%d" % i for i in range(60))
    wrong = codec.encode(data.decode()).copy()
    wrong[-40:] = codec.encode(" x")[0]                  # same number of tokens, other text
    assert codec.decode(sc.encode_with(codec, data, [(0, wrong[:30].tobytes())])) == data.decode()


def test_documents_sharing_passages(spark, vocabulary):
    library, rng = Tokenizer.from_file(vocabulary), random.Random(5)
    shared = _passage(rng, 3000)
    texts = [_passage(rng, 50) + shared[rng.randrange(900):] + _passage(rng, 50) for _ in range(12)]
    texts += [shared, shared, None, "", " ", "y" * 3000, "y" * 3000]
    docs = spark.createDataFrame([(i, text, "other") for i, text in enumerate(texts)], "doc_id long, text string, ids string")
    for row in sc.encoded_texts(docs, vocabulary).collect():
        text = texts[row.doc_id] or ""
        assert row.decoded == text
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert sc.encoded_texts(docs.limit(0), vocabulary).count() == 0
