"""Encode texts with a byte-level BPE vocabulary, each chunk that several documents share only once.

1. A rolling hash over the bytes cuts every text into chunks, so equal passages are cut alike wherever
   they stand. Chunks found in several documents are encoded once, in the first of them.
2. A chunk encoded alone is wrong near its ends, where a word or a space run may go on outside. So the
   text around and between the known chunks is encoded anew, from inside one chunk to inside the next.
   It must repeat the known tokens at both ends; where it does not, it reaches further in.

The result is that of the ``tokenizers`` library. Most texts are encoded by ``tiktoken``, which does the
same several times faster. The two may disagree on whether a recent addition to Unicode is a letter, so
texts with characters outside the oldest blocks are left to ``tokenizers``.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.storage import passing, written
from offerlens.llm.text_blocks import text_bytes
from offerlens.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
SPACING = 10               # one place in 2 ** SPACING is a cut
SHORTEST = 128             # a cut this near to the one before is left out
LONGEST = 1 << 16          # longer chunks are not shared
FREQUENT = 1024            # chunks with more than this part of all uses are looked up without a shuffle
_MIX = np.uint64(0x9E3779B97F4A7C15)

#: How a byte-level vocabulary cuts a text before merging bytes; part of the encoding.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_RECENT = re.compile(r"[^\x00-\u02ff\u2010-\u203a\u20ac]")


def _letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Codec:
    """A byte-level BPE vocabulary, from the text of a ``tokenizers`` file."""

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer

        content, letters = json.loads(vocabulary), _letters()
        cutter, model = content["pre_tokenizer"], content["model"]
        merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
        if content["normalizer"] or cutter["type"] != "ByteLevel" or cutter["add_prefix_space"] or merged != sorted(merged):
            raise ValueError("not a plain byte-level vocabulary with its tokens in the order of the merges")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"          # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items()}
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        ranks = {token: i for token, i in ranks.items() if i not in special.values()}
        self.fast = tiktoken.Encoding("fast", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = set(special)
        self.pieces = {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in special.items()}
        self.sizes = np.zeros(max(self.pieces) + 1, np.int64)
        self.sizes[list(self.pieces)] = [len(piece) for piece in self.pieces.values()]

    def encode(self, text: str) -> np.ndarray:
        if _RECENT.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self.fast.encode(text, allowed_special=self.special, disallowed_special=()), np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


def cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where chunks of the texts between ``bounds`` begin and end; no character is cut.

    A place is a cut if the hash of the eight bytes before it says so.
    """
    found = []
    for shift in range(8):
        windows = data[shift:shift + (len(data) - shift) // 8 * 8].view("<u8")
        found.append(np.flatnonzero(windows * _MIX >> np.uint64(64 - SPACING) == 0) * 8 + shift + 8)
    places = np.sort(np.concatenate(found))
    places = places[np.diff(places, prepend=-SHORTEST) >= SHORTEST]
    places = places[places < len(data)]
    places = places[(data[places] & 0xC0) != 0x80]
    places = places[places - 8 >= bounds[np.searchsorted(bounds, places, "right") - 1]]
    return np.union1d(places, bounds)


CHUNK = "key binary, doc_id long, start int, size int"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch.column(1))
        edges = cuts(data[:bounds[-1]], bounds)
        starts, sizes = edges[:-1], np.diff(edges)
        fit = (starts >= bounds[0]) & (sizes >= SHORTEST) & (sizes <= LONGEST)
        starts, sizes = starts[fit], sizes[fit]
        text = np.searchsorted(bounds, starts, "right") - 1
        keys = [blake2b(data[a:a + n], digest_size=16).digest() for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), batch.column(0).take(pa.array(text)),
             pa.array((starts - bounds[text]).astype(np.int32)), pa.array(sizes.astype(np.int32))],
            ["key", "doc_id", "start", "size"])


def _encode_chunks(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary)
        for batch in batches:
            keys, ids = [], []
            for text, chunks in zip(batch.column(0), batch.column(1), strict=True):
                data = text.as_py().encode()
                for chunk in chunks.as_py():
                    keys.append(chunk["key"])
                    ids.append(codec.encode(data[chunk["start"]:chunk["start"] + chunk["size"]].decode()).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.binary())], ["key", "ids"])
    return run


class _Known:
    """A chunk encoded before, and the places in it where a token begins a word with its space."""

    def __init__(self, codec: Codec, data: bytes, start: int, ids: bytes):
        self.ids = np.frombuffer(ids, np.uint32)
        at = start + np.cumsum(codec.sizes[self.ids]) - codec.sizes[self.ids]
        text = np.frombuffer(data, np.uint8)
        inner = np.flatnonzero((text[at] == 32) & (at > start))
        inner = inner[(text[at[inner] - 1] > 32) & (text[at[inner] - 1] < 127)]
        self.tokens, self.places = inner, at[inner]
        self.low, self.high = 0, len(inner) - 1             # the word breaks between which it is trusted

    def usable(self) -> bool:
        return self.high - self.low >= 2


def encode_with(codec: Codec, data: bytes, known: list[tuple[int, bytes]]) -> np.ndarray:
    """Token ids of a text of which some chunks, ``start`` and ids, have been encoded alone.

    Whatever lies outside the chunks is encoded together with one word or more of each neighbouring
    chunk. The result stands once those words have the tokens that the chunk gave them.
    """
    chunks = [chunk for chunk in (_Known(codec, data, *pair) for pair in known) if chunk.usable()]
    done: dict[tuple[int, int], np.ndarray] = {}
    while True:
        edges = [None, *chunks, None]
        parts, agreed = [], True
        for left, right in zip(edges[:-1], edges[1:], strict=True):
            start = left.places[left.high - 1] if left else 0
            end = right.places[right.low + 1] if right else len(data)
            if (start, end) not in done:
                done[start, end] = codec.encode(data[start:end].decode())
            ids = done[start, end]
            if left:
                overlap = left.ids[left.tokens[left.high - 1]:left.tokens[left.high]]
                if not np.array_equal(ids[:len(overlap)], overlap):
                    left.high, agreed = left.high - 1, False
            if right:
                overlap = right.ids[right.tokens[right.low]:right.tokens[right.low + 1]]
                if not np.array_equal(ids[len(ids) - len(overlap):], overlap):
                    right.low, agreed = right.low + 1, False
                parts += [ids, right.ids[right.tokens[right.low + 1]:right.tokens[right.high - 1]]]
            else:
                parts.append(ids)
        if agreed:
            return np.concatenate(parts)
        chunks = [chunk for chunk in chunks if chunk.usable()]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts made smaller for the way to the task that encodes them."""
    packer = pa.Codec("zstd")
    for batch in batches:
        texts = [(text.as_py() or "").encode() for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(text) for text in texts], pa.int64()),
             pa.array([packer.compress(text, asbytes=True) for text in texts], pa.binary())], ["doc_id", "size", "packed"])


def _encode_texts(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, packer = Codec(vocabulary), pa.Codec("zstd")
        for batch in batches:
            ids, decoded = [], []
            for size, packed, known in zip(*batch.columns[1:], strict=True):
                text = packer.decompress(packed.as_buffer(), size.as_py(), asbytes=True).decode()
                pairs = [(chunk["start"], chunk["ids"]) for chunk in known.as_py() or ()]
                ids.append(encode_with(codec, text.encode(), sorted(pairs)) if pairs else codec.encode(text))
                decoded.append(codec.decode(ids[-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                 pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])
    return run


def encoded_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids, decoded`` for each row of ``docs`` (``doc_id, text``).

    ``ids`` holds the token ids as little-endian 32-bit numbers and ``decoded`` the text made from them.
    ``vocabulary`` is a byte-level ``tokenizers`` file that the driver can read; it is sent to the tasks.
    Special tokens written out in a text are encoded as such; none are added. A null text is empty.
    Ids must be unique and not null; further columns are ignored.
    """
    with open(vocabulary, encoding="utf-8") as f:
        vocabulary = f.read()
    docs = docs.select("doc_id", "text")
    with passing(docs.mapInArrow(_chunks, CHUNK), "chunks") as chunks:
        shared = chunks.groupBy("key").agg(F.count("*").alias("uses"), F.min(F.struct("doc_id", "start", "size")).alias(
            "first")).where("uses > 1")
        firsts = shared.groupBy(F.col("first.doc_id").alias("doc_id")).agg(
            F.collect_list(F.struct("key", "first.start", "first.size")).alias("chunks"))
        encoding = docs.join(firsts, "doc_id").select("text", "chunks").mapInArrow(
            _encode_chunks(vocabulary), "key binary, ids binary")
        with passing(encoding, "encoded-chunks") as encoded:
            # A chunk that makes up more than a share of all uses is looked up without a shuffle.
            most = chunks.count() // FREQUENT
            frequent = F.broadcast(encoded.join(shared.where(F.col("uses") > most).select("key"), "key"))
            looked_up = chunks.join(frequent, "key", "left").select("key", "doc_id", "start", "ids")
            uses = looked_up.where("ids IS NOT NULL").drop("key").unionByName(
                looked_up.where("ids IS NULL").drop("ids").join(encoded, "key").drop("key"))
            known = written(uses.groupBy("doc_id").agg(
                F.collect_list(F.struct("start", "ids")).alias("known")), "known-chunks")
    packed = docs.mapInArrow(_pack, "doc_id long, size long, packed binary")
    return packed.join(known, "doc_id", "left").mapInArrow(
        _encode_texts(vocabulary), "doc_id long, ids binary, decoded string")


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text made from them.

    ``vocabulary`` defaults to a file in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encoded_texts(read_table(spark, folder, "documents"), vocabulary).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
