"""Words of many texts at once, as numpy arrays over the bytes of an Arrow string column.

Python workers receive texts in Arrow batches. Cutting and hashing the words of a whole block of
texts in a few array passes costs a few nanoseconds per byte, where a loop over words costs
hundreds. Words are runs of bytes other than space and the control characters 9 to 13 or, with
``plain``, runs of digits, lower-cased letters and non-ASCII characters. No UTF-8 character is cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20      # texts are handled in blocks of about this size, whatever the batch size
_HASH_BYTES = 1 << 20      # longest stretch hashed with one table of powers
_BASE = 0x9E3779B97F4A7C15
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_IS_PLAIN = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS: list[np.ndarray] = []


class Block(NamedTuple):
    """Texts ``rows`` of a batch: their bytes, and per word its text, start, end and hash."""

    rows: range
    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray     # per text, the number of its first word; one more at the end
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers() -> list[np.ndarray]:
    if not _POWERS:
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(_HASH_BYTES, base, np.uint64)
            steps[0] = 1
            _POWERS.append(np.cumprod(steps, dtype=np.uint64))
    return _POWERS


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``; both starts and ends are in order."""
    power, inverse = _powers()
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = int(np.searchsorted(ends, low + _HASH_BYTES, "right"))
        if j <= i:                      # one span longer than the table
            digest = hashlib.blake2b(data[low:int(ends[i])].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        part = data[low:int(ends[j - 1])]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[part] * power[:len(part)], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * inverse[starts[i:j] - low]
        i = j
    return mix(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a string column, and where each begins; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def blocks(column: pa.Array, plain: bool = False) -> Iterator[Block]:
    """The texts of a string column in blocks, with their words."""
    if not len(column):
        return
    everything, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        low = offsets[row]
        data, bounds = everything[low:offsets[last]], offsets[row:last + 1] - low
        if plain:
            data = _LOWER[data]
        inside = (_IS_PLAIN if plain else _IS_WORD)[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        final = inside.copy()
        final[:-1] &= ~inside[1:]
        edges = bounds[(bounds > 0) & (bounds < len(data))]     # a word ends where its text ends
        first[edges] = inside[edges]
        final[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(final) + 1
        yield Block(range(row, last), data, bounds, starts, ends, np.searchsorted(starts, bounds),
                    hash_spans(data, starts, ends))
        row = last


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = mix(total + words[k:len(words) - size + 1 + k])
    return np.unique(total)


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all strings of ``size`` bytes in ``data``, which has at least that many."""
    power, inverse = _powers()
    out, step = [], _HASH_BYTES - size
    for low in range(0, len(data) - size + 1, step):
        part = data[low:low + step + size - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[part] * power[:len(part)], out=sums[1:])
        out.append(mix((sums[size:] - sums[:-size]) * inverse[:len(part) - size + 1]))
    return np.concatenate(out)
