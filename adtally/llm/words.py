"""Words of many texts at once: array code over the UTF-8 bytes of an Arrow string column.

A word is a run of digits, letters or characters beyond ASCII, with A-Z in lower case.  Each word is
known by a 64-bit hash; two different words share one with a chance of about 1 in 10^19, so equal
hashes are taken as equal words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
#: Texts are taken in groups of about this many bytes, so arrays stay small; a longer text is a group of its own.
GROUP_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(_BASE)) | U64(1)

_WORD_BYTES = np.zeros(256, np.uint8)
for _b in [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]:
    _WORD_BYTES[_b] = _b
for _b in range(0x41, 0x5B):
    _WORD_BYTES[_b] = _b + 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets where each begins (one more offset than texts); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(ends, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(at), np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def groups(offsets: np.ndarray, most: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``most`` bytes together."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, min(last, n)
        first = last


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, U64), np.full(n, pow(_BASE, -1, 1 << 64), U64)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans are in order and don't overlap."""
    out, step, i = np.empty(len(starts), U64), 1 << 18, 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + step, "right")))
        size = int(ends[j - 1] - low)
        up, down = _powers(1 << max(18, (size - 1).bit_length()))
        total = np.zeros(size + 1, U64)
        np.cumsum(_BYTE_VALUES[data[low : low + size]] * up[:size], out=total[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (total[b] - total[a]) * down[a]
        i = j
    return mix(out + (ends - starts).astype(U64))


def run_edges(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``inside`` holds; a run never crosses into the next text."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = offsets[(offsets > 0) & (offsets < len(inside))]
    before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[cut], after[cut - 1] = False, False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (one more than texts)."""
    folded = _WORD_BYTES[data]
    starts, ends = run_edges(folded > 0, offsets)
    return span_hashes(folded, starts, ends), np.searchsorted(starts, offsets)


def windows(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words, and the text of each.

    A text with fewer words, but not none, has one window of all its words.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    n = len(words)
    whole = np.zeros(n, bool)
    if n >= width:
        whole[: n - width + 1] = text[: n - width + 1] == text[width - 1 :]
    counts = np.diff(first)
    whole[first[:-1][(counts > 0) & (counts < width)]] = True
    at = np.flatnonzero(whole)
    out = np.zeros(len(at), U64)
    for k in range(width):
        there = np.minimum(at + k, n - 1)
        same = (at + k < n) & (text[there] == text[at])
        out = mix(out * U64(_BASE) + np.where(same, words[there], U64(k + 1)))
    return out, text[at]
