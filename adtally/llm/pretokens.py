"""Token ids and token counts of texts through a cache of pre-token encodings.

Byte-pair encoders split a text into pre-tokens (words, numbers, runs of signs, white space) and encode
each by itself.  The split is done here by array code over bytes, and only pre-tokens not met before
go to the tokenizer.  That holds for texts of ASCII and Latin-1 letters; any other text, and one that
holds a special string, goes to the tokenizer whole, so results are always the tokenizer's own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from adtally.llm.words import groups, run_edges, span_hashes, text_bytes

LETTER, DIGIT, SPACE, SIGN, OTHER = 1, 2, 3, 4, 0
_KIND = np.full(256, OTHER, np.uint8)
_KIND[0x21:0x7F] = SIGN
_KIND[[0x09, 0x0A, 0x0D, 0x20]] = SPACE
_KIND[0x30:0x3A] = DIGIT
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

#: Encodings that a worker keeps before it starts anew; bounds its memory.
MAX_KEPT = 300_000


@lru_cache(4)
def tokenizer(path: str):
    """The tokenizer in a JSON file, once for each worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def kinds(data: np.ndarray) -> np.ndarray:
    """The kind of each byte; both bytes of a Latin-1 letter are LETTER, anything else beyond ASCII is OTHER."""
    kind = _KIND[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kind[lead] = kind[lead + 1] = LETTER
    return kind


def _contractions(data: np.ndarray, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each apostrophe that begins a pre-token, the length of 's, 't, 're, 've, 'm, 'll or 'd there, else 0."""
    a, b = (data[np.minimum(at + k, len(data) - 1)] for k in (1, 2))
    one = (at + 1 < ends) & np.isin(a, np.frombuffer(b"stmd", np.uint8))
    pair = a.astype(np.int64) * 256 + b
    two = (at + 2 < ends) & np.isin(pair, [int.from_bytes(x, "big") for x in (b"re", b"ve", b"ll")])
    return np.where(one, 2, np.where(two, 3, 0))


def split_bytes(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, spaces: bool) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the pre-tokens.

    With ``spaces``, a space joins the word after it and other white space is kept; without, white
    space goes and every digit is a pre-token.
    """
    n = len(data)
    cut = offsets[(offsets > 0) & (offsets < n)]
    start = np.zeros(n + 1, bool)
    start[1:n] = kind[1:] != kind[:-1]
    start[0] = start[n] = True
    start[cut] = True
    if not spaces:
        start[:n] |= kind == DIGIT
    quote = np.flatnonzero((data == 0x27) & start[:n])
    if spaces and len(quote):  # after a plain space the apostrophe belongs to that space's pre-token
        text_start = np.isin(quote, offsets)
        quote = quote[text_start | (data[np.maximum(quote - 1, 0)] != 0x20)]
    if len(quote):
        end_of_text = offsets[np.searchsorted(offsets, quote, "right")]
        length = _contractions(data, quote, end_of_text)
        quote, length = quote[length > 0], length[length > 0]
        start[quote + 1] = False
        start[quote + length] = True
    if spaces:
        first, last = run_edges(kind == SPACE, offsets)
        last = last - 1
        inner = np.isin(last + 1, offsets, invert=True)  # white space at the end of a text stays whole
        joined = last[inner]
        start[joined] = True
        plain = joined[data[joined] == 0x20]
        start[plain + 1] = False
    edge = np.flatnonzero(start)
    begin, end = edge[:-1], edge[1:]
    if not spaces:
        word = kind[begin] != SPACE
        begin, end = begin[word], end[word]
    return begin, end


def lower(data: np.ndarray) -> np.ndarray:
    """ASCII and Latin-1 letters in lower case."""
    out = _LOWER[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    after = after[(data[after] < 0x9F) & (data[after] != 0x97)]
    out[after] += 32
    return out


def distinct_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each span the number of its value; the values' hashes; for each value the first span that has it."""
    import pandas as pd

    codes, hashes = pd.factorize(span_hashes(data, begin, end))
    first = np.zeros(len(hashes), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return codes, hashes, first


class Encodings:
    """Token ids of single pre-tokens by hash, filled as they turn up."""

    def __init__(self, path: str):
        self.path = path
        self.special = [t.content.encode() for t in tokenizer(path).get_added_tokens_decoder().values()]
        self.known: dict[int, bytes] = {}  # ids as 32-bit values

    def encode(self, text: bytes) -> np.ndarray:
        return np.array(tokenizer(self.path).encode(text.decode(), add_special_tokens=False).ids, np.uint32)

    def look_up(self, hashes: np.ndarray, text_of) -> list[bytes]:
        """The ids for each hash; ``text_of(k)`` gives the k-th pre-token's bytes."""
        if len(self.known) > MAX_KEPT:
            self.known.clear()
        out = []
        for k, h in enumerate(hashes.tolist()):
            ids = self.known.get(h)
            if ids is None:
                ids = self.known[h] = self.encode(text_of(k)).tobytes()
            out.append(ids)
        return out


def plain_texts(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, special: list[bytes]) -> np.ndarray:
    """Which texts the array split covers."""
    n = len(offsets) - 1
    odd = np.searchsorted(offsets, np.flatnonzero(kind == OTHER), "right") - 1
    plain = np.ones(n, bool)
    plain[odd] = False
    raw = data.tobytes()
    for mark in special:
        at = raw.find(mark)
        while at >= 0:
            plain[np.searchsorted(offsets, at, "right") - 1] = False
            at = raw.find(mark, at + 1)
    return plain


def token_ids(texts: pa.Array, cache: Encodings) -> Iterator[np.ndarray]:
    """The token ids of each text in order, for a byte-level encoder that keeps white space; null is empty."""
    data, offsets = text_bytes(texts)
    for a, b in groups(offsets):
        own, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        if not len(own):
            yield from (np.zeros(0, np.uint32) for _ in range(a, b))
            continue
        kind = kinds(own)
        plain = plain_texts(own, at, kind, cache.special)
        begin, end = split_bytes(own, at, kind, spaces=True)
        keep = plain[np.searchsorted(at, begin, "right") - 1]
        begin, end = begin[keep], end[keep]
        codes, hashes, first = distinct_spans(own, begin, end)
        parts = cache.look_up(hashes, lambda k: own[begin[first[k]] : end[first[k]]].tobytes())
        size = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        flat = np.frombuffer(b"".join(parts), np.uint32)
        low, n = np.cumsum(size) - size, size[codes]
        total = np.concatenate([[0], np.cumsum(n)])
        ids = flat[np.arange(total[-1]) - np.repeat(total[:-1] - low[codes], n)]
        cuts = total[np.searchsorted(begin, at)]
        for t in range(b - a):
            yield ids[cuts[t] : cuts[t + 1]] if plain[t] else cache.encode(own[at[t] : at[t + 1]].tobytes())
