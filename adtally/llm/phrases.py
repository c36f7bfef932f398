"""Collocations: phrases that occur far more often than their parts would by chance.

Frequent phrases are mined by Toivonen's method.  A sample of the documents proposes phrases.  A full pass then
counts every phrase whose two parts, without its last and without its first word, were proposed: these are the
proposed phrases and their negative border, the shortest phrases that were not.  When the border holds a phrase
that is frequent after all, longer ones may have been missed, so it is proposed too and a further pass counts what
that adds, until no border fails.  The result is exact whatever the sample; only the number of passes depends on it.

Borders are large and most of their phrases are rare, so these passes count short hashes, which can only count too
much.  A last pass counts the phrases whose hash reached the least count by their words.

Proposed phrases reach the tasks as a bitmap of their hashes, of a fixed greatest size.  Two phrases that share a
bit only cause one more phrase to be counted, so nothing is lost when there are more phrases than bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.frames import cut_lineage, lookup_join, with_workers
from adtally.llm.words import U64, groups, mix, run_edges, span_hashes, text_bytes

LONGEST = 5
#: Texts are counted in blocks of about this many bytes; a longer text is cut between its pieces.
BLOCK_BYTES = 4 << 20
#: Bits of the bitmap for each proposed phrase, and its least and greatest size (16 MB).
BITS_EACH, LEAST_BITS, MOST_BITS = 64, 1 << 20, 1 << 27
#: The part of a phrase's hash that borders are counted by.
SHORT = U64((1 << 40) - 1)
#: Bits of one row of Spark's bitmap aggregation.
BUCKET = 4096 * 8

WORD, SPACE, BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = SPACE
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = BREAK
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[0x41:0x5B] += 32
_BASE = U64(0x9E3779B97F4A7C15)


@lru_cache(4096)
def _seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """``bytes, offsets, first text``: some texts, or a part of one long text that ends between two pieces."""
    data, offsets = text_bytes(texts)
    for a, b in groups(offsets, BLOCK_BYTES):
        part = data[offsets[a] : offsets[b]]
        if b > a + 1 or len(part) <= BLOCK_BYTES:
            yield part, offsets[a : b + 1] - offsets[a], a
            continue
        breaks = np.flatnonzero(_KIND[part] == BREAK)
        wanted = np.searchsorted(breaks, np.arange(BLOCK_BYTES, len(part), BLOCK_BYTES))
        cuts = np.unique(np.concatenate([[0], breaks[wanted[wanted < len(breaks)]], [len(part)]]))
        for low, high in zip(cuts[:-1], cuts[1:]):
            yield part[low:high], np.array([0, high - low]), a


def _inside(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    at = (codes & U64(8 * len(bits) - 1)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


class _Words:
    """The words of a block of texts, and which follow each other within a piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray):
        kind, folded = _KIND[data], _FOLDED[data]
        self.start, end = run_edges(kind == WORD, offsets)
        self.text = np.searchsorted(offsets, self.start, "right") - 1
        piece = np.cumsum(kind == BREAK)[self.start] if len(self.start) else self.start
        self.follows = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])
        self.codes = mix(span_hashes(folded, self.start, end) ^ seeds[self.text])
        # All words again, each followed by one space, so that a phrase is one stretch of bytes.
        self.size = end - self.start
        self.place = np.cumsum(self.size + 1) - self.size - 1
        self.bytes = np.full(int((self.size + 1).sum()), 0x20, np.uint8)
        letters = np.ones(len(self.bytes), bool)
        letters[self.place + self.size] = False
        self.bytes[letters] = folded[kind == WORD]

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``words, codes, whole``: for each length the hash of the phrase at each word, and whether it lies in one piece."""
        codes, whole = self.codes, np.ones(len(self.codes), bool)
        yield 1, codes, whole
        for k in range(2, longest + 1):
            if len(codes) < 2:
                return
            codes = mix(codes[:-1] * _BASE + self.codes[k - 1 :])
            whole = whole[:-1] & self.follows[k - 2 :]
            yield k, codes, whole

    def spelled(self, at: np.ndarray, k: int) -> pa.Array:
        """The phrases of ``k`` words at these words."""
        low = self.place[at]
        size = self.place[at + k - 1] + self.size[at + k - 1] - low
        ends = np.concatenate([[0], np.cumsum(size)])
        from_byte = np.repeat(low - ends[:-1], size) + np.arange(ends[-1])
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(self.bytes[from_byte]))


def _languages(column: pa.Array) -> tuple[list[str], np.ndarray]:
    names = column.to_pylist()
    return names, np.array([_seed(n) for n in names], U64)


def _sums(texts: DataFrame, count) -> DataFrame:
    """``code, times``: what ``count(words)`` gives for each block, as pairs of hashes and a mark for each, summed.

    The mark is the lowest bit of ``code``; the hash, shortened, is the rest.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = _languages(batch.column(0))[1]
            for data, offsets, a in _blocks(batch.column(1)):
                for codes, marks in count(_Words(data, offsets, seeds[a:])):
                    code, times = np.unique((codes & SHORT) << U64(1) | marks, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(times)], ["code", "times"])

    return texts.mapInArrow(each, "code long, times long").groupBy("code").agg(F.sum("times").alias("times"))


def proposed_phrases(texts: DataFrame, least: int) -> DataFrame:
    """``code``: hashes of the phrases, up to one word short of the longest, that occur ``least`` times in ``texts`` (``lang, text``)."""

    def count(words: _Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, codes, whole in words.phrases(LONGEST - 1):
            yield codes[whole], np.zeros(int(whole.sum()), U64)

    return _sums(texts, count).where(F.col("times") >= least).select(F.expr("code >> 1").alias("code"))


def bitmap(codes: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of ``bits`` bits (a power of two), with the bit of each hash set."""
    at = F.col("code").bitwiseAND(F.lit(bits - 1))
    rows = codes.groupBy(F.floor(at / BUCKET).alias("bucket")).agg(F.expr(f"bitmap_construct_agg((code & {bits - 1}L) % {BUCKET})").alias("part"))
    out = np.zeros(bits // 8, np.uint8)
    for row in rows.collect():
        out[row["bucket"] * (BUCKET // 8) :][: BUCKET // 8] = np.frombuffer(row["part"], np.uint8)
    return out


def _bits_for(n: int) -> int:
    return min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_EACH * n).bit_length()))


def counted_phrases(texts: DataFrame, proposed: np.ndarray, before: np.ndarray | None = None) -> DataFrame:
    """``code, failed, times``: counts of the phrases in ``proposed`` and on its border, by hash.

    Those counted with the bitmap ``before`` are left out.  ``failed`` marks phrases of the border that can be part of longer ones.
    """
    sent = texts.sparkSession.sparkContext.broadcast((proposed, before))

    def count(words: _Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        now, earlier = sent.value
        known = old = np.zeros(0, bool)
        for k, codes, whole in words.phrases(LONGEST):
            wanted = whole
            if k > 1:
                wanted = whole & known[:-1] & known[1:]
                if earlier is not None:
                    wanted &= ~(old[:-1] & old[1:])
            known = _inside(now, codes)
            old = known if earlier is None else _inside(earlier, codes)
            if k > 1 or earlier is None:
                yield codes[wanted], (~known[wanted] & (k < LONGEST)).astype(U64)

    return _sums(texts, count).select(F.expr("code >> 1").alias("code"), (F.col("code") % 2 == 1).alias("failed"), "times")


def spelled_phrases(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``lang, phrase, a``: exact counts of all phrases whose hash is in ``frequent``; the empty phrase counts all words."""
    sent = texts.sparkSession.sparkContext.broadcast(frequent)

    def rows(lang: list[str], phrase: pa.Array, times: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), phrase, pa.array(times)], ["lang", "phrase", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, seeds = _languages(batch.column(0))
            for data, offsets, a in _blocks(batch.column(1)):
                words = _Words(data, offsets, seeds[a:])
                text, times = np.unique(words.text, return_counts=True)
                yield rows([names[a + t] for t in text], pa.array([""] * len(text), pa.string()), times)
                for k, codes, whole in words.phrases(LONGEST):
                    where = np.flatnonzero(whole & _inside(sent.value, codes))
                    _, first, times = np.unique(codes[where], return_index=True, return_counts=True)
                    at = where[first]
                    yield rows([names[a + t] for t in words.text[at]], words.spelled(at, k), times)

    return texts.mapInArrow(count, "lang string, phrase string, times long").groupBy("lang", "phrase").agg(F.sum("times").alias("a"))


def frequent_phrases(texts: DataFrame, least: int, fraction: float, seed: int = 1) -> DataFrame:
    """``lang, phrase, a``: every phrase of up to ``LONGEST`` words that occurs ``least`` times, and the empty phrase with all words."""
    codes = cut_lineage(proposed_phrases(texts.sample(fraction, seed), max(2, round(least * fraction / 2))))
    bits = _bits_for(codes.count())
    proposed, before, found = bitmap(codes, bits), None, None
    while True:
        new = cut_lineage(counted_phrases(texts, proposed, before).where(F.col("times") >= least))
        found = new if found is None else found.unionByName(new)
        more = bitmap(new.where("failed"), bits)
        if not more.any():
            break
        before, proposed = proposed, proposed | more
    return spelled_phrases(texts, bitmap(found, _bits_for(found.count()))).where(F.col("a") >= least)


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(16,0)")


def collocations(documents: DataFrame, least: int = 100, most: int = 2000, fraction: float = 0.1) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``most`` best phrases of two to five words of each language.

    A phrase lies between two of the signs ``. , ; : ! ?`` or line ends, occurs ``a >= least`` times and is scored by
    ``floor(1000 * a * n / (l * r))``, where ``n`` is the number of words of the language and ``l`` and ``r`` count the
    two parts at the cut that gives the least score.  A phrase that occurs only within one longer phrase is left out.
    Words are compared with A-Z in lower case.  Null text is empty, a null ``lang`` is ``und``; rows that repeat
    count each; an empty table gives no phrases.  ``fraction`` of the documents propose phrases, which affects
    only the time taken.  Other columns are ignored.
    """
    with_workers(documents.sparkSession)
    texts = documents.where(F.col("text").isNotNull()).select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    found = cut_lineage(frequent_phrases(texts, least, fraction))
    totals = found.where("phrase = ''").select("lang", F.col("a").alias("n"))
    size = F.size(F.split("phrase", " "))
    phrases = found.where("phrase != ''")
    candidates = phrases.where(size > 1)
    # One word more is enough to look at: any longer phrase as frequent holds such a one.
    words = F.split("phrase", " ")
    shorter = F.array(F.array_join(F.slice(words, 1, size - 1), " "), F.array_join(F.slice(words, 2, size - 1), " "))
    covered = phrases.where(size > 2).select("lang", "a", F.explode(shorter).alias("phrase")).distinct()
    kept = candidates.join(covered, ["lang", "phrase", "a"], "left_anti")
    cuts = kept.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"), F.array_join(F.slice(words, F.col("k") + 1, size), " ").alias("right")
    )
    cuts = lookup_join(cuts, phrases.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"], "inner", row_bytes=100)
    cuts = lookup_join(cuts, phrases.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"], "inner", row_bytes=100)
    cuts = lookup_join(cuts, totals, "lang", "inner", row_bytes=100)
    score = F.lit(1000).cast("decimal(4,0)") * _exact("a") * _exact("n")
    cuts = cuts.withColumn("over", score).withColumn("under", _exact("l") * _exact("r")).withColumn("score", F.expr("over div under"))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))
