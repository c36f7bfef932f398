"""Quality of texts: exact counts with fixed rules, then a classifier learned from labelled texts.

The classifier is a logistic regression over hashed n-grams of words and of characters.  A text's features are the
shares of its n-grams, so its score is the mean weight of its n-grams, whatever its length.  A fifth of the labelled
texts calibrates the scores as probabilities.  Training runs as Spark jobs; the weights, of a fixed size, go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import cut_lineage, with_workers
from adtally.llm.words import U64, groups, mix, run_edges, span_hashes, text_bytes

BITS = 16
#: Lengths of the n-grams of words and of bytes.
WORD_GRAMS, BYTE_GRAMS = (1, 2), (1, 3)
#: A text needs so many words, and at most this share of them may stand in repeated windows of ``WINDOW`` words.
LEAST_WORDS, MOST_REPEATED, WINDOW = 50, 0.5, 3
#: The least calibrated probability of good quality.
LEAST_QUALITY = 0.5

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[*b"#*$%&|<>"]] = True
_BASE = U64(0x9E3779B97F4A7C15)


def _each(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])


def _repeated(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which codes occur more than once for their owner, and which of these aren't the first."""
    if not len(codes):
        return np.zeros(0, bool), np.zeros(0, bool)
    _, first, which, times = np.unique(mix(codes ^ mix(owner.astype(U64) + U64(1))), return_index=True, return_inverse=True, return_counts=True)
    return times[which] > 1, first[which] != np.arange(len(codes))


@dataclass
class Words:
    """The words of a block of texts: a hash of each, and each text's first (one more than texts)."""

    start: np.ndarray
    codes: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    start, end = run_edges(~_SPACE[data], offsets)
    return Words(start, span_hashes(data, start, end) if len(start) else np.zeros(0, U64), np.searchsorted(start, offsets))


def rule_counts(data: np.ndarray, offsets: np.ndarray, words: Words) -> list[np.ndarray]:
    """For each text: words, code points in words, symbols, repeated lines, words in repeated windows."""
    points = ~_SPACE[data] & (data & 0xC0 != 0x80)
    n, text = len(offsets) - 1, words.text
    # Lines that hold a word.
    start, end = run_edges(data != 0x0A, offsets)
    full = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[full], end[full]
    line_text = np.searchsorted(offsets, start, "right") - 1
    _, again = _repeated(span_hashes(data, start, end) if len(start) else np.zeros(0, U64), line_text)
    covered = np.zeros(len(words.codes) + 1, np.int64)
    if len(words.codes) >= WINDOW:
        last = len(words.codes) - WINDOW + 1
        codes = words.codes[:last]
        for k in range(1, WINDOW):
            codes = mix(codes * _BASE + words.codes[k : last + k])
        whole = np.flatnonzero(text[:last] == text[WINDOW - 1 :])
        found = whole[_repeated(codes[whole], text[whole])[0]]
        np.add.at(covered, found, 1)
        np.add.at(covered, found + WINDOW, -1)
    return [
        np.diff(words.first), _each(points, offsets), _each(_SYMBOL[data], offsets),
        np.bincount(line_text[again], minlength=n), _each(np.cumsum(covered[:-1]) > 0, words.first),
    ]


def grams(data: np.ndarray, offsets: np.ndarray, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram the bucket of every one, in order, and each text's first (one more than texts)."""
    for codes, first, lengths, kind in ((words.codes, words.first, WORD_GRAMS, 1), (data.astype(U64), offsets, BYTE_GRAMS, 2)):
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        for n in lengths:
            count = max(0, len(codes) - n + 1)
            gram = np.full(count, 16 * kind + n, U64)
            for k in range(n):
                gram = gram * _BASE + codes[k : k + count]
            whole = np.flatnonzero(text[:count] == text[n - 1 :]) if count else np.zeros(0, np.int64)
            yield (mix(gram[whole]) >> U64(64 - BITS)).astype(np.int64), np.searchsorted(whole, first)


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, Words]]:
    data, offsets = text_bytes(texts)
    for a, b in groups(offsets):
        part, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        yield a, b, part, own, split_words(part, own)


@dataclass
class QualityModel:
    """Weights of the buckets, and the calibration of a score; without weights, nothing was learned."""

    weights: np.ndarray | None
    slope: float = 1.0
    level: float = 0.0

    def scores(self, data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
        total = np.zeros(len(offsets) - 1)
        for bucket, first in grams(data, offsets, words):
            total += _each(self.weights[bucket], first) / np.maximum(1, np.diff(first))
        return total

    def chance(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.level, -500, 500)))


def _features(texts: DataFrame) -> DataFrame:
    """``good, fifth, features`` from ``good, fifth, text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, shares = [], []
            for a, b, data, offsets, words in text_blocks(batch.column(2)):
                kinds = list(grams(data, offsets, words))
                for t in range(b - a):
                    own = [(bucket[first[t] : first[t + 1]]) for bucket, first in kinds]
                    share = np.concatenate([np.full(len(x), 1 / max(1, len(x))) for x in own])
                    total = np.bincount(np.concatenate(own), share, 1 << BITS)
                    buckets.append(np.flatnonzero(total))
                    shares.append(total[buckets[-1]])
            columns = [batch.column(0), batch.column(1), pa.array(buckets, pa.list_(pa.int64())), pa.array(shares, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["good", "fifth", "buckets", "shares"])

    rows = texts.mapInArrow(count, "good double, fifth boolean, buckets array<long>, shares array<double>")
    vector = F.udf(lambda buckets, shares: Vectors.sparse(1 << BITS, buckets, shares), VectorUDT(), useArrow=False)
    return rows.select("good", "fifth", vector("buckets", "shares").alias("features"))


def fit_quality_model(documents: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> QualityModel:
    """Learn from the documents that ``labels`` (``doc_id, quality``) calls good (1) or bad (0).

    At most ``most_labelled`` labels are used, chosen by a hash of their id.  Labels of one value alone teach nothing.
    """
    with_workers(documents.sparkSession)
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull()).select(
        "doc_id", (F.col("quality") > 0).cast("double").alias("good"), F.xxhash64("doc_id").alias("order")
    )
    chosen = chosen.orderBy("order", "good").limit(most_labelled).select("doc_id", "good", (F.pmod("order", F.lit(5)) == 0).alias("fifth"))
    texts = cut_lineage(documents.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("good", "fifth", "text"))
    kinds = {(r["fifth"], r["good"]) for r in texts.select("fifth", "good").distinct().collect()}
    if not {(False, 0.0), (False, 1.0)} <= kinds:
        return QualityModel(None)
    learner = LogisticRegression(labelCol="good", maxIter=30, regParam=0.01, standardization=True)
    fitted = learner.fit(_features(texts.where(~F.col("fifth"))))
    model = QualityModel(fitted.coefficients.toArray(), 1.0, float(fitted.intercept))
    if {(True, 0.0), (True, 1.0)} <= kinds:

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = [model.scores(data, offsets, words) for _, _, data, offsets, words in text_blocks(batch.column(1))]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))], ["good", "score"])

        scored = texts.where("fifth").select("good", "text").mapInArrow(score, "good double, score double")
        line = LogisticRegression(labelCol="good", maxIter=60, regParam=0.001).fit(scored.select("good", array_to_vector(F.array("score")).alias("features")))
        model = QualityModel(model.weights, float(line.coefficients[0]), float(line.intercept))
    return model


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rate_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, the counts of ``COUNTS``, ``base_failed, kept, quality`` for every document.

    Words are separated by ASCII white space.  ``word_chars`` counts code points in words, ``n_symbols`` the signs
    ``# * $ % & | < >``, ``n_dup_lines`` lines with a word that equal an earlier line, and ``n_repeat_words`` the words in
    three-word windows that the text holds more than once.  A text of fewer than 50 words, or with more than half of
    them in such windows, fails; others stay if the model gives them a ``quality`` of at least ``LEAST_QUALITY``.

    Null text has no words.  Without a model, ``quality`` is null and the rules decide alone.  Rows that repeat are
    rated each; an empty table gives an empty result.  Other columns are ignored.
    """
    spark = documents.sparkSession
    with_workers(spark)
    sent = spark.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, chances = [], []
            for _, _, data, offsets, words in text_blocks(batch.column(1)):
                counts.append(np.stack(rule_counts(data, offsets, words)))
                if sent.value.weights is not None:
                    chances.append(sent.value.chance(sent.value.scores(data, offsets, words)))
            table = np.concatenate([np.zeros((len(COUNTS), 0), np.int64), *counts], 1).astype(np.int64)
            failed = (table[0] < LEAST_WORDS) | (table[4] > MOST_REPEATED * table[0])
            learned = sent.value.weights is not None
            chance = np.concatenate([np.zeros(0), *chances]) if learned else np.ones(len(failed))
            quality = pa.array(chance, mask=np.full(len(failed), not learned))
            columns = [batch.column(0), *map(pa.array, table), pa.array(failed), pa.array(~failed & (chance >= LEAST_QUALITY)), quality]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "base_failed", "kept", "quality"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return documents.select("doc_id", "text").mapInArrow(rate, f"doc_id {kind}, {counts}, base_failed boolean, kept boolean, quality double")
