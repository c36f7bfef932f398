"""Benchmark passages in documents: a prefix-filtered set join.

Every item is cut into windows of ten consecutive words.  A document holds a window only if it holds
all of its words, so one word of each window is enough to find candidates: its rarest in the corpus.
Documents look up just these words, candidates that would begin before or end after the document are
left out by position and length, and the rest is compared word by word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import cut_lineage, free_name, with_workers
from adtally.llm.words import groups, text_bytes, word_hashes

RESULT = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
PART = "n_words long, spans array<long>, items array<string>"


@dataclass
class ItemWindows:
    """Distinct windows of a block of items, and for each prefix word the windows it leads to."""

    words: np.ndarray  # window x width, 0 beyond the window's length
    length: np.ndarray
    items: list[list[str]]  # ids of the items that hold the window
    key: np.ndarray  # prefix words, sorted; one entry for each window
    back: np.ndarray  # words of the window before its prefix word, by entry
    window: np.ndarray  # by entry


def _item_words(texts: pa.Array) -> list[np.ndarray]:
    words, first = word_hashes(*text_bytes(texts))
    return [words[a:b] for a, b in zip(first[:-1], first[1:])]


def build_windows(ids: list[str], words: list[np.ndarray], counts: dict[int, int], width: int) -> ItemWindows:
    """Windows of the items; ``counts`` holds how often the corpus has each word."""
    found: dict[bytes, set[str]] = {}
    for item, w in zip(ids, words):
        for at in range(max(1, len(w) - width + 1) if len(w) else 0):
            found.setdefault(w[at : at + width].tobytes(), set()).add(item)
    table, length = np.zeros((len(found), width), np.uint64), np.zeros(len(found), np.int64)
    key, back = np.zeros(len(found), np.uint64), np.zeros(len(found), np.int64)
    for n, raw in enumerate(found):
        w = np.frombuffer(raw, np.uint64)
        table[n, : len(w)], length[n] = w, len(w)
        back[n] = min(range(len(w)), key=lambda k: (counts.get(int(w[k]), 0), int(w[k])))
        key[n] = w[back[n]]
    order = np.argsort(key, kind="stable")
    return ItemWindows(table, length, [sorted(x) for x in found.values()], key[order], back[order], order)


def find_windows(words: np.ndarray, first: np.ndarray, index: ItemWindows, step: int = 1 << 18) -> tuple[np.ndarray, np.ndarray]:
    """Starts (as word positions) and numbers of all windows that occur within one text."""
    low, high = np.searchsorted(index.key, words, "left"), np.searchsorted(index.key, words, "right")
    hit = np.flatnonzero(high > low)
    starts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    ends = np.cumsum(high[hit] - low[hit])
    i = 0
    while i < len(hit):  # so many candidates at a time
        j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + step, "right")))
        part, i = hit[i:j], j
        n = high[part] - low[part]
        entry = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[part], n)
        word = np.repeat(part, n)
        start, window = word - index.back[entry], index.window[entry]
        text = np.searchsorted(first, word, "right") - 1
        fits = (start >= first[text]) & (start + index.length[window] <= first[text + 1])
        start, window = start[fits], window[fits]
        for k in range(index.words.shape[1]):
            same = (k >= index.length[window]) | (words[np.minimum(start + k, len(words) - 1)] == index.words[window, k])
            start, window = start[same], window[same]
        starts.append(start)
        found.append(window)
    return np.concatenate(starts), np.concatenate(found)


def _digest(items: list[str]) -> str:
    return hashlib.sha256(",".join(items).encode()).hexdigest()


def _n_hit(spans: np.ndarray) -> int:
    """Words covered by spans given as start, length, start, length, ..."""
    at, length = spans[::2], spans[1::2]
    order = np.argsort(at, kind="stable")
    at, end = at[order], np.maximum.accumulate((at + length)[order])
    before = np.concatenate([[0], end[:-1]])
    return int(np.maximum(0, end - np.maximum(at, before)).sum())


def contaminated_words(documents: DataFrame, benchmark: DataFrame, width: int = 10, block_words: int = 2_000_000) -> DataFrame:
    """All columns of ``documents`` and ``n_words, n_hit, n_items, items_sha256, contaminated``.

    A word inside any occurrence of an item's window is hit; an item with fewer than ``width`` words
    is one window, one without words never occurs.  ``items_sha256`` is over the ids of the items
    found, sorted as strings and joined by commas.  Null text has no words; items without an id or
    text are left out, repeated items count once.  Result names that ``documents`` already has get an
    underscore.  Items go to the executors in blocks of at most about ``block_words`` words; each block
    takes one pass over the documents.
    """
    spark = documents.sparkSession
    with_workers(spark)
    names = [free_name(documents, c.split()[0]) for c in RESULT.split(", ")]
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("string"), "text").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + int(size // (6 * block_words))
    if blocks == 1:
        return documents.mapInArrow(_finder(_load(documents, items, width), names, whole=True), _schema(documents, names, RESULT))
    row = free_name(documents, "row")
    kept = cut_lineage(documents.withColumn(row, F.monotonically_increasing_id()))
    parts = None
    for block in range(blocks):
        index = _load(kept, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), width)
        text = kept.select(row, "text")
        found = text.mapInArrow(_finder(index, [], whole=False), f"{row} long, text string, {PART}").drop("text")
        parts = found if parts is None else parts.unionByName(found)
    merged = parts.groupBy(row).agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"), F.array_sort(F.flatten(F.collect_list("items"))).alias("items")
    )
    hits = F.udf(lambda spans: _n_hit(np.array(spans, np.int64)), "long")
    done = merged.select(
        row,
        F.col("n_words").alias(names[0]),
        hits("spans").alias(names[1]),
        F.size("items").cast("long").alias(names[2]),
        F.sha2(F.array_join("items", ","), 256).alias(names[3]),
        (F.size("items") > 0).alias(names[4]),
    )
    return kept.join(done, row).drop(row)


def _schema(documents: DataFrame, names: list[str], kinds: str) -> str:
    own = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields]
    return ", ".join(own + [f"{n} {k.split()[1]}" for n, k in zip(names, kinds.split(", "))])


def _load(documents: DataFrame, items: DataFrame, width: int):
    """Broadcast the windows of a bounded block of items, their words ranked by count in the corpus."""
    rows = items.toArrow()
    words = _item_words(rows["text"].combine_chunks()) if rows.num_rows else []
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
    known = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known.value) + 1, np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for a, b in groups(offsets):
                own, _ = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                at = np.searchsorted(known.value, own)
                total += np.bincount(np.where(known.value[np.minimum(at, len(known.value) - 1)] == own, at, len(known.value)), minlength=len(total))
        there = np.flatnonzero(total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["word", "n"])

    counts = {}
    if len(vocabulary):
        seen = documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
        counts = {int(vocabulary[w]): n for w, n in zip(seen["word"].to_pylist(), seen["n"].to_pylist())}
    return documents.sparkSession.sparkContext.broadcast(build_windows(rows["item_id"].to_pylist(), words, counts, width))


def _finder(index, names: list[str], whole: bool):
    """Map Arrow batches of documents to batches with the counts (``whole``) or the spans and items found."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            data, offsets = text_bytes(batch.column(batch.schema.get_field_index("text")))
            n_words = np.zeros(n, np.int64)
            spans: dict[int, np.ndarray] = {}
            items: dict[int, list[str]] = {}
            for a, b in groups(offsets):
                words, first = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                n_words[a:b] = np.diff(first)
                start, window = find_windows(words, first, index.value)
                text = np.searchsorted(first, start, "right") - 1
                order = np.argsort(text, kind="stable")
                start, window, text = start[order], window[order], text[order]
                own, at = np.unique(text, return_index=True)
                for t, s, w in zip(own, np.split(start, at[1:]), np.split(window, at[1:])):
                    spans[a + int(t)] = np.stack([s - first[t], index.value.length[w]], 1).ravel()
                    items[a + int(t)] = sorted({i for k in np.unique(w) for i in index.value.items[k]})
            if whole:
                empty = _digest([])
                hits = np.zeros(n, np.int64)
                for t, s in spans.items():
                    hits[t] = _n_hit(s)
                more = [
                    pa.array(n_words), pa.array(hits), pa.array([len(items.get(t, ())) for t in range(n)], pa.int64()),
                    pa.array([_digest(items[t]) if t in items else empty for t in range(n)], pa.string()), pa.array(hits > 0),
                ]
            else:
                more = [
                    pa.array(n_words), pa.array([spans.get(t, ()) for t in range(n)], pa.list_(pa.int64())),
                    pa.array([items.get(t, ()) for t in range(n)], pa.list_(pa.string())),
                ]
            titles = names or [c.split()[0] for c in PART.split(", ")]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, *titles])

    return find
