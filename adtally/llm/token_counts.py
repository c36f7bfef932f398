"""Token counts of texts by a two-tier lookup of pre-token lengths, without shuffling pre-tokens.

Frequent words of the corpus are found with a frequent-items sketch (each task sends its counters, not
its words) and their token lengths are broadcast as two sorted arrays.  Words that miss this table are
encoded once for each worker and kept in its cache.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import free_name, frequent_items, with_workers
from adtally.llm.pretokens import Encodings, distinct_spans, kinds, lower, plain_texts, split_bytes, tokenizer
from adtally.llm.words import groups, span_hashes, text_bytes


def frequent_words(documents: DataFrame, most: int) -> list[str]:
    """About the ``most`` most frequent runs of letters, in lower case, over all texts."""
    word = documents.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    return [r["item"] for r in frequent_items(word, "word", most, 4 * most).collect() if r["item"]]


def length_table(words: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, sorted, and their numbers of tokens."""
    raw = [w.encode() for w in words]
    ends = np.cumsum([0, *map(len, raw)])
    hashes = span_hashes(np.frombuffer(b"".join(raw), np.uint8), ends[:-1], ends[1:])
    sizes = np.array([len(tokenizer(path).encode(w, add_special_tokens=False).ids) for w in words], np.uint16)
    order = np.argsort(hashes)
    return hashes[order], sizes[order]


def text_counts(texts: pa.Array, table: tuple[np.ndarray, np.ndarray], cache: Encodings) -> np.ndarray:
    """The number of tokens of each text, for an encoder that lower-cases and drops white space."""
    data, offsets = text_bytes(texts)
    out, (known, sizes) = np.zeros(len(offsets) - 1, np.int64), table
    for a, b in groups(offsets):
        own, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        if not len(own):
            continue
        kind = kinds(own)
        plain, small = plain_texts(own, at, kind, cache.special), lower(own)
        begin, end = split_bytes(small, at, kind, spaces=False)
        keep = plain[np.searchsorted(at, begin, "right") - 1]
        begin, end = begin[keep], end[keep]
        codes, hashes, first = distinct_spans(small, begin, end)
        size = np.zeros(len(hashes), np.int64)
        found = np.zeros(len(hashes), bool)
        if len(known):
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            found = known[place] == hashes
            size[found] = sizes[place[found]]
        miss = np.flatnonzero(~found)
        rest = cache.look_up(hashes[miss], lambda k: small[begin[first[miss[k]]] : end[first[miss[k]]]].tobytes())
        size[miss] = [len(ids) // 4 for ids in rest]
        total = np.concatenate([[0], np.cumsum(size[codes])])
        out[a:b] = np.diff(total[np.searchsorted(begin, at)])
        for t in np.flatnonzero(~plain):
            out[a + t] = len(cache.encode(own[at[t] : at[t + 1]].tobytes()))
    return out


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None, limit: int = 2048, frequent: int = 10_000) -> DataFrame:
    """``documents`` without its text, with ``n_bytes, n_tokens, over_limit``.

    Counts are those of the tokenizer file (default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``, which
    must lower-case and drop white space) without added special tokens; special strings inside a text
    count as the tokenizer treats them.  Null text counts as empty.  ``over_limit`` says that a text has
    more than ``limit`` tokens.  ``frequent`` bounds the broadcast table and doesn't change results.
    Result names that ``documents`` already has get an underscore.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    spark = documents.sparkSession
    with_workers(spark)
    table = spark.sparkContext.broadcast(length_table(frequent_words(documents, frequent), path))
    names = [free_name(documents, n) for n in ("n_bytes", "n_tokens", "over_limit")]
    rest = documents.drop("text")
    others = rest.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = Encodings(path)
        for batch in batches:
            text = batch.column(batch.schema.get_field_index("text"))
            n = text_counts(text, table.value, cache)
            more = [pa.array(np.diff(text_bytes(text)[1])), pa.array(n), pa.array(n > limit)]
            kept = [batch.column(batch.schema.get_field_index(c)) for c in others]
            yield pa.RecordBatch.from_arrays([*kept, *more], [*others, *names])

    own = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields]
    return documents.mapInArrow(count, ", ".join([*own, f"{names[0]} long", f"{names[1]} long", f"{names[2]} boolean"]))
