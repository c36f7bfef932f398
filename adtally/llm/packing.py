"""Documents packed into training sequences by the histogram of their lengths.

Shortest-pack-first: lengths are placed longest first, each into the least filled packs that still have
room, for all packs of one pattern at once.  The work depends on the number of different lengths, not on
the number of documents.  Patterns are then joined back to the documents by rank within a length.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.frames import cut_lineage, with_workers
from adtally.llm.pretokens import Encodings, token_ids

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
SLOTS = "length long, low long, high long, first long, copies long, offset long"


def pack_lengths(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: rows of ``length, low, high, first, copies, offset``.

    The piece of rank r (low <= r < high) within its length lies in sequence ``first + (r - low) %
    copies`` at ``offset``.
    """
    open_packs: dict[int, list[tuple[tuple[int, int], ...]]] = defaultdict(list)  # by tokens used
    used: list[int] = []  # heap of the keys of open_packs
    slots, rank, packs = [], defaultdict(int), 0

    def put(length: int, first: int, copies: int, offset: int) -> None:
        slots.append((length, rank[length], rank[length] + copies, first, copies, offset))
        rank[length] += copies
        if offset + length < size:
            if offset + length not in open_packs:
                heapq.heappush(used, offset + length)
            open_packs[offset + length].append((first, copies))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and used and used[0] + length <= size:
            offset = used[0]
            first, copies = open_packs[offset].pop()
            if not open_packs[offset]:
                del open_packs[offset]
                heapq.heappop(used)
            taken = min(left, copies)
            if taken < copies:
                if offset not in open_packs:
                    heapq.heappush(used, offset)
                open_packs[offset].append((first + taken, copies - taken))
            put(length, first, taken, offset)
            left -= taken
        if left:
            put(length, packs, left, 0)
            packs += left
    return slots


def pieces(documents: DataFrame, tokenizer_path: str, end_id: int, size: int) -> DataFrame:
    """Each document's token ids and ``end_id``, cut every ``size`` ids: the place, length and CRC-32 of each piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = Encodings(tokenizer_path)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), token_ids(batch.column(1), cache)):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for at in range(0, len(ids), size):
                    part = ids[at : at + size]
                    rows.append((doc, at, len(part), zlib.crc32(part.tobytes()), len(ids)))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [p.split()[0] for p in PIECES.split(", ")])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None, end_id: int = 1, size: int = 2048) -> DataFrame:
    """All documents in sequences of at most ``size`` tokens, one row per piece.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``; other columns are
    ignored.  Only documents longer than ``size`` are cut.  Null text counts as empty: the document is
    then its end token alone.  Rows that repeat are packed each.  An empty table gives an empty result.
    The tokenizer defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    spark = documents.sparkSession
    with_workers(spark)
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # A length may be very common, so its pieces are ranked in shares and the shares' ranks are stacked.
    share = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    cut = cut_lineage(pieces(documents, path, end_id, size).withColumn("share", share))
    counts = cut_lineage(cut.groupBy("length", "share").count())
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = spark.createDataFrame(pack_lengths(histogram, size), SLOTS)
    stacked = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "share", F.coalesce(F.sum("count").over(stacked), F.lit(0)).alias("before"))
    in_share = Window.partitionBy("length", "share").orderBy("doc_id", "start")
    ranked = cut.withColumn("nth", F.row_number().over(in_share) - 1).join(before, ["length", "share"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("nth"))
    placed = ranked.join(F.broadcast(slots), "length").where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    sequence = F.col("first") + (F.col("rank") - F.col("low")) % F.col("copies")
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", sequence.alias("sequence_id"), "offset")
