"""Hard negatives: rows that score nearly as high against an anchor as one of its positives, with another label.

Anchors are a chosen set of rows, compared with all rows in blocks: each task takes one block of rows and one of
anchors, so nothing is held whole anywhere.  A first comparison finds each anchor's positives.  Their scores are the
upper limits of its windows, and together they cut the scores into slots that don't overlap.  In a second comparison
each task keeps the best few rows of every slot, which are then merged.  A window reaches from its limit down through
the slots below, so its best rows are found among those of its slots, without comparing anything for each window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.frames import cut_lineage, with_workers

#: Most components of rows and of anchors that meet in one task, and the fewest rows worth a task of their own.
ROW_VALUES, ANCHOR_VALUES, FEWEST = 1 << 21, 1 << 19, 2_048
#: Anchors whose scores are held at a time.
AT_ONCE = 64
PAIR = "anchor_id long, slot int, score long, vec_id long"


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of one array, shorter ones followed by zeros."""
    size = pc.list_value_length(vectors).to_numpy()
    flat = pc.list_flatten(vectors).to_numpy()
    out = np.zeros((len(size), width))
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)] = flat
    return out


def _scores(anchors: np.ndarray, rows: np.ndarray):
    """The exact inner products of some anchors with all rows, in the fastest number type that holds them."""
    most = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * max(1, rows.shape[1])
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    columns = rows.astype(kind).T
    for a in range(0, len(anchors), AT_ONCE):
        yield from anchors[a : a + AT_ONCE].astype(kind) @ columns


def _compare(rows: pa.Table, anchors: pa.Table, pick) -> pa.Table:
    """``pick(anchor, scores, ids, labels)`` gives the rows to keep, as indexes and their slots, for each anchor."""
    width = max((pc.max(pc.list_value_length(t["vector"])).as_py() or 0) for t in (rows, anchors)) if len(rows) and len(anchors) else 0
    out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 4]
    if len(rows) and len(anchors):
        rows = rows.sort_by("vec_id")  # of equal scores the smaller id then comes first
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        scores = _scores(_matrix(anchors["vector"], width), _matrix(rows["vector"], width))
        for anchor, score in zip(anchors.select([c for c in anchors.column_names if c != "vector"]).to_pylist(), scores):
            at, slot = pick(anchor, score, ids, labels)
            out.append([np.full(len(at), anchor["vec_id"]), slot, score[at].astype(np.int64), ids[at]])
    columns = [np.concatenate(c) for c in zip(*out)]
    return pa.table([pa.array(columns[0]), pa.array(columns[1].astype(np.int32)), pa.array(columns[2]), pa.array(columns[3])], ["anchor_id", "slot", "score", "vec_id"])


def _best(score: np.ndarray, at: np.ndarray, most: int) -> np.ndarray:
    """Of the rows ``at``, in order of id, the ``most`` with the highest scores, best first."""
    if len(at) > most:
        at = at[score[at] >= np.partition(score[at], len(at) - most)[len(at) - most]]
    return at[np.argsort(-score[at], kind="stable")[:most]]


def _pairs(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], most: int, pick) -> DataFrame:
    """The best ``most`` picked rows of each anchor and slot, over all blocks."""
    row_blocks, anchor_blocks = blocks
    left = rows.withColumn("x", F.pmod(F.xxhash64("row"), F.lit(row_blocks)).cast("int")).withColumn("y", F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))))
    # Both sides come from one table; new names keep their columns apart.
    right = anchors.select(*[F.col(c).alias(c) for c in anchors.columns]).withColumn("y", F.pmod(F.xxhash64("row"), F.lit(anchor_blocks)).cast("int"))
    right = right.withColumn("x", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))

    def compare(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        return _compare(rows, anchors, pick)

    found = left.groupBy("x", "y").cogroup(right.groupBy("x", "y")).applyInArrow(compare, PAIR)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``vec_id, embedding, label``.

    Components are compared as ``floor(scale * x)``, so scores are exact integers, which times 100 must fit 64 bits; higher ones
    come first and ties go to the smaller ``vec_id``.  An anchor's positives are its first ``positives`` other rows of
    its label.  The hard negatives of a positive are the first ``negatives`` rows of other labels whose score is
    at most the positive's and at least ``least_percent`` per cent of it.  ``rank`` counts from 1.

    Rows with a null id, label or vector, or with a component that is null or not finite, take no part.  Shorter
    vectors count as followed by zeros.  Ids are taken to be distinct: rows that repeat an anchor's id are no partners
    of it, and of anchors with one id the first row counts.  An empty table, or one without anchors, gives no rows.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    with_workers(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    rows = cut_lineage(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite).select(
            F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    n, n_anchors, width = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    spread = min(2 * spark.sparkContext.defaultParallelism, -(-n // FEWEST))
    blocks = max(1, spread, -(-n * width // ROW_VALUES)), max(1, -(-n_anchors * width // ANCHOR_VALUES))
    anchors = rows.where("is_anchor").groupBy("vec_id").agg(F.min_by(F.struct("label", "vector", "row"), "row").alias("own")).select("vec_id", "own.*")
    rows = rows.drop("is_anchor")

    def alike(anchor, score, ids, labels):
        at = _best(score, np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"])), positives)
        return at, np.zeros(len(at), np.int32)

    def in_slots(anchor, score, ids, labels):
        limits = np.array(anchor["limits"])  # from the highest on
        near = np.flatnonzero((labels != anchor["label"]) & (score <= limits[0]) & (ids != anchor["vec_id"]))
        slot = np.searchsorted(-limits, -score[near], "right") - 1  # the last limit that isn't below the score
        reach = 100 * score[near].astype(np.int64) >= least_percent * limits[slot]
        near, slot = near[reach], slot[reach]
        kept = [_best(score, near[slot == s], negatives) for s in np.unique(slot)]
        return np.concatenate([np.zeros(0, np.int64), *kept]), np.repeat(np.unique(slot), [len(k) for k in kept])

    near = cut_lineage(_pairs(rows, anchors, blocks, positives, alike).select("anchor_id", "score", "vec_id"))
    limits = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list("score"), False).alias("limits"))
    far = _pairs(rows, anchors.join(limits, "vec_id"), blocks, negatives, in_slots)
    # Best first: the highest scores are smallest here, then the smallest ids.
    merged = far.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("down"), "vec_id"))).alias("far"))
    within = F.filter("far", lambda x: (-x["down"] <= F.col("score")) & (-100 * x["down"] >= least_percent * F.col("score")))
    chosen = near.join(merged, "anchor_id").select("anchor_id", "vec_id", "score", F.posexplode(F.slice(within, 1, negatives)).alias("nth", "negative"))
    return chosen.select(
        "anchor_id", F.col("vec_id").alias("positive_id"), (F.col("nth") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
        F.col("score").alias("positive_score"), (-F.col("negative.down")).alias("negative_score"),
    )
