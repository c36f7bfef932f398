"""Exact duplicates, with frequent texts settled before the shuffle.

Texts are equal when identical after each run of white space becomes one space.  A frequent-items
sketch (Misra-Gries counters) over the SHA-256 digests names the candidates for very common texts.
Their exact counts and surviving rows, at most ``tracked`` rows, are broadcast and decide all their
copies where these lie; only the other digests are shuffled, so no group of copies lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.frames import cut_lineage, frequent_items

#: The same groups in SQL, without the split by frequency.
EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id NULLS LAST) = 1 AS kept,
       text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256)
"""


def exact_duplicates(documents: DataFrame, tracked: int = 4096) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the smallest ``doc_id`` stays; of rows that repeat an id, one.  Null
    text counts as empty; a null ``doc_id`` ranks last.  An empty table gives an empty result.  Other
    columns are ignored.  ``tracked`` is the number of counters of the sketch: every text that makes
    up more than about 1 in ``tracked`` rows is found.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = cut_lineage(
        documents.select("doc_id", F.sha2(text, 256).alias("text_sha256")).select(
            "text_sha256",
            F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.monotonically_increasing_id().alias("row")).alias("own"),
        )
    )
    common = frequent_items(rows, "text_sha256", tracked // 2, tracked).where(F.col("count") > 1).select(F.col("item").alias("text_sha256"))
    best, size = F.min("own").alias("best"), F.count(F.lit(1)).alias("group_size")
    winners = cut_lineage(rows.join(F.broadcast(common), "text_sha256").groupBy("text_sha256").agg(best, size))
    settled = rows.join(F.broadcast(winners), "text_sha256")
    same = Window.partitionBy("text_sha256")
    others = rows.join(F.broadcast(winners), "text_sha256", "left_anti").select(
        "text_sha256", "own", F.min("own").over(same).alias("best"), F.count(F.lit(1)).over(same).alias("group_size")
    )
    return settled.unionByName(others).select(
        F.col("own.doc_id").alias("doc_id"),
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("own.row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )
