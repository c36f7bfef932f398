"""Small DataFrame helpers shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.sources.ship import ship_package
from adtally.sources.workspace import shared_root

#: A lookup table up to this size goes to every executor; a larger one is shuffled.
MAX_BROADCAST_BYTES = 32 << 20
#: Rows sent to Python at a time; texts are long, and a worker holds several copies of a batch.
TEXTS_PER_BATCH = 1000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, safe from lost executors."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def with_workers(spark: SparkSession) -> None:
    """Prepare the session for array code on executors: the package there, and small batches of long rows."""
    ship_package(spark)
    rows = int(spark.conf.get(BATCH_ROWS))
    if not 0 < rows <= TEXTS_PER_BATCH:
        spark.conf.set(BATCH_ROWS, str(TEXTS_PER_BATCH))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def lookup_join(left: DataFrame, small: DataFrame, on: str, how: str, row_bytes: int) -> DataFrame:
    """Join a computed lookup table: broadcast while its measured size is bounded, shuffled beyond.

    ``row_bytes`` is an upper estimate of a row's size.  A shuffled join leaves skewed keys of
    ``left`` to adaptive execution, which splits them.
    """
    if small.count() * row_bytes <= MAX_BROADCAST_BYTES:
        small = F.broadcast(small)
    return left.join(small, on, how)


def frequent_items(df: DataFrame, column: str, most: int, tracked: int) -> DataFrame:
    """``item, count`` of about the ``most`` most frequent values, from a sketch with ``tracked`` counters.

    Tasks send their counters, not their rows; these are merged in groups before the last merge.  An empty
    table has no frequent values.
    """
    group = F.spark_partition_id() % int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sketches = df.select(column, group.alias("part")).groupBy("part").agg(F.expr(f"approx_top_k_accumulate({column}, {tracked})").alias("sketch"))
    merged = sketches.groupBy(F.lit("all").alias("all")).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    return merged.select(F.expr(f"approx_top_k_estimate(sketch, {most})").alias("top")).select(F.inline("top"))
