"""Fetch failures per client and UTC hour, kept current as the fetch log streams in.

Log rows can arrive up to a day after rows with later ``received_at`` and
some are logged twice.  A 25-hour watermark keeps every such late row while
letting old state go: duplicates are dropped within the watermark, windows
are counted in update mode, and each micro-batch writes its updated windows
into a folder of its own batch id (a replayed batch overwrites it).  The
current value of a window is its row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.operators.fetch_log import WAITING, attempt_log_sql, classify_attempts

# How late a log row may arrive, plus one hour of margin.
LATENESS = "25 hours"
OK_OUTCOMES = ("ready",) + WAITING
WINDOWS = "client_login string, window_start timestamp, attempts bigint, failures bigint, batch bigint"


def failure_windows(responses: DataFrame) -> DataFrame:
    """Streaming aggregation of attempts and failures per client and hour."""
    deduped = responses.withWatermark("received_at", LATENESS).dropDuplicatesWithinWatermark(["response_id"])
    return (
        classify_attempts(deduped)
        .groupBy("client_login", F.window("received_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(~F.col("outcome").isin(*OK_OUTCOMES)).alias("failures"),
        )
    )


def start_failure_windows(
    responses_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream; updated windows land in ``out_path`` by batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select(
                "client_login",
                F.col("w.start").alias("window_start"),
                "attempts",
                "failures",
                F.lit(batch_id).alias("batch"),
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(out_path)
        )

    writer = (
        failure_windows(responses_stream)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_failure_windows(spark: SparkSession, out_path: str) -> DataFrame:
    """Current counts per (client, hour) with at least one failure."""
    latest = (
        spark.read.schema(WINDOWS).parquet(out_path)
        .groupBy("client_login", "window_start")
        .agg(F.max_by(F.struct("attempts", "failures"), F.col("batch")).alias("v"))
    )
    return latest.select(
        "client_login",
        "window_start",
        F.col("v.attempts").cast("bigint").alias("attempts"),
        F.col("v.failures").cast("bigint").alias("failures"),
    ).where(F.col("failures") > 0)


# Final counts in DuckDB SQL, used by the tests.
FETCH_ERROR_WINDOWS_SQL = f"""
SELECT client_login, date_trunc('hour', timezone('UTC', received_at)) AS window_start,
       count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE outcome NOT IN ('ready', 'queued', 'building'))::BIGINT AS failures
FROM ({attempt_log_sql(", received_at")})
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE outcome NOT IN ('ready', 'queued', 'building')) > 0
"""
