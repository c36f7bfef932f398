"""Streams: final results, and independence from batch boundaries, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adtally import jobs
from adtally.plans import loads
from adtally.schema import BANNER_TEXT, HEADER_LINE
from adtally.sources import landing, tables
from adtally.streaming import budget_alerts, fetch_windows, landed
from tests.oracle import TABLES, assert_same

CASES = {
    "incremental_load": landed.INCREMENTAL_LOAD_SQL,
    "streaming_daily_spend": landed.STREAMING_DAILY_SPEND_SQL,
    "budget_overrun_alerts": budget_alerts.BUDGET_OVERRUN_ALERTS_SQL,
    "fetch_error_windows": fetch_windows.FETCH_ERROR_WINDOWS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_final_result_matches_sql(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(getattr(jobs, name)(spark, folder), folder, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_streams_read_tables_kept_as_folders_of_files(spark, sf0001, tmp_path, name):
    for table in TABLES:
        rows = tables.read_table(spark, sf0001, table)
        rows.repartition(2).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert_same(getattr(jobs, name)(spark, str(tmp_path)), sf0001, CASES[name])


@pytest.mark.parametrize("name", ["fetch_error_windows", "streaming_daily_spend"])
def test_streams_without_input_give_no_rows(spark, sf0001, tmp_path, name):
    for table in TABLES:
        tables.read_table(spark, sf0001, table).limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert getattr(jobs, name)(spark, str(tmp_path)).count() == 0


def _split_by(spark, df, order_col, parts, out_dir, name):
    """Write ``df`` as ``parts`` files in ``order_col`` order, oldest first."""
    rows = df.orderBy(order_col).collect()
    size = -(-len(rows) // parts)
    paths = []
    for i in range(parts):
        chunk = rows[i * size : (i + 1) * size]
        if not chunk:
            continue
        part_dir = os.path.join(out_dir, f"part{i:03d}")
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(part_dir)
        (src,) = [f for f in os.listdir(part_dir) if f.endswith(".parquet")]
        paths.append((os.path.join(part_dir, src), f"{name}-{i:03d}.parquet"))
    return paths


def test_fetch_windows_restart_does_not_double_count(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(scratch, "log")
    os.makedirs(source)
    responses = tables.api_responses(spark, sf001)
    # Stored order is roughly by time; a repeated chunk boundary still counts once.
    chunks = _split_by(spark, responses, "response_id", 4, os.path.join(scratch, "chunks"), "api_responses")
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run():
        stream = spark.readStream.schema(responses.schema).option("maxFilesPerTrigger", 1).parquet(source)
        fetch_windows.start_failure_windows(stream, out, checkpoint).awaitTermination()

    for src, dst in chunks[:2]:
        os.link(src, os.path.join(source, dst))
    run()
    for src, dst in chunks[2:]:
        os.link(src, os.path.join(source, dst))
    run()
    assert_same(fetch_windows.read_failure_windows(spark, out), sf001, fetch_windows.FETCH_ERROR_WINDOWS_SQL)


def _delivery_then_one_without_dates(spark, day, scratch):
    """Lines, listing and a stream of two deliveries of a day, one a batch; the newer has no dated row."""
    # Report rows made up for the test.
    row = f"{day}\t1\tname\tTEXT\t2\tgroup\t3" + "\tx" * 15 + "\t5\t1\t100\t1\t0\t1.5\t10\t2.49\t1\t3\t0\t--"
    undated = row.replace(str(day), "--", 1)
    first = f"/l/client=a/report_date={day}/r.tsv"
    second = f"/l/client=a/report_date={day}/r_fix1.tsv"
    frame = [BANNER_TEXT + " ", "title", HEADER_LINE]
    bodies = {first: frame + [row, row.replace("\t3\t", "\t4\t"), "Total rows: 2"], second: frame + [undated, "Total rows: 1"]}
    lines = spark.createDataFrame(
        [(rid, i + 1, v) for rid, body in bodies.items() for i, v in enumerate(body)], "report_id string, line_no int, value string"
    )
    landed_at = dt.datetime.combine(day, dt.time(22))
    listing = spark.createDataFrame(
        [(first, "a", day, landed_at), (second, "a", day, landed_at + dt.timedelta(days=1))],
        "report_id string, client_login string, report_date date, landed_at timestamp",
    )
    src = os.path.join(scratch, "listing")
    for i, rid in enumerate([first, second]):
        listing.where(F.col("report_id") == rid).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    stream = spark.readStream.schema(listing.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)
    return lines, listing, stream


def test_daily_spend_drops_a_superseded_delivery(spark):
    scratch = tempfile.mkdtemp(prefix="stream-spend-")
    lines, listing, stream = _delivery_then_one_without_dates(spark, dt.date(2031, 1, 5), scratch)
    spend, registry, checkpoint = (os.path.join(scratch, name) for name in ("spend", "reg", "ck"))
    landed.streaming_daily_spend(stream, lines, spend, registry, checkpoint).awaitTermination()
    assert landed.read_daily_spend(spark, spend).count() == 0
    assert os.path.isdir(os.path.join(spend, "Date=2031-01-05"))


def test_a_corrected_report_takes_its_budget_alert_back(spark):
    scratch = tempfile.mkdtemp(prefix="stream-alerts-")
    day = dt.date(2031, 1, 5)
    lines, listing, _ = _delivery_then_one_without_dates(spark, day, scratch)
    budgets = spark.createDataFrame([(1, day.replace(day=1), 150), (2, day.replace(day=1), 0)], "campaign_id long, month date, budget long")
    alerts, registry = os.path.join(scratch, "alerts"), os.path.join(scratch, "reg")
    sink = budget_alerts.alert_sink(os.path.join(scratch, "stats"), alerts, budgets)
    first, second = (listing.where(F.col("report_id").endswith(name)) for name in ("/r.tsv", "fix1.tsv"))
    for _ in range(2):  # a replayed batch changes nothing
        landed.process_landed_batch(first, 0, lines, registry, sink)
        assert [tuple(r) for r in budget_alerts.read_alerts(spark, alerts).collect()] == [(1, day.replace(day=1), 150, day, 200)]
    landed.process_landed_batch(second, 1, lines, registry, sink)
    assert budget_alerts.read_alerts(spark, alerts).count() == 0
