"""Runs and streams read only the reports and registry folders they need; all reports are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from adtally.schema import HEADER_LINE
from adtally.sources import landing
from adtally.streaming import landed

DAYS = [dt.date(2024, 3, 18), dt.date(2024, 3, 19)]


def body(day: dt.date) -> str:
    row = "\t".join([str(day), "1", "name", "T", "1", "g", "3"] + ["x"] * 15 + ["5"] * 12)
    return "\n".join(["title", HEADER_LINE, row, "Total rows: 1"]) + "\n"


def land(root: str, day: dt.date, name: str) -> str:
    folder = os.path.join(root, "client=a", f"report_date={day}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(body(day))
    return os.path.join(folder, name)


def test_few_reports_are_asked_for_by_name(spark, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "report_lines.parquet"))
    wanted = lines.select("report_id").distinct().limit(2)
    picked = landing.table_lines(lines)(wanted)
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "In(report_id" in plan.split("PushedFilters")[1] and picked.select("report_id").distinct().count() == 2


@pytest.fixture
def stream_parts(spark, tmp_path):
    root, parts = str(tmp_path / "landing"), [str(tmp_path / p) for p in ("stats", "registry", "checkpoint")]

    def load():
        query = landed.incremental_load(landing.landing_listing_stream(spark, root), landing.landed_file_lines(spark), *parts)
        query.awaitTermination()

    return root, parts, load
