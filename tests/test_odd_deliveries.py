"""Odd lines, headers and empty tables; all values are made up for the tests."""

from __future__ import annotations

from adtally.operators.framing import report_audit
from adtally.operators.parse import parse_report_rows
from adtally.plans.quality import column_null_profile
from adtally.schema import COLUMN_NAMES, HEADER_LINE
from adtally.sources import fetch, landing


def test_very_wide_line_and_backslash_before_closing_quote(spark):
    wide = "2024-03-18\t1\t" + "\t".join(["x"] * 30_000)
    slash = '2024-03-18\t2\t"C:\\dir\\"\tTEXT'
    lines = spark.createDataFrame([("r", 1, wide), ("r", 2, slash)], "report_id string, line_no int, value string")
    rows = parse_report_rows(lines).orderBy("line_no").collect()
    assert rows[0][COLUMN_NAMES[1]] == "1" and rows[0][COLUMN_NAMES[-1]] == "x"
    assert rows[1][COLUMN_NAMES[2]] == "C:\\dir\\" and rows[1][COLUMN_NAMES[3]] == "TEXT"


def test_unreadable_wait_and_polling_limit():
    request = {"run_id": 1, "client_login": "a", "report_date": None}

    def outcomes(wait, limit):
        return [r[6] for r in fetch.poll_report(request, lambda r, a: fetch.Response(202, {"retryIn": wait}), limit, lambda s: None)]

    assert outcomes("++5", None) == ["client_error"]
    assert outcomes("5", 2) == ["building", "attempts_exhausted"]


def test_null_profile_of_an_empty_table(spark):
    empty = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in COLUMN_NAMES))
    rows = column_null_profile(empty).collect()
    assert len(rows) == 34 and all(r.rows == 0 and r.null_share is None for r in rows)


def test_landed_files_keep_their_client(spark, tmp_path):
    files = spark.sql("SELECT concat('/x/', c, '+1.tsv') AS report_id, c AS client_login, DATE'2024-03-18' AS report_date FROM VALUES ('a'), ('b') AS t(c)")
    lines = files.selectExpr("report_id", "1 AS line_no", "client_login AS value")
    landing.land_raw(lines, files, str(tmp_path), client_folders=True).collect()
    listed = {r.report_id: r.client_login for r in landing.listed_files(spark, str(tmp_path)).collect()}
    read = {r.report_id: r.value for r in landing.scan_lines(spark, str(tmp_path)).collect()}
    assert listed == read and sorted(listed.values()) == ["a", "b"]


def test_footer_count_beyond_64_bits_is_a_mismatch(spark):
    text = ["title", HEADER_LINE, "2024-03-18\t1", "Total rows: " + "9" * 30]
    lines = spark.createDataFrame([("r", i, t) for i, t in enumerate(text, 1)], "report_id string, line_no int, value string")
    row = report_audit(lines, lines.select("report_id").distinct()).first()
    assert (row.status, row.declared_rows, row.actual_rows) == ("count_mismatch", None, 1)
