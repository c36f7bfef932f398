"""Frame checks on small reports built here, including odd files."""

from __future__ import annotations

from adtally.operators import framing, parse
from adtally.schema import BANNER_TEXT, HEADER_LINE

# Report rows made up for the test.
ROW = "2024-03-18\t1\tКампания\tTEXT\t2\tgroup\t3" + "\tx" * 15 + "\t5\t1\t100\t1\t0\t1.5\t10\t2.49\t1\t3\t0\t--"
TITLE = "custom1_test (2024-03-18 - 2024-03-18)"


def _report(rid, body):
    return [(rid, i + 1, v) for i, v in enumerate(body)]


def _audit(spark, reports, listed=None):
    rows = [r for body in reports.values() for r in body]
    lines = spark.createDataFrame(rows, "report_id string, line_no int, value string")
    ids = listed or list(reports)
    files = spark.createDataFrame([(i,) for i in ids], "report_id string")
    return {r["report_id"]: (r["status"], r["declared_rows"], r["actual_rows"]) for r in framing.report_audit(lines, files).collect()}


def rid(name):
    return f"/landing/client=a/report_date=2024-03-18/{name}.tsv"


def test_audit_cases(spark):
    good = [BANNER_TEXT + " ", TITLE, HEADER_LINE, ROW, ROW, ROW, "Total rows: 3"]
    reports = {
        rid("ok3"): _report(rid("ok3"), good),
        rid("ok1"): _report(rid("ok1"), [BANNER_TEXT + " ", TITLE, HEADER_LINE, ROW, "Total rows: 1"]),
        rid("ok0"): _report(rid("ok0"), [BANNER_TEXT + " ", TITLE, HEADER_LINE, "Total rows: 0"]),
        rid("mismatch"): _report(rid("mismatch"), good[:-1] + ["Total rows: 5"]),
        rid("blank"): _report(rid("blank"), good[:-1] + ["", "Total rows: 3"]),
        rid("nofooter"): _report(rid("nofooter"), good[:-1]),
        rid("badfooter"): _report(rid("badfooter"), good[:-1] + ["Total rows: --"]),
        rid("twofooters"): _report(rid("twofooters"), good + ["Total rows: 3"]),
        rid("nobanner"): _report(rid("nobanner"), good[1:]),
        rid("swapped"): _report(rid("swapped"), [good[0], TITLE, HEADER_LINE.replace("Clicks\tCost", "Cost\tClicks")] + good[3:]),
        rid("crlf"): _report(rid("crlf"), [v + "\r" for v in good]),
        rid("u2028"): _report(rid("u2028"), [good[0], TITLE, HEADER_LINE, ROW.replace("Кампания", "Кам пания"), ROW, ROW, good[-1]]),
    }
    got = _audit(spark, reports, list(reports) + [rid("zero")])
    assert got[rid("ok3")] == ("ok", 3, 3)
    assert got[rid("ok1")] == ("ok", 1, 1)
    assert got[rid("ok0")] == ("ok", 0, 0)
    assert got[rid("mismatch")][0] == "count_mismatch"
    assert got[rid("blank")][0] == "count_mismatch"
    assert got[rid("nofooter")][0] == "bad_footer"
    assert got[rid("badfooter")][0] == "bad_footer"
    assert got[rid("twofooters")][0] == "bad_footer"
    assert got[rid("nobanner")] == ("ok", 3, 3)
    assert got[rid("swapped")][0] == "bad_header"
    assert got[rid("crlf")] == ("ok", 3, 3)
    assert got[rid("u2028")] == ("ok", 3, 3)
    assert got[rid("zero")] == ("empty", None, None)


def test_every_data_line_is_kept_including_the_last(spark):
    body = [BANNER_TEXT + " ", TITLE, HEADER_LINE, ROW.replace("\t3\t", "\t31\t"), ROW.replace("\t3\t", "\t32\t"), "Total rows: 2"]
    lines = spark.createDataFrame(_report(rid("r"), body), "report_id string, line_no int, value string")
    rows = parse.converted_rows(framing.report_data_lines(lines)).collect()
    assert sorted(r["AdId"] for r in rows) == [31, 32]


def test_quotes_and_short_and_long_rows(spark):
    fields = ROW.split("\t")
    quoted = fields[:17] + ['"red shoes"'] + fields[18:]
    unclosed = fields[:17] + ['"open'] + fields[18:]
    short = fields[:5]
    long = fields + ["extra", "more"]
    rows = [(rid("q"), i, "\t".join(f)) for i, f in enumerate([quoted, unclosed, short, long])]
    lines = spark.createDataFrame(rows, "report_id string, line_no int, value string")
    got = {r["line_no"]: r for r in parse.parse_report_rows(lines).collect()}
    assert got[0]["Criterion"] == "red shoes"
    assert got[1]["Criterion"] == "open\t" + "\t".join(fields[18:])
    assert got[1]["CriterionType"] is None and got[1]["Conversions"] is None
    assert got[2]["AdGroupId"] == "2" and got[2]["AdGroupName"] is None
    assert got[3]["Conversions"] == "--"
    no_quotes = {r["line_no"]: r for r in parse.parse_report_rows(lines, quote="").collect()}
    assert no_quotes[0]["Criterion"] == '"red shoes"'


def test_duplicate_deliveries_match_line_by_line_comparison(spark, sf001):
    from adtally.plans.reports import duplicate_deliveries
    from adtally.sources import tables

    lines = tables.report_lines(spark, sf001)
    files = tables.report_files(spark, sf001)
    got = {(r["report_id"], r["original_report_id"]) for r in duplicate_deliveries(lines, files).collect()}
    content: dict = {}
    for r in lines.collect():
        content.setdefault(r["report_id"], []).append((r["line_no"], r["value"]))
    meta = sorted(((r["landed_at"], r["report_id"]), r["client_login"], r["report_date"]) for r in files.collect())
    expected, seen = set(), {}
    for (landed, rid_), client, day in meta:
        key = (client, day, tuple(sorted(content.get(rid_, []))))
        if key in seen:
            expected.add((rid_, seen[key]))
        else:
            seen[key] = rid_
    assert got == expected
    assert got
