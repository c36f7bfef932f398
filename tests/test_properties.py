"""Properties over generated reports: line order, ANSI mode and row accounting."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adtally.operators import framing, parse
from adtally.plans import reports
from adtally.schema import AVG_COLUMNS, BANNER_TEXT, COLUMN_NAMES, HEADER_LINE, LONG_COLUMNS

# Field values made up for the test, including junk, quotes and Unicode.
TEXTS = st.sampled_from(["a", "Кампания", "x y", '"quoted"', "--", "", " pad ", "a b", "1,5"])
NUMBERS = st.sampled_from(["1", "07", "12.7", "--", "", "-2.5", ".5", "1e3", "99999999999999999999"])
DATES = st.sampled_from(["2024-03-18", "2024-3-18", "2024-02-30", "--", "", "2024-03-19"])


@st.composite
def data_line(draw):
    fields = [draw(DATES)]
    for name in COLUMN_NAMES[1:]:
        numeric = name in LONG_COLUMNS or name in AVG_COLUMNS
        fields.append(draw(NUMBERS) if numeric else draw(TEXTS))
    return "\t".join(fields)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(data_line(), min_size=0, max_size=12), st.booleans(), st.randoms())
def test_report_properties(spark, rows, banner, rnd):
    rows = rows + rows[: len(rows) // 3]  # some repeats
    body = ([BANNER_TEXT + " "] if banner else []) + ["title", HEADER_LINE] + rows + [f"Total rows: {len(rows)}"]
    order = list(range(1, len(body) + 1))
    rnd.shuffle(order)
    rid = "/l/client=a/report_date=2024-03-18/r.tsv"
    lines = spark.createDataFrame([(rid, order[i], v) for i, v in enumerate(body)], "report_id string, line_no int, value string")
    files = spark.createDataFrame([(rid,)], "report_id string")

    audit = framing.report_audit(lines, files).collect()[0]
    assert audit["status"] == "ok" and audit["declared_rows"] == len(rows)
    assert framing.report_data_lines(lines).count() == len(rows)

    acct = reports.load_row_accounting(lines, framing.report_audit(lines, files)).collect()[0]
    assert acct["declared_rows"] == acct["loaded_rows"] + acct["null_date_rows"] + acct["duplicate_rows"]

    typed = parse.converted_rows(framing.report_data_lines(lines))
    old = spark.conf.get("spark.sql.ansi.enabled")
    results = []
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        results.append(sorted(map(tuple, typed.drop("line_no").collect()), key=repr))
    spark.conf.set("spark.sql.ansi.enabled", old)
    assert results[0] == results[1]
