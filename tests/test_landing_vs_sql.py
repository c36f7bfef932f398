"""Audit, parsing and conversion of landed reports agree with DuckDB queries."""

from __future__ import annotations

import os

import pytest

from adtally import jobs
from adtally.operators import framing, parse
from tests.oracle import assert_same

CASES = {
    "report_audit": framing.REPORT_AUDIT_SQL,
    "accepted_report_lines": framing.ACCEPTED_REPORT_LINES_SQL,
    "report_data_lines": framing.REPORT_DATA_LINES_SQL,
    "footer_totals": framing.FOOTER_TOTALS_SQL,
    "parse_report_rows": parse.PARSE_REPORT_ROWS_SQL,
    "typed_report_rows": parse.TYPED_REPORT_ROWS_SQL,
    "drop_undated_rows": parse.DROP_UNDATED_ROWS_SQL,
    "dedup_report_rows": parse.DEDUP_REPORT_ROWS_SQL,
    "parse_report_date": parse.PARSE_REPORT_DATE_SQL,
    "cast_long_values": parse.CAST_LONG_VALUES_SQL,
    "cast_decimal_values": parse.CAST_DECIMAL_VALUES_SQL,
    "foreign_date_rows": parse.FOREIGN_DATE_ROWS_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_landing_step_matches_sql(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(getattr(jobs, name)(spark, folder), folder, CASES[name])
