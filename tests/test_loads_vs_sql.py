"""Loads, bookkeeping and run status agree with DuckDB queries."""

from __future__ import annotations

import os

import pytest

from adtally import jobs
from adtally.plans import changes, client_days, header_loads, loads, reports
from tests.oracle import assert_same

CASES = {
    "load_reports": loads.LOAD_REPORTS_SQL,
    "load_reports_replace": loads.LOAD_REPORTS_REPLACE_SQL,
    "load_reports_by_header": header_loads.LOAD_REPORTS_BY_HEADER_SQL,
    "merge_client_days": client_days.MERGE_CLIENT_DAYS_SQL,
    "table_change_feed": changes.TABLE_CHANGE_FEED_SQL,
    "load_reports_strict": loads.LOAD_REPORTS_STRICT_SQL,
    "write_stats_table": loads.WRITE_STATS_TABLE_SQL,
    "repair_duplicate_loads": loads.REPAIR_DUPLICATE_LOADS_SQL,
    "land_raw_reports": loads.LAND_RAW_REPORTS_SQL,
    "load_row_accounting": reports.LOAD_ROW_ACCOUNTING_SQL,
    "rejected_lines_quarantine": reports.REJECTED_LINES_QUARANTINE_SQL,
    "latest_report_per_day": reports.LATEST_REPORT_PER_DAY_SQL,
    "late_report_arrivals": reports.LATE_REPORT_ARRIVALS_SQL,
    "missing_report_days": reports.MISSING_REPORT_DAYS_SQL,
    "stored_vs_landed_diff": reports.STORED_VS_LANDED_DIFF_SQL,
    "load_status": reports.LOAD_STATUS_SQL,
    "load_dates": reports.LOAD_DATES_SQL,
    "load_daily": reports.LOAD_DAILY_SQL,
    "landed_field_quality": reports.LANDED_FIELD_QUALITY_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_load_matches_sql(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(getattr(jobs, name)(spark, folder), folder, CASES[name])
