"""The table of report requests holds what the transport sends."""

from __future__ import annotations

import json
import os

import pytest

from adtally import jobs
from adtally.plans.requests import REPORT_REQUESTS_SQL, report_requests
from adtally.sources import tables
from adtally.sources.fetch import report_request_body
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_requests(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = jobs.report_requests(spark, folder)
    assert_same(rows.drop("body"), folder, REPORT_REQUESTS_SQL)
    assert all(json.loads(r.body) == report_request_body(str(r.report_date)) for r in rows.collect())


def test_chosen_fields_keep_their_order(spark, sf0001):
    row = report_requests(tables.run_requests(spark, sf0001), ["Cost", "Date"], "x ").first()
    assert json.loads(row.body)["params"]["FieldNames"] == row.field_names == ["Cost", "Date"]
    assert row.report_name == f"x {row.report_date}"
