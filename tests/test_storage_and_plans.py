"""Stored table layout, write modes, and the shape of the load's plans."""

from __future__ import annotations

import datetime
import glob
import os
import tempfile

from pyspark.sql import functions as F

from adtally.operators import framing
from adtally.plans import loads
from adtally.sources import tables


def _orc_files(table):
    return sorted(glob.glob(os.path.join(table, "Date=*", "*.orc")))


def test_strict_load_writes_nothing_and_names_rejects(spark, sf0001):
    table = os.path.join(tempfile.mkdtemp(prefix="store-"), "t")
    lines, files = tables.report_lines(spark, sf0001), tables.report_files(spark, sf0001)
    try:
        loads.load_reports(spark, lines, files, table, strict=True)
        raise AssertionError("expected a rejection")
    except loads.RejectedReportsError as err:
        bad = {r["report_id"] for r in framing.report_audit(lines, files).where(F.col("status") != "ok").collect()}
        assert {rid for rid, _ in err.rejected} == bad
        assert all(rid in str(err) for rid in bad)
    assert not os.path.exists(table)
