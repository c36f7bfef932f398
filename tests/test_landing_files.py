"""Landed text files: write one file per report, list them, scan them back."""

from __future__ import annotations

import os
import tempfile

from adtally.operators import framing
from adtally.sources import landing


def test_scan_and_list_written_reports(spark, sf0001):
    from adtally.sources import tables

    lines = tables.report_lines(spark, sf0001)
    files = tables.report_files(spark, sf0001)
    root = os.path.join(tempfile.mkdtemp(prefix="landing-test-"), "landing")
    written = landing.land_raw(lines, files, root).collect()
    assert len(written) == files.count()

    listed = landing.listed_files(spark, root)
    scanned = landing.scan_lines(spark, root)
    audit_from_files = {
        os.path.basename(r["report_id"]): r["status"] for r in framing.report_audit(scanned, listed).collect()
    }
    audit_from_table = {
        os.path.basename(r["report_id"]): r["status"] for r in framing.report_audit(lines, files).collect()
    }
    assert audit_from_files == audit_from_table


def test_scan_tsv_binds_by_position(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tsv-test-"), "r.tsv")
    # Rows made up for the test: a header, a valid row and a short row.
    with open(path, "w", encoding="utf-8") as f:
        f.write("Date\tCampaignId\n2024-03-18\t7\tname\n2024-3-9\n")
    rows = landing.scan_tsv(spark, path).collect()
    dates = sorted(str(r["Date"]) for r in rows)
    assert dates == ["2024-03-09", "2024-03-18", "None"]
    assert {r["CampaignId"] for r in rows} == {"CampaignId", "7", None}
