"""The command line runs jobs and loads against a folder of tables."""

from __future__ import annotations

import os
import tempfile

from adtally import cli


def test_list_shows_every_job(capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "load_reports" in names and "report_audit" in names and len(names) >= 70


def test_run_writes_the_result(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "audit")
    assert cli.main(["run", "report_audit", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(sf0001, "report_files.parquet")).count()


def test_load_and_strict_load(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="cli-")
    assert cli.main(["load", sf0001, os.path.join(scratch, "stats")]) == 0
    assert spark.read.orc(os.path.join(scratch, "stats")).count() > 0
    assert cli.main(["load", sf0001, os.path.join(scratch, "strict"), "--strict"]) == 2
    assert not os.path.exists(os.path.join(scratch, "strict"))


def test_fetch_runs_the_whole_chain(spark, monkeypatch, tmp_path):
    from adtally.schema import HEADER_LINE
    from adtally.sources import fetch

    def answer(request, attempt):
        """A made-up report for client a; the service refuses b."""
        if request["client_login"] == "b":
            return fetch.Response(400, {}, "{}")
        row = "\t".join([str(request["report_date"]), "1", "name", "T", "1", "g", "3"] + ["x"] * 15 + ["5"] * 12)
        return fetch.Response(200, {}, "\n".join(["title", HEADER_LINE, row, "Total rows: 1"]) + "\n")

    monkeypatch.setattr(fetch, "HttpTransport", lambda *_: answer)
    table = str(tmp_path / "stats")
    call = ["fetch", str(tmp_path / "landing"), table, "--url", "https://reports.example"]
    assert cli.main([*call, "--clients", "a", "--dates", "2024-03-18,2024-03-19"]) == 0
    assert spark.read.orc(table).count() == 2
    assert cli.main([*call, "--clients", "a,b"]) == 1
    assert spark.read.orc(table).count() == 3
