"""The report fetcher as a Spark data source: ``spark.read.format("adreports")``.

Each (client, date) asked for is one input partition, so executors fetch in
parallel, one polling loop per report, and the rows are those of
:func:`adtally.sources.fetch.fetch_reports`: attempts and report lines.

Options:

* ``clients`` and ``dates``: comma-separated lists; every client is asked for
  every date (``yyyy-mm-dd``).
* ``url`` (with optional ``token_env`` and ``proxy``): the service, reached
  with :class:`adtally.sources.fetch.HttpTransport`; or ``transport``: a
  ``module:function`` path that, given the options, returns a transport.
* ``fields`` (a comma-separated list) and ``name_prefix``: what the service is asked for and how it names the report
  (default: all 34 fields, ``custom1``).
* ``max_attempts``: polling limit per report (default none).

Call :func:`register` once per session before reading.
"""

from __future__ import annotations

import datetime as dt
import importlib
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from adtally.sources.fetch import FETCHED_SCHEMA


class ReportRequest(InputPartition):
    """One report to fetch."""

    def __init__(self, run_id: int, client_login: str, report_date: str):
        self.run_id, self.client_login, self.report_date = run_id, client_login, report_date


class ReportReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = dict(options)

    def partitions(self) -> list[ReportRequest]:
        clients = [c.strip() for c in self.options.get("clients", "").split(",") if c.strip()]
        dates = [d.strip() for d in self.options.get("dates", "").split(",") if d.strip()]
        pairs = [(c, d) for c in clients for d in dates]
        return [ReportRequest(i + 1, c, d) for i, (c, d) in enumerate(pairs)]

    def read(self, partition: ReportRequest) -> Iterator[tuple]:
        import time

        from adtally.sources import fetch

        spec = self.options.get("transport")
        if spec:
            module, _, attr = spec.partition(":")
            transport = getattr(importlib.import_module(module), attr)(self.options)
        else:
            fields = [f.strip() for f in self.options.get("fields", "").split(",") if f.strip()]
            transport = fetch.HttpTransport(
                self.options["url"],
                self.options.get("token_env", "REPORTS_API_TOKEN"),
                self.options.get("proxy"),
                fields=fields or None,
                name_prefix=self.options.get("name_prefix", "custom1"),
            )
        request = {
            "run_id": partition.run_id,
            "client_login": partition.client_login,
            "report_date": dt.date.fromisoformat(partition.report_date),
        }
        max_attempts = int(self.options["max_attempts"]) if "max_attempts" in self.options else None
        yield from fetch.poll_report(request, transport, max_attempts, time.sleep)


class ReportSource(DataSource):
    """``spark.read.format("adreports")``: fetch reports, one partition per client and date."""

    @classmethod
    def name(cls) -> str:
        return "adreports"

    def schema(self) -> str:
        return FETCHED_SCHEMA

    def reader(self, schema) -> ReportReader:
        return ReportReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``format("adreports")`` available in this session (and the package on executors)."""
    from adtally.sources.ship import ship_package

    ship_package(spark)
    spark.dataSource.register(ReportSource)
