"""Fetch reports from the reporting service on executors, in parallel.

Each request (client, date) is one row; ``fetch_reports`` deals them out to tasks by client and date, and every task
runs the polling loop for its requests:

* 200: the report is ready; its text comes back as lines, after a banner line;
* 201 / 202: queued or building; wait ``retryIn`` seconds (60 by default) and ask again;
* 400, 500, 502 or any other status: stop, recording the status;
* no response: stop with ``connection_error`` or ``client_error``.

Every attempt becomes a row (``kind = 'attempt'``) and every report line a
row (``kind = 'line'``), so the fetch log and the landed lines come out of one
pass.  Fetching has side effects, so write the result once (for example with
:func:`adtally.sources.landing.land_raw`) before reading it twice.

The transport is a callable ``transport(request, attempt) -> Response``;
:class:`HttpTransport` talks to the real service, reading its token from an
environment variable on the executor so it never travels with the job.
"""

from __future__ import annotations

import codecs
import itertools
import json
import os
import re
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.schema import BANNER_TEXT, COLUMN_NAMES
from adtally.sources.ship import ship_package

FETCHED_SCHEMA = (
    "run_id bigint, client_login string, report_date date, kind string, attempt int, status_code int, "
    "outcome string, retry_in_s int, request_id string, detail string, line_no int, value string"
)


#: Bytes read from a response at a time.
PIECE_BYTES = 1 << 16


@dataclass
class Response:
    """What one request attempt returned: the body whole in ``text``, or in pieces, which are read as they come."""

    status_code: int | None
    headers: dict[str, str] = field(default_factory=dict)
    text: str | None = None
    exception: str | None = None
    pieces: Iterable[bytes] | None = None


def body_lines(response: Response) -> Iterator[str]:
    """The lines of a response's body; of a body in pieces only one piece and an unfinished line are held."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    texts = (decoder.decode(piece) for piece in response.pieces) if response.pieces is not None else iter([response.text or ""])
    unfinished: list[str] = []
    for text in itertools.chain(texts, (decoder.decode(b"", final=True) for _ in range(1))):
        first, *others = text.split("\n")
        unfinished.append(first)
        for line in others:
            yield "".join(unfinished)
            unfinished = [line]
    if any(unfinished):
        yield "".join(unfinished)


def report_request_body(report_date: str, fields: list[str] | None = None, name_prefix: str = "custom1") -> dict:
    """Body of a one-day custom report request in TSV, without VAT and discounts."""
    return {
        "params": {
            "SelectionCriteria": {"DateFrom": report_date, "DateTo": report_date},
            "FieldNames": list(fields or COLUMN_NAMES),
            "ReportName": f"{name_prefix}_{report_date}",
            "ReportType": "CUSTOM_REPORT",
            "DateRangeType": "CUSTOM_DATE",
            "Format": "TSV",
            "IncludeVAT": "NO",
            "IncludeDiscount": "NO",
        }
    }


def read_pieces(stream: BinaryIO, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """What is left of ``stream``, which is closed at the end; a broken connection is a ``ConnectionError``."""
    from http.client import HTTPException

    with stream:
        try:
            while piece := stream.read(size):
                yield piece
        except (OSError, HTTPException) as err:
            raise ConnectionError(f"{type(err).__name__}: {err}") from err


class HttpTransport:
    """POST report requests over HTTPS, optionally through a proxy."""

    def __init__(
        self,
        url: str,
        token_env: str = "REPORTS_API_TOKEN",
        proxy: str | None = None,
        timeout: int = 300,
        fields: list[str] | None = None,
        name_prefix: str = "custom1",
    ):
        self.url, self.token_env, self.proxy, self.timeout = url, token_env, proxy, timeout
        self.fields, self.name_prefix = fields, name_prefix

    def __call__(self, request: dict, attempt: int) -> Response:
        import urllib.error
        import urllib.request

        body = json.dumps(report_request_body(str(request["report_date"]), self.fields, self.name_prefix)).encode("utf-8")
        headers = {
            "Authorization": "Bearer " + os.environ.get(self.token_env, ""),
            "Client-Login": request["client_login"] or "",
            "Accept-Language": "ru",
            "processingMode": "auto",
            "Content-Type": "application/json; charset=utf-8",
        }
        handlers = [urllib.request.ProxyHandler({"https": self.proxy})] if self.proxy else []
        opener = urllib.request.build_opener(*handlers)
        req = urllib.request.Request(self.url, data=body, headers=headers, method="POST")
        try:
            resp = opener.open(req, timeout=self.timeout)
            return Response(resp.status, dict(resp.headers), pieces=read_pieces(resp))
        except urllib.error.HTTPError as err:
            return Response(err.code, dict(err.headers), err.read().decode("utf-8", "replace"))
        except (urllib.error.URLError, ConnectionError, TimeoutError) as err:
            return Response(None, exception=f"ConnectionError: {err}")


# Outcome per HTTP status; anything else is unexpected.
_OUTCOMES = {200: "ready", 201: "queued", 202: "building", 400: "bad_request", 500: "server_error", 502: "server_timeout"}


def _header(headers: dict[str, str] | None, name: str) -> str | None:
    """A response header by name, ignoring case as HTTP does."""
    for key, value in (headers or {}).items():
        if key.lower() == name.lower():
            return value
    return None


def poll_report(request: dict, transport, max_attempts: int | None, sleep: Callable[[float], None]) -> Iterator[tuple]:
    """Run the polling loop for one request, yielding attempt and line rows.

    A report still queued or building at attempt ``max_attempts`` ends with the outcome ``attempts_exhausted``.
    """
    key = (request["run_id"], request["client_login"], request["report_date"])
    for attempt in itertools.count(1):
        try:
            resp = transport(request, attempt)
        except Exception as err:  # the fetch stops on any client-side failure
            resp = Response(None, exception=f"{type(err).__name__}: {err}")
        code, wait, detail = resp.status_code, None, None
        request_id = _header(resp.headers, "RequestId")
        if code is None:
            outcome = "connection_error" if (resp.exception or "").startswith("ConnectionError") else "client_error"
            detail = resp.exception
        else:
            outcome = _OUTCOMES.get(code, "unexpected_status")
            if outcome in ("queued", "building"):
                raw = _header(resp.headers, "retryIn")
                if raw is None:
                    wait = 60
                elif re.fullmatch(r"\+?[0-9]+", str(raw).strip()):
                    wait = int(str(raw).strip())
                else:
                    outcome, detail = "client_error", f"unreadable retryIn: {raw!r}"
                if wait is not None and attempt == max_attempts:
                    outcome, wait = "attempts_exhausted", None
            else:
                try:
                    if outcome == "ready":
                        for i, line in enumerate(itertools.chain([BANNER_TEXT + " "], body_lines(resp)), start=1):
                            yield (*key, "line", attempt, code, outcome, None, request_id, None, i, line)
                    else:
                        detail = "\n".join(body_lines(resp)) or None
                except Exception as err:  # the body broke off: its lines so far belong to an attempt that failed
                    outcome = "connection_error" if isinstance(err, ConnectionError) else "client_error"
                    detail = f"{type(err).__name__}: {err}"
        yield (*key, "attempt", attempt, code, outcome, wait, request_id, detail, None, None)
        if wait is None:
            return
        sleep(wait)


def fetch_reports(
    requests: DataFrame,
    transport: Callable[[dict, int], Response],
    max_attempts: int | None = None,
    max_parallel: int | None = None,
    sleep: Callable[[float], None] = time.sleep,
    batch_rows: int = 10_000,
) -> DataFrame:
    """Fetch one report per request row (``run_id, client_login, report_date`` and any extra columns).

    A report is polled until it is ready or fails; ``max_attempts`` sets a limit.
    ``max_parallel`` bounds the number of tasks where the service limits its queue.
    Bodies are read in pieces and lines are handed to Spark in batches of
    ``batch_rows``, so a large report is never held whole in memory.  Requests
    are spread over the tasks by client and date.
    """
    columns = FETCHED_SCHEMA.split(", ")
    names = [c.split(" ")[0] for c in columns]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        for batch in batches:
            for request in batch.to_dict("records"):
                for row in poll_report(request, transport, max_attempts, sleep):
                    out.append(row)
                    if len(out) >= batch_rows:
                        yield pd.DataFrame(out, columns=names)
                        out = []
        if out:
            yield pd.DataFrame(out, columns=names)

    ship_package(requests.sparkSession)
    tasks = max_parallel or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return requests.repartition(tasks, "client_login", "report_date").mapInPandas(run, FETCHED_SCHEMA)


def attempts_of(fetched: DataFrame) -> DataFrame:
    """The fetch log part of a fetch result."""
    return fetched.where(F.col("kind") == "attempt").drop("kind", "line_no", "value")


def lines_of(fetched: DataFrame, landing_root: str, name_prefix: str = "custom1") -> tuple[DataFrame, DataFrame]:
    """Landed ``(lines, files)`` relations of the ready reports, named under ``landing_root``.

    Lines of a report that broke off are left out.
    """
    path = F.concat(
        F.lit(landing_root.rstrip("/") + "/client="),
        F.col("client_login"),
        F.lit("/report_date="),
        F.date_format("report_date", "yyyy-MM-dd"),
        F.lit(f"/{name_prefix}_"),
        F.col("client_login"),
        F.lit("_"),
        F.date_format("report_date", "yyyyMMdd"),
        F.lit(".tsv"),
    )
    attempt = ["run_id", "client_login", "report_date", "attempt"]
    whole = fetched.where((F.col("kind") == "attempt") & (F.col("outcome") == "ready")).select(*attempt)
    lines = fetched.where(F.col("kind") == "line").join(whole, attempt, "left_semi").select(path.alias("report_id"), "line_no", "value", "client_login", "report_date")
    files = lines.select("report_id", "client_login", "report_date").distinct()
    return lines.select("report_id", "line_no", "value"), files
