"""The fetch loop on canned responses: no server or socket is involved."""

from __future__ import annotations

import datetime as dt

from adtally.sources import fetch


def _run(spark, script):
    # Canned service answers made up for the test, one list per request.
    requests = spark.createDataFrame([(1, "c", dt.date(2024, 3, 18))], "run_id bigint, client_login string, report_date date")

    def transport(request, attempt):
        step = script[min(attempt, len(script)) - 1]
        if isinstance(step, Exception):
            raise step
        return step

    rows = fetch.fetch_reports(requests, transport, max_attempts=5, max_parallel=1, sleep=lambda s: None).collect()
    return [(r.outcome, r.retry_in_s) for r in rows if r.kind == "attempt"], [r.value for r in rows if r.kind == "line"]


def test_ready(spark):
    attempts, lines = _run(spark, [fetch.Response(200, {}, "title\nh\nrow\nTotal rows: 1\n")])
    assert attempts == [("ready", None)]
    assert lines == ["Содержание отчета: ", "title", "h", "row", "Total rows: 1"]


def test_wait_then_ready(spark):
    attempts, _ = _run(
        spark, [fetch.Response(201, {"retryIn": "5"}), fetch.Response(202, {}), fetch.Response(200, {}, "t\n")]
    )
    assert attempts == [("queued", 5), ("building", 60), ("ready", None)]


def test_stops(spark):
    assert _run(spark, [fetch.Response(400, {}, "{}")])[0] == [("bad_request", None)]
    assert _run(spark, [fetch.Response(500, {}, "{}")])[0] == [("server_error", None)]
    assert _run(spark, [fetch.Response(502, {}, "{}")])[0] == [("server_timeout", None)]
    assert _run(spark, [fetch.Response(401, {}, "{}")])[0] == [("unexpected_status", None)]
    assert _run(spark, [ConnectionError("reset")])[0] == [("connection_error", None)]
    assert _run(spark, [ValueError("bad header")])[0] == [("client_error", None)]
    assert _run(spark, [fetch.Response(None, exception="ConnectionError: reset")])[0] == [("connection_error", None)]
    assert _run(spark, [fetch.Response(201, {"retryIn": "soon"})])[0] == [("client_error", None)]


def test_never_ready_stops_at_max_attempts(spark):
    attempts, lines = _run(spark, [fetch.Response(202, {"retryIn": "1"})])
    assert len(attempts) == 5 and lines == []


def test_headers_are_read_without_regard_to_case(spark):
    attempts, _ = _run(spark, [fetch.Response(201, {"RETRYIN": "7"}), fetch.Response(200, {}, "t\n")])
    assert attempts == [("queued", 7), ("ready", None)]


def test_report_data_source(spark):
    import os

    from adtally.sources import report_source
    from adtally.sources.ship import ship_package

    report_source.register(spark)
    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))
    df = (
        spark.read.format("adreports")
        .option("clients", "up,down")
        .option("dates", "2024-03-18,2024-03-19")
        .option("transport", "tests.canned_service:make")
        .load()
    )
    rows = df.collect()
    attempts = sorted((r.client_login, str(r.report_date), r.attempt, r.outcome) for r in rows if r.kind == "attempt")
    assert attempts == [
        ("down", "2024-03-18", 1, "server_error"),
        ("down", "2024-03-19", 1, "server_error"),
        ("up", "2024-03-18", 1, "queued"),
        ("up", "2024-03-18", 2, "ready"),
        ("up", "2024-03-19", 1, "queued"),
        ("up", "2024-03-19", 2, "ready"),
    ]
    assert sum(1 for r in rows if r.kind == "line") == 2 * 5


class Body:
    """A made-up response body that notes how it is read, and may break off."""

    def __init__(self, lines: int, breaks: bool = False):
        self.left, self.breaks, self.largest, self.closed = lines, breaks, 0, False

    def read(self, size: int) -> bytes:
        if not self.left and self.breaks:
            raise TimeoutError("made up")
        n = min(self.left, size // 8)
        self.left -= n
        self.largest = max(self.largest, n * 8)
        return "к12345\n".encode() * n

    def __enter__(self):
        return self

    def __exit__(self, *_):
        self.closed = True


def _polled(body, size):
    request = {"run_id": 1, "client_login": "c", "report_date": dt.date(2024, 3, 18)}
    return fetch.poll_report(request, lambda *_: fetch.Response(200, {}, pieces=fetch.read_pieces(body, size)), None, lambda s: None)


def test_a_large_body_is_read_in_pieces():
    body = Body(200_000)
    rows = _polled(body, 8_000)
    first = [next(rows)[-1] for _ in range(3)]
    assert first[1:] == ["к12345", "к12345"] and body.left > 190_000
    rest = list(rows)
    assert len(rest) == 200_000 - 2 + 1 and rest[-1][6] == "ready" and body.closed and body.largest <= 8_000


def test_characters_and_lines_may_lie_across_pieces():
    text = "каша\r\nдва\n\n\U0001f600 конец"
    data = text.encode()
    for size in (1, 2, 3, 7):
        pieces = [data[i : i + size] for i in range(0, len(data), size)]
        assert list(fetch.body_lines(fetch.Response(200, pieces=pieces))) == text.split("\n")


def test_a_report_that_breaks_off_is_not_landed(spark):
    rows = list(_polled(Body(5, breaks=True), 8_000))
    assert rows[-1][3:7] == ("attempt", 1, 200, "connection_error")
    lines, files = fetch.lines_of(spark.createDataFrame(rows, fetch.FETCHED_SCHEMA), "/landing")
    assert lines.count() == files.count() == 0
