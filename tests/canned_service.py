"""A canned reporting service for the data source test; no server or socket.

The report body below is made up for the test.
"""

from __future__ import annotations

from adtally.schema import HEADER_LINE
from adtally.sources.fetch import Response

ROW = "2024-03-18\t1\tname\tTEXT\t2\tgroup\t3" + "\tx" * 15 + "\t5\t1\t100\t1\t0\t1.5\t10\t2.49\t1\t3\t0\t--"


def make(options):
    def transport(request, attempt):
        if request["client_login"] == "down":
            return Response(500, {}, '{"error": "made up"}')
        if attempt == 1:
            return Response(201, {"retryIn": "0", "RequestId": "q1"})
        body = "\n".join(["title", HEADER_LINE, ROW, "Total rows: 1"]) + "\n"
        return Response(200, {"RequestId": "r1"}, body)

    return transport
