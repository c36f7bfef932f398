"""Report lines with more tabs than the CSV reader has room for; all lines are made up for the test."""

from __future__ import annotations

import pytest

from adtally.operators.parse import parse_report_rows
from adtally.schema import COLUMN_NAMES

MANY = "x\t" * 25_000


@pytest.mark.parametrize(
    "rest, expected",
    [
        ("1\t" + MANY, ["1"] + ["x"] * 32),
        ('1\t"open ' + MANY, ["1", "open " + MANY] + [None] * 31),
        ('1\t"shut ' + MANY + '" \tlast', ["1", "shut " + MANY, "last"] + [None] * 30),
        ('1\t"red ' + MANY + '" -free\tlast\t"two"', ["1", '"red ' + MANY + '" -free', "last", "two"] + [None] * 29),
        ("1\t" * 32 + '"' + MANY, ["1"] * 32 + [MANY]),
    ],
)
def test_fields_are_kept_whole(spark, rest, expected):
    rows = spark.createDataFrame([("r", 1, "2024-03-18\t" + rest)], "report_id string, line_no int, value string")
    row = parse_report_rows(rows).first()
    assert [row[c] for c in COLUMN_NAMES[1:]] == expected


def test_quotes_can_be_turned_off(spark):
    rows = spark.createDataFrame([("r", 1, '2024-03-18\t1\t"open\t' + MANY)], "report_id string, line_no int, value string")
    row = parse_report_rows(rows, quote="").first()
    assert (row["CampaignName"], row["CampaignType"], row["Conversions"]) == ('"open', "x", "x")
