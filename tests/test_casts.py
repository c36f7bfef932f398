"""Lenient casts on edge values, with ANSI mode on and off."""

from __future__ import annotations

import decimal

import pytest

from adtally.functions import casts

LONG_CASES = {
    "--": None, "": None, "1,5": None, " 12 ": 12, "+7": 7, "12.7": 12, "2.49": 2, "2.50": 2, "-2.5": -2,
    ".5": 0, "1500000.00": 1500000, "1e3": None, "0x10": None, "9999999999.5": 9999999999,
    "9223372036854775807": 9223372036854775807, "-9223372036854775808": -9223372036854775808,
    "9223372036854775808": None, "07": 7, ".": None, "12.": 12, "-.": None, "+.5": 0, "-0.5": 0,
}
DECIMAL_CASES = {
    "--": None, "": None, "1,5": None, " 12 ": 12, "+7": 7, "12.7": 13, "2.49": 2, "2.50": 3, "-2.5": -3,
    ".5": 1, "1500000.00": 1500000, "1e3": 1000, "0x10": None, "9999999999.5": None,
    "9223372036854775808": None, "NaN": None, "Infinity": None, "-0.5": -1,
}
DATE_CASES = {
    "2024-1-5": "2024-01-05", " 2024-01-05 ": "2024-01-05", "2024-01-01 10:00:00": "2024-01-01",
    "2024-01-05T10:00": "2024-01-05", "2024": "2024-01-01", "2024-03": "2024-03-01", "2024-02-30": None,
    "25.03.2024": None, "--": None, "": None, "2024-01-05x": None, "2024-3-9": "2024-03-09",
}


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return {r["t"]: r["v"] for r in df.select("t", fn("t").alias("v")).collect()}


def test_cast_long(spark, ansi):
    assert _apply(spark, casts.cast_long, LONG_CASES) == LONG_CASES


def test_cast_decimal(spark, ansi):
    got = _apply(spark, casts.cast_decimal, DECIMAL_CASES)
    assert got == {k: (decimal.Decimal(v) if v is not None else None) for k, v in DECIMAL_CASES.items()}


def test_parse_date(spark, ansi):
    got = _apply(spark, casts.parse_date, DATE_CASES)
    assert {k: (v.isoformat() if v else None) for k, v in got.items()} == DATE_CASES


def test_chosen_date_is_strict(spark):
    cases = {
        "2024-03-28": "2024-03-28", " 2024-02-12 ": "2024-02-12", "2024-01-13T00:00:00": "2024-01-13",
        "2024-1-11": None, "02.03.2024": None, "yesterday": None, "": None, "2024-02-30": None,
    }
    got = _apply(spark, casts.parse_chosen_date, cases)
    assert {k: (v.isoformat() if v else None) for k, v in got.items()} == cases


def test_footer_total(spark):
    cases = {"Total rows: 12": 12, "Total rows:12  ": 12, "Total rows: --": None, "Total rows: 1 2": None, "rows: 5": None}
    assert _apply(spark, casts.footer_total, cases) == cases
