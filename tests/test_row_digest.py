"""Whole rows told apart by their digest."""

from __future__ import annotations

import re

from adtally.functions.digests import row_digest
from adtally.plans.performance import campaign_daily_spend, unique_rows
from adtally.schema import COLUMN_NAMES, stored_schema


def _row(**values):
    return tuple(values.get(c) for c in COLUMN_NAMES)


# Made-up rows that differ only in where a NULL, an empty text or a separator stands.
ALIKE = [
    _row(), _row(Device=""), _row(Gender=""), _row(Device="a"), _row(Gender="a"), _row(Device="a,b"), _row(Device="a", Gender="b"),
    _row(Device="a,", Gender="b"), _row(Device="a", Gender=",b"), _row(Clicks=1), _row(Cost=1), _row(Clicks=1, Cost=1), _row(Clicks=11),
]


def test_digest_is_the_same_for_identical_rows_only(spark):
    rows = spark.createDataFrame(ALIKE * 2, stored_schema())
    assert rows.select(row_digest()).distinct().count() == len(ALIKE)
    assert {len(digest) for (digest,) in rows.select(row_digest()).collect()} == {16}
    assert sorted(map(str, unique_rows(rows).collect())) == sorted(map(str, rows.distinct().collect()))
