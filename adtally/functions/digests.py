"""A short stand-in for a whole stored row, for telling rows apart without moving them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.schema import COLUMN_NAMES, TEXT_COLUMNS


def row_digest() -> Column:
    """The first 16 bytes of the SHA-256 of all 34 columns: the same for identical rows only.

    Numbers and dates are joined by commas, NULL being empty.  The lengths of the texts, again empty for NULL, stand
    before the texts themselves, so no two different rows are written alike.
    """
    fixed = [F.col(c).cast("string") for c in COLUMN_NAMES if c not in TEXT_COLUMNS]
    lengths = [F.octet_length(c).cast("string") for c in TEXT_COLUMNS]
    parts = [*fixed, *lengths, *[F.col(c) for c in TEXT_COLUMNS]]
    return F.unhex(F.left(F.sha2(F.concat_ws(",", *[F.coalesce(p, F.lit("")) for p in parts]), 256), F.lit(32)))
