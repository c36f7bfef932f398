"""Lenient conversions of report text, written as native Spark expressions.

Report fields are cast the way Spark casts text with ANSI mode off: junk becomes
NULL, fractions in integer columns are truncated and decimals are rounded half
away from zero.  With
ANSI mode on (the Spark 4 default) a plain cast throws on junk and a plain
``try_cast`` rejects ``12.7`` as a bigint, so each cast here rewrites the text
first and then uses ``try_cast``.  All of them give the same answer whether
ANSI mode is on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.schema import FOOTER_PREFIX

# ASCII white space trimmed from both ends of a field.
_WS = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim ASCII white space from both ends."""
    return F.btrim(_col(c), F.lit(_WS))


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return (a CRLF file read by LF)."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def first_field(c: Column | str) -> Column:
    """The first tab-separated field exactly as written; NULL when empty."""
    f = F.substring_index(_col(c), "\t", 1)
    return F.when(f != "", f)


def parse_date(c: Column | str) -> Column:
    """Date text to DATE; NULL for anything that is not a valid calendar date.

    Accepts ``yyyy``, ``yyyy-m`` and ``yyyy-m-d`` with one- or two-digit parts,
    optionally followed by a space or ``T`` and a time that is ignored.
    """
    t = strip_ws(c)
    return F.when(t.rlike(_DATE_SHAPE), t.try_cast("date"))


# yyyy, yyyy-m or yyyy-m-d, optionally followed by a space or 'T' and more.
_DATE_SHAPE = r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?$"


# sign, digits, optional point and more digits: keep sign and integer part.
_FRACTION = r"^([+-]?)([0-9]*)[.][0-9]*$"


def cast_long(c: Column | str) -> Column:
    """Text to BIGINT as the lenient cast did: fractions truncated toward zero.

    ``12.7`` gives 12, ``-2.5`` gives -2, ``.5`` gives 0, ``07`` and ``+7``
    give 7; junk (``--``, ``1,5``, ``1e3``, ``0x10``) and values outside the
    64-bit range give NULL.
    """
    t = strip_ws(c)
    # Only text shaped like a number reaches the cast: a failing try_cast is
    # far slower than a pattern check, and most junk ('--') fails.  Text with
    # a point is first cut to its sign and integer part.
    integer = F.when(t.rlike(_INTEGER), t.try_cast("bigint"))
    whole = F.regexp_replace(t, _FRACTION, "$10$2")
    fractional = F.when(t.rlike(_FRACTIONAL), whole.try_cast("bigint"))
    return F.when(t.contains("."), fractional).otherwise(integer)


_INTEGER = r"^[+-]?[0-9]+$"
_FRACTIONAL = r"^[+-]?([0-9]+[.][0-9]*|[.][0-9]+)$"


def cast_decimal(c: Column | str, precision: int = 10, scale: int = 0) -> Column:
    """Text to DECIMAL(p, s), rounding halves away from zero; junk and overflow NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


# optional sign, digits with an optional fraction, optional exponent
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


# 'Total rows:' then optional white space, digits, optional white space.
_FOOTER = r"^Total rows:\s*([0-9]+)\s*\z"


def is_footer(c: Column | str) -> Column:
    """Whether a line is a valid footer, however large the count it declares."""
    return _col(c).rlike(_FOOTER)


def footer_total(c: Column | str) -> Column:
    """Declared row count of a valid footer line; NULL for other lines and counts beyond 64 bits."""
    c = _col(c)
    digits = F.regexp_extract(c, _FOOTER, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def footer_rest_total(c: Column | str) -> Column:
    """For any line starting with the footer prefix: the rest as a number, else NULL."""
    rest = strip_ws(F.substring(_col(c), len(FOOTER_PREFIX) + 1, 1 << 30))
    return F.when(rest.rlike(r"^[0-9]+\z"), rest.try_cast("bigint"))


def path_report_date(report_id: Column | str) -> Column:
    """The date in the ``report_date=yyyy-mm-dd`` folder of a report path."""
    d = F.regexp_extract(_col(report_id), r"report_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(d != "", d.try_cast("date"))


# yyyy-mm-dd, optionally followed by 'T' or a space and a time.
_CHOSEN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ].*)?$"


def parse_chosen_date(c: Column | str) -> Column:
    """A date typed for a manual run: ``yyyy-mm-dd`` with an optional time; else NULL."""
    t = strip_ws(c)
    d = F.regexp_extract(t, _CHOSEN, 1)
    return F.when(d != "", d.try_cast("date"))
