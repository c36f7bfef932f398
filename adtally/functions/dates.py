"""Calendar arithmetic on instants that does not depend on the session time zone.

``unix_seconds`` and ``from_utc_timestamp`` work on the instant itself, so the
dates below come out the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / _DAY).cast("int"))


def local_date(ts: Column | str, tz: Column | str) -> Column:
    """Calendar date of an instant in the IANA time zone held by column ``tz``."""
    zone = F.col(tz) if isinstance(tz, str) else tz
    return utc_date(F.from_utc_timestamp(_col(ts), zone))


def report_date_of_run(fired_at: Column | str, host_tz: Column | str, lag_days: int = 1) -> Column:
    """The day a run reports on: its local date in the host's zone minus ``lag_days``."""
    return F.date_sub(local_date(fired_at, host_tz), lag_days)


def utc_hour(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)
