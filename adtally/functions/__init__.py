"""Column expressions: casts, footer parsing and report-date arithmetic."""

from adtally.functions.casts import (
    cast_decimal,
    cast_long,
    drop_trailing_cr,
    first_field,
    footer_total,
    parse_chosen_date,
    parse_date,
    path_report_date,
    strip_ws,
)
from adtally.functions.dates import local_date, report_date_of_run, utc_date, utc_hour

__all__ = [
    "cast_decimal",
    "cast_long",
    "drop_trailing_cr",
    "first_field",
    "footer_total",
    "local_date",
    "parse_chosen_date",
    "parse_date",
    "path_report_date",
    "report_date_of_run",
    "strip_ws",
    "utc_date",
    "utc_hour",
]
