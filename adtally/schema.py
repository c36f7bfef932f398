"""The fixed report schema: 34 positional columns, all nullable.

The same list drives the request field list, the positional parser, the
type conversion and the stored table, so there is exactly one definition.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The report fields in request and storage order, with the kind of conversion
# each one gets: "date", "long" (ids and counts), "text" or "avg" (the four
# averages, stored as decimal).
REPORT_FIELDS: list[tuple[str, str]] = [
    ("Date", "date"),
    ("CampaignId", "long"),
    ("CampaignName", "text"),
    ("CampaignType", "text"),
    ("AdGroupId", "long"),
    ("AdGroupName", "text"),
    ("AdId", "long"),
    ("AdFormat", "text"),
    ("AdNetworkType", "text"),
    ("CarrierType", "text"),
    ("Device", "text"),
    ("MobilePlatform", "text"),
    ("Gender", "text"),
    ("Age", "text"),
    ("IncomeGrade", "text"),
    ("TargetingLocationName", "text"),
    ("LocationOfPresenceName", "text"),
    ("Criterion", "text"),
    ("CriterionType", "text"),
    ("Placement", "text"),
    ("TargetingCategory", "text"),
    ("Slot", "text"),
    ("Impressions", "long"),
    ("Clicks", "long"),
    ("Cost", "long"),
    ("Sessions", "long"),
    ("Bounces", "long"),
    ("AvgClickPosition", "avg"),
    ("AvgEffectiveBid", "long"),
    ("AvgImpressionPosition", "avg"),
    ("AvgPageviews", "avg"),
    ("AvgTrafficVolume", "avg"),
    ("Revenue", "long"),
    ("Conversions", "long"),
]

COLUMN_NAMES: list[str] = [name for name, _ in REPORT_FIELDS]
LONG_COLUMNS: list[str] = [n for n, k in REPORT_FIELDS if k == "long"]
AVG_COLUMNS: list[str] = [n for n, k in REPORT_FIELDS if k == "avg"]
TEXT_COLUMNS: list[str] = [n for n, k in REPORT_FIELDS if k == "text"]

# Default stored type of the four averages: a plain DECIMAL, i.e. (10, 0).
DEFAULT_AVG_TYPE = "decimal(10,0)"

# The header line of a report: the 34 names joined by single tabs.
HEADER_LINE = "\t".join(COLUMN_NAMES)

# First line the downloader writes before the report body ("report contents").
BANNER_TEXT = "Содержание отчета:"

# Footer line prefix; the rest of the line is the declared number of rows.
FOOTER_PREFIX = "Total rows:"


def _spark_type(kind: str, avg_type: str) -> T.DataType:
    if kind == "date":
        return T.DateType()
    if kind == "long":
        return T.LongType()
    if kind == "avg":
        return T._parse_datatype_string(avg_type)
    return T.StringType()


def stored_schema(avg_type: str = DEFAULT_AVG_TYPE) -> T.StructType:
    """Schema of the stored statistics table, in report order."""
    return T.StructType(
        [T.StructField(n, _spark_type(k, avg_type), True) for n, k in REPORT_FIELDS]
    )


def raw_schema_ddl() -> str:
    """All 34 fields as text, for the positional parser."""
    return ", ".join(f"`{n}` STRING" for n in COLUMN_NAMES)
