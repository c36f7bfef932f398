"""adtally: daily advertising statistics as Spark jobs.

Landed tab-separated reports are audited against their footers, parsed by
position into the 34 report fields, converted to their stored types,
deduplicated and written as ORC partitioned by day.  Around that load sit
the fetch-log views, run status tables, an incremental (streaming) loader and
the analytical queries a team runs over the stored table.
"""

from adtally.schema import COLUMN_NAMES, HEADER_LINE, stored_schema

__all__ = ["COLUMN_NAMES", "HEADER_LINE", "stored_schema"]
