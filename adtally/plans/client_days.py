"""Correct the stored table client by client.

A stored day holds the rows of many clients.  :func:`merge_client_days` loads landed reports so that each one
replaces the rows of its own client on its own day and leaves the other clients of that day as they are.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.casts import first_field, parse_date
from adtally.functions.digests import row_digest
from adtally.operators.framing import report_audit, report_data_lines
from adtally.operators.parse import PARSE_REPORT_DATE_SQL
from adtally.plans.loads import COUNTED_REPORTS_SQL, REPLACE_MODE_ROWS_SQL, LoadOutcome, latest_per_client_day, loaded_rows, write_audit
from adtally.schema import COLUMN_NAMES
from adtally.sources.landing import LineSource, line_source
from adtally.sources.stored import MAX_ROWS_PER_FILE, read_stored, write_partitioned
from adtally.sources.workspace import fresh_dir


def rows_to_keep(stored: DataFrame, loaded: DataFrame, client_days: DataFrame, clients: DataFrame) -> DataFrame:
    """The rows of ``stored`` that stay beside ``loaded``, repeats included.

    Rows go when their campaign's client has a day in ``client_days`` (``client_login, Date``), when their campaign has
    no client in ``clients`` (``campaign_id, client_login``) but has loaded rows on that date, and when they are
    identical to a loaded row.  Other rows without a campaign stay.
    """
    owner = clients.select(F.col("campaign_id").alias("CampaignId"), "client_login")
    owned = stored.join(owner, "CampaignId", "left").join(_written(client_days), ["client_login", "Date"], "left_anti")
    # Only rows without a client carry the campaign into the second join, so one large campaign isn't one task.
    orphan = F.when(F.col("client_login").isNull(), F.col("CampaignId"))
    campaigns = _written(loaded.select(F.col("CampaignId").alias("orphan"), "Date").distinct())
    owned = owned.withColumn("orphan", orphan).join(campaigns, ["orphan", "Date"], "left_anti").select(*COLUMN_NAMES)
    digest = row_digest().alias("digest")
    identical = _written(owned.select(digest).join(loaded.select(digest), "digest", "left_semi").distinct())
    return owned.select("*", digest).join(identical, "digest", "left_anti").select(*COLUMN_NAMES)


def _written(keys: DataFrame) -> DataFrame:
    """The same rows from a new folder: Spark then knows their size, and need not shuffle stored rows to meet a few keys."""
    path = fresh_dir(keys.sparkSession, "merge-keys")
    keys.write.parquet(path)
    return keys.sparkSession.read.schema(keys.schema).parquet(path)


def merge_client_days(
    spark: SparkSession,
    lines: DataFrame | LineSource,
    files: DataFrame,
    clients: DataFrame,
    table: str,
    audit_path: str | None = None,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> LoadOutcome:
    """Load the newest accepted report per client and day into ``table``, each in place of its client's rows of that day.

    Reports with rows dated another day are rejected.  A report none of whose rows has a date replaces nothing.  Only
    days with loaded rows are rewritten; other days keep their files, and an empty load changes nothing.  Merging the
    same reports again gives the same table.
    """
    source, load_id = line_source(lines), uuid.uuid4().hex
    audit = report_audit(source(files), files, check_foreign=True)
    audit = write_audit(spark, audit, audit_path or fresh_dir(spark, "audit"), load_id)
    counted = latest_per_client_day(audit, files)
    admitted = source(counted)

    loaded_path = fresh_dir(spark, "merge-loaded")
    write_partitioned(loaded_rows(admitted, counted), loaded_path)
    try:
        loaded = read_stored(spark, loaded_path)
        days = [r["Date"] for r in loaded.select("Date").distinct().collect()]
    except AnalysisException:  # nothing was written
        days = []
    outcome = LoadOutcome(load_id, audit, table, counted)
    if not days:
        return outcome

    dated = report_data_lines(admitted).where(parse_date(first_field("value")).isNotNull()).select("report_id").distinct()
    client_days = counted.join(dated, "report_id", "left_semi").select("client_login", F.col("report_date").alias("Date"))
    try:
        stored = read_stored(spark, table).where(F.col("Date").isin(days))
        merged = loaded.unionByName(rows_to_keep(stored, loaded, client_days, clients))
    except AnalysisException:  # the table does not exist yet
        merged = loaded
    merged_path = fresh_dir(spark, "merge-days")
    write_partitioned(merged, merged_path, max_rows_per_file=max_rows_per_file)
    # The files hold whole days already.
    write_partitioned(read_stored(spark, merged_path), table, "replace", max_rows_per_file, rebalance=False)
    return outcome


#: The table after the merge, in DuckDB SQL over the same tables.
MERGE_CLIENT_DAYS_SQL = f"""
WITH loaded AS ({REPLACE_MODE_ROWS_SQL}),
counted AS ({COUNTED_REPORTS_SQL}),
client_days AS (
  SELECT DISTINCT f.client_login, f.report_date FROM counted JOIN report_files f USING (report_id)
  WHERE report_id IN (SELECT report_id FROM ({PARSE_REPORT_DATE_SQL}) WHERE Date IS NOT NULL))
SELECT {', '.join('s.' + c for c in COLUMN_NAMES)} FROM ad_stats s LEFT JOIN campaign_clients c ON c.campaign_id = s.CampaignId
WHERE NOT EXISTS (SELECT 1 FROM client_days d WHERE d.client_login = c.client_login AND d.report_date = s.Date)
  AND NOT (c.client_login IS NULL AND EXISTS (SELECT 1 FROM loaded l WHERE l.Date = s.Date AND l.CampaignId = s.CampaignId))
  AND NOT EXISTS (SELECT 1 FROM loaded l WHERE {' AND '.join(f'l.{c} IS NOT DISTINCT FROM s.{c}' for c in COLUMN_NAMES)})
UNION ALL SELECT * FROM loaded
"""
