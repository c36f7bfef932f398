"""Jobs over a folder of tables, one function per job, each ``(spark, folder)``.

``folder`` holds one Parquet file per table (``report_lines.parquet``,
``report_files.parquet``, ``ad_stats.parquet``, ``api_responses.parquet``,
``run_requests.parquet``).  Jobs that write (loads, repairs, streams) write to
fresh folders under the session's checkpoint directory and return what they
wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from adtally.ml import clusters, forecast, propensity
from adtally.operators import fetch_log, framing, parse
from adtally.plans import accounts, changes, client_days, header_loads, loads, quality, reports, requests, runs, targeting
from adtally.plans import performance as perf
from adtally.schema import stored_schema
from adtally.sources import landing, stored, tables
from adtally.sources.workspace import fresh_dir
from adtally.streaming import budget_alerts, fetch_windows, landed

log = logging.getLogger(__name__)


# --- landed reports --------------------------------------------------------


def report_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: declared and actual data rows and the frame status."""
    return framing.report_audit(tables.report_lines(spark, folder), tables.report_files(spark, folder))


def accepted_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of reports whose audit is ok; none of any other report."""
    lines = tables.report_lines(spark, folder)
    audit = framing.report_audit(lines, tables.report_files(spark, folder))
    return framing.accepted_report_lines(lines, audit)


def report_data_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of every report, frame and blank lines removed."""
    return framing.report_data_lines(tables.report_lines(spark, folder))


def footer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every footer line and the row count it declares."""
    return framing.footer_totals(tables.report_lines(spark, folder))


def _data_lines(spark: SparkSession, folder: str) -> DataFrame:
    return framing.report_data_lines(tables.report_lines(spark, folder))


def parse_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines split by position into the 34 fields, only the date parsed."""
    return parse.parse_report_rows(_data_lines(spark, folder))


def typed_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed fields converted to the stored types, nothing dropped."""
    return parse.typed_report_rows(parse.parse_report_rows(_data_lines(spark, folder)))


def drop_undated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Converted rows with a valid date."""
    return parse.converted_rows(_data_lines(spark, folder))


def dedup_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct converted rows over all landed reports."""
    return parse.dedup_report_rows(parse.converted_rows(_data_lines(spark, folder)))


def parse_report_date(spark: SparkSession, folder: str) -> DataFrame:
    """The date text of each data line and the date it gives."""
    return parse.parse_report_date(_data_lines(spark, folder))


def cast_long_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct id/count text and its 64-bit value."""
    return parse.cast_long_values(_data_lines(spark, folder))


def cast_decimal_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct average text and its decimal(10,0) value."""
    return parse.cast_decimal_values(_data_lines(spark, folder))


def foreign_date_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows dated another day than their report's folder."""
    return parse.foreign_date_rows(parse.parse_report_rows(_data_lines(spark, folder)))


# --- loads -----------------------------------------------------------------


def load_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Append all landed reports to a new stored table; return its rows."""
    table = fresh_dir(spark, "stats")
    loads.load_reports(spark, tables.report_lines(spark, folder), tables.report_files(spark, folder), table)
    return stored.read_stored(spark, table)


# --- performance and quality reports over the stored table -----------------


def _stats(spark: SparkSession, folder: str) -> DataFrame:
    return tables.ad_stats(spark, folder)


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return perf.campaign_daily_spend(_stats(spark, folder))


def campaign_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Cost, impressions and clicks per campaign and day."""
    return _daily(spark, folder)


def spend_rolling_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Cost over the trailing seven calendar days per campaign."""
    return perf.spend_rolling_7d(_daily(spark, folder))


def day_over_day_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change in cost from the campaign's previous day with data."""
    return perf.day_over_day_change(_daily(spark, folder))


def cumulative_month_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Month-to-date cost per campaign, for budget pacing."""
    return perf.cumulative_month_spend(_daily(spark, folder))


def campaign_rank_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Campaigns ranked by cost within each day."""
    return perf.campaign_rank_daily(_daily(spark, folder))


def spend_share_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Each campaign's share of the day's cost."""
    return perf.spend_share_by_campaign(_daily(spark, folder))


def campaign_active_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive days on which a campaign spent money."""
    return perf.campaign_active_streaks(_daily(spark, folder))


def spend_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign days far from the trailing four-week norm."""
    return perf.spend_anomalies(_daily(spark, folder))


def weekly_campaign_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monday-based weekly totals per campaign."""
    return perf.weekly_campaign_summary(_stats(spark, folder))


def new_ads_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Ads first seen on each day, with the running total."""
    return perf.new_ads_per_day(_stats(spark, folder))


def campaign_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals, efficiency ratios and latest name per campaign."""
    return perf.campaign_totals(_stats(spark, folder))


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per day with active campaigns and ads."""
    return perf.daily_totals(_stats(spark, folder))


def weighted_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Impression- and click-weighted positions per campaign and network."""
    return perf.weighted_positions(_stats(spark, folder))


def top_ads_by_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """The five most clicked ads per campaign."""
    return perf.top_ads_by_clicks(_stats(spark, folder))


def top_placements_per_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """The ten costliest network placements per campaign."""
    return perf.top_placements_per_campaign(_stats(spark, folder))


def device_cost_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per campaign split by device type."""
    return perf.device_cost_pivot(_stats(spark, folder))


def device_network_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Totals for every device and network combination with subtotals."""
    return perf.device_network_cube(_stats(spark, folder))


def demographic_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Performance and cost share by gender, age and income."""
    return perf.demographic_performance(_stats(spark, folder))


def geo_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Performance per targeted region and the share shown elsewhere."""
    return perf.geo_performance(_stats(spark, folder))


def keyword_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Performance per keyword phrase, case and spacing ignored."""
    return perf.keyword_performance(_stats(spark, folder))


def keyword_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword texts that differ only in case or spacing."""
    return perf.keyword_variants(_stats(spark, folder))


def bounce_rate_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Bounce rate and pages per session by device and platform."""
    return perf.bounce_rate_by_platform(_stats(spark, folder))


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions to conversions per campaign type."""
    return perf.conversion_funnel(_stats(spark, folder))


def roas_by_targeting_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per cost by targeting category and network."""
    return perf.roas_by_targeting_category(_stats(spark, folder))


def wasted_spend_ads(spark: SparkSession, folder: str) -> DataFrame:
    """Ads that spent money without a conversion."""
    return perf.wasted_spend_ads(_stats(spark, folder))


def placement_blocklist_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Network placements with spend and no conversion."""
    return perf.placement_blocklist_candidates(_stats(spark, folder))


def distinct_ads_per_day_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct shown ads per day (HyperLogLog++)."""
    return perf.distinct_ads_per_day_approx(_stats(spark, folder))


def cpc_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile cost per click by type."""
    return perf.cpc_quantiles_approx(_stats(spark, folder))


def criterion_heavy_hitters_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 targeting criteria by impressions."""
    return perf.criterion_heavy_hitters_approx(_stats(spark, folder))


def campaign_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each campaign's exact names and when they were seen."""
    return quality.campaign_name_history(_stats(spark, folder))


def hierarchy_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ad groups under several campaigns and ads under several groups."""
    return quality.hierarchy_conflicts(_stats(spark, folder))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls and distinct values of every stored column."""
    return quality.column_null_profile(_stats(spark, folder))


def duplicate_load_check(spark: SparkSession, folder: str) -> DataFrame:
    """Days holding repeated rows, the sign of a double load."""
    return quality.duplicate_load_check(_stats(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Three stored rows, chosen repeatably by ad id."""
    return quality.preview_rows(_stats(spark, folder))


# --- targeting --------------------------------------------------------------


def keyword_term_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Performance of the words and short word sequences inside keyword phrases."""
    return targeting.keyword_term_performance(_stats(spark, folder))


def competing_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Search phrases that one client bids on from several ad groups on the same day."""
    return targeting.competing_keywords(_stats(spark, folder), tables.campaign_clients(spark, folder))


def cross_negative_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Negative keywords that leave searches to a campaign's more specific phrases."""
    return targeting.cross_negative_keywords(_stats(spark, folder))


def ad_ctr_test(spark: SparkSession, folder: str) -> DataFrame:
    """Ads that draw clicks more or less often than the others of their group."""
    return targeting.ad_ctr_test(_stats(spark, folder))


# --- client accounts --------------------------------------------------------


def campaign_budget_pacing(spark: SparkSession, folder: str) -> DataFrame:
    """Month-to-date spend against the budget, and the spend expected by the month's end."""
    return accounts.campaign_budget_pacing(_stats(spark, folder), tables.campaign_budgets(spark, folder))


def cost_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Why each campaign's cost changed from one week to the next."""
    return accounts.cost_change_drivers(_stats(spark, folder))


def cost_change_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Which segments are behind the last week's change in cost and conversions."""
    return changes.cost_change_segments(_stats(spark, folder))


def stored_table_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """How many days each client's stored rows lag its landed reports."""
    return accounts.stored_table_freshness(_stats(spark, folder), tables.report_files(spark, folder), tables.campaign_clients(spark, folder))


def client_monthly_statement(spark: SparkSession, folder: str) -> DataFrame:
    """What each client's advertising cost and brought in per month."""
    return accounts.client_monthly_statement(_stats(spark, folder), tables.campaign_clients(spark, folder))


# --- fetch log and runs -----------------------------------------------------


def fetch_attempt_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct fetch response with its outcome and wait."""
    return fetch_log.fetch_attempt_log(tables.api_responses(spark, folder)).select(*fetch_log.ATTEMPT_COLUMNS)


def _final(spark: SparkSession, folder: str) -> DataFrame:
    attempts = fetch_log.fetch_attempt_log(tables.api_responses(spark, folder))
    return fetch_log.fetch_final_outcome(attempts, tables.run_requests(spark, folder))


def fetch_final_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: date fetched, final outcome, attempts and waiting time."""
    return _final(spark, folder)


def fetch_retry_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: fetches, failures, retries and waiting time."""
    return fetch_log.fetch_retry_summary(_final(spark, folder))


def fetch_error_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Failed responses per error code and message, with the clients affected."""
    return fetch_log.fetch_error_causes(tables.api_responses(spark, folder))


def report_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The request each load run sends to the reporting service."""
    return requests.report_requests(tables.run_requests(spark, folder))


def run_report_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's report date: yesterday in its host's time zone."""
    return fetch_log.run_report_date(tables.run_requests(spark, folder))


# --- report bookkeeping, run status and writing jobs -------------------------


def _audit(spark: SparkSession, folder: str, check_foreign: bool = False) -> DataFrame:
    return framing.report_audit(tables.report_lines(spark, folder), tables.report_files(spark, folder), check_foreign)


def load_row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted report: rows loaded, undated and repeated."""
    return reports.load_row_accounting(tables.report_lines(spark, folder), _audit(spark, folder))


def rejected_lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantined lines as a table and return it."""
    path = fresh_dir(spark, "quarantine")
    reports.rejected_lines_quarantine(tables.report_lines(spark, folder), _audit(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def latest_report_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Newest accepted delivery per client and day."""
    return reports.latest_report_per_day(_audit(spark, folder), tables.report_files(spark, folder))


def late_report_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Reports that landed more than a day after their date."""
    return reports.late_report_arrivals(tables.report_files(spark, folder))


def missing_report_days(spark: SparkSession, folder: str) -> DataFrame:
    """Client days in the range without a loadable report."""
    files = reports.files_between(tables.report_files(spark, folder))
    lines = landing.table_lines(tables.report_lines(spark, folder))(files)
    return reports.missing_report_days(framing.report_audit(lines, files), tables.report_files(spark, folder))


def load_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per client and day: fetch, audit, rows loaded and success."""
    files = reports.newest_deliveries(tables.report_files(spark, folder))
    lines = landing.table_lines(tables.report_lines(spark, folder))(files)
    return reports.load_status(_final(spark, folder), lines, framing.report_audit(lines, files), files)


def _run_load(spark: SparkSession, folder: str, which) -> DataFrame:
    table = fresh_dir(spark, "stats")
    return which(
        spark,
        tables.run_requests(spark, folder),
        tables.api_responses(spark, folder),
        tables.report_lines(spark, folder),
        tables.report_files(spark, folder),
        table,
    ).status


def load_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dates of manual runs; return the status table."""
    return _run_load(spark, folder, runs.load_dates)


def load_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Load yesterday for each scheduled run; return the status table."""
    return _run_load(spark, folder, runs.load_daily)


def stored_vs_landed_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Stored versus newest landed cost per campaign and day."""
    landed = reports.replace_mode_rows(
        tables.report_lines(spark, folder), _audit(spark, folder, True), tables.report_files(spark, folder)
    )
    return reports.stored_vs_landed_diff(_stats(spark, folder), landed)


def _stored_copy(spark: SparkSession, folder: str) -> str:
    """A new stored table holding the rows of ``ad_stats``."""
    table = fresh_dir(spark, "stats")
    stored.write_partitioned(_stats(spark, folder), table, "append")
    return table


def load_reports_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Replace-mode load over a stored table that starts as ``ad_stats``."""
    table = _stored_copy(spark, folder)
    loads.load_reports(
        spark, tables.report_lines(spark, folder), tables.report_files(spark, folder), table, mode="replace"
    )
    return stored.read_stored(spark, table)


def load_reports_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Load the reports with unusual headers into a new stored table; return its rows."""
    table = fresh_dir(spark, "stats")
    header_loads.load_reports_by_header(spark, tables.report_lines(spark, folder), tables.report_files(spark, folder), table)
    return stored.read_stored(spark, table)


def merge_client_days(spark: SparkSession, folder: str) -> DataFrame:
    """Client-by-client corrections over a stored table that starts as ``ad_stats``."""
    table = _stored_copy(spark, folder)
    client_days.merge_client_days(
        spark, tables.report_lines(spark, folder), tables.report_files(spark, folder), tables.campaign_clients(spark, folder), table
    )
    return stored.read_stored(spark, table)


def table_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that a replace-mode load adds to and removes from a stored table that starts as ``ad_stats``."""
    table = _stored_copy(spark, folder)
    return changes.replace_with_changes(spark, tables.report_lines(spark, folder), tables.report_files(spark, folder), table)


def load_reports_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strict load: all rows if every report passed, otherwise none (and nothing written)."""
    table = fresh_dir(spark, "stats")
    try:
        loads.load_reports(
            spark, tables.report_lines(spark, folder), tables.report_files(spark, folder), table, strict=True
        )
    except loads.RejectedReportsError as err:
        log.warning("%s", err)
        return spark.createDataFrame([], stored_schema())
    return stored.read_stored(spark, table)


def write_stats_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append ``ad_stats`` to a new stored table and read it back."""
    table = fresh_dir(spark, "stats")
    stored.write_partitioned(_stats(spark, folder), table, "append")
    return stored.read_stored(spark, table)


def repair_duplicate_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Repair repeated rows in a stored copy of ``ad_stats``; return the repaired table."""
    table = _stored_copy(spark, folder)
    stored.repair_duplicate_loads(spark, table)
    return stored.read_stored(spark, table)


def land_raw_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write every landed report as its own text file and read the folder back."""
    root = fresh_dir(spark, "landing")
    landing.land_raw(tables.report_lines(spark, folder), tables.report_files(spark, folder), root).write.format(
        "noop"
    ).mode("overwrite").save()
    return landing.read_landed(spark, root)


# --- streams ---------------------------------------------------------------


def _stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream one table of the folder, kept as a file or as a folder of files (new files are picked up too)."""
    path = tables.table_path(folder, name)
    reader = spark.readStream.schema(tables.read_table(spark, folder, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A stream takes a single file only where its path is a pattern; this one matches nothing else.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing listing into a stored table that starts as ``ad_stats``."""
    table = _stored_copy(spark, folder)
    q = landed.incremental_load(
        _stream_table(spark, folder, "report_files"),
        tables.report_lines(spark, folder),
        table,
        fresh_dir(spark, "registry"),
        fresh_dir(spark, "checkpoint"),
    )
    q.awaitTermination()
    return stored.read_stored(spark, table)


def budget_overrun_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing listing into a stored table that starts as ``ad_stats``, and into alerts on overrun budgets."""
    alerts = fresh_dir(spark, "alerts")
    q = budget_alerts.budget_overrun_alerts(
        _stream_table(spark, folder, "report_files"),
        tables.report_lines(spark, folder),
        tables.campaign_budgets(spark, folder),
        _stored_copy(spark, folder),
        alerts,
        fresh_dir(spark, "registry"),
        fresh_dir(spark, "checkpoint"),
    )
    q.awaitTermination()
    return budget_alerts.read_alerts(spark, alerts)


def streaming_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landing listing into a spend table per day and campaign."""
    path = fresh_dir(spark, "daily-spend")
    q = landed.streaming_daily_spend(
        _stream_table(spark, folder, "report_files"),
        tables.report_lines(spark, folder),
        path,
        fresh_dir(spark, "registry"),
        fresh_dir(spark, "checkpoint"),
    )
    q.awaitTermination()
    return landed.read_daily_spend(spark, path)


def fetch_error_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the fetch log into failure counts per client and UTC hour."""
    path = fresh_dir(spark, "fetch-windows")
    q = fetch_windows.start_failure_windows(
        _stream_table(spark, folder, "api_responses"), path, fresh_dir(spark, "checkpoint")
    )
    q.awaitTermination()
    return fetch_windows.read_failure_windows(spark, path)


# --- models -------------------------------------------------------------------


def conversion_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that an ad day converts, learned from earlier days."""
    return propensity.conversion_propensity(_stats(spark, folder))


def spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day cost forecast per campaign."""
    return forecast.spend_forecast(_daily(spark, folder))


def campaign_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Campaigns grouped by similar performance profiles (k-means)."""
    return clusters.campaign_clusters(_stats(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that repeat an earlier delivery of the same client and day line for line."""
    return reports.duplicate_deliveries(tables.report_lines(spark, folder), tables.report_files(spark, folder))


def landed_field_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed report and converted field: values and how many fail to convert."""
    return reports.landed_field_quality(tables.report_lines(spark, folder))
