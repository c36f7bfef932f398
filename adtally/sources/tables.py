"""Readers for a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed report lines: ``report_id, line_no, value``."""
    return read_table(spark, folder, "report_lines")


def report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listing of the landing area: ``report_id, client_login, report_date, landed_at``."""
    return read_table(spark, folder, "report_files")


def ad_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The stored statistics table (34 columns)."""
    return read_table(spark, folder, "ad_stats")


def api_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response the report fetcher received."""
    return read_table(spark, folder, "api_responses")


def run_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Load runs as triggered, scheduled or manual."""
    return read_table(spark, folder, "run_requests")


def campaign_clients(spark: SparkSession, folder: str) -> DataFrame:
    """The client account of each campaign: ``campaign_id, client_login``."""
    return read_table(spark, folder, "campaign_clients")


def campaign_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Planned spend per campaign and month: ``campaign_id, month, budget``."""
    return read_table(spark, folder, "campaign_budgets")
