"""The corpus operations as jobs over a folder of Parquet tables (``documents``, ``pages``, ``benchmark``, ``labels``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.llm import decontaminate, exact_dedup, html_text, language, line_dedup, near_duplicates, packing, phrases, quality, secret_scan, token_counts, warc


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that are boilerplate of its source."""
    return line_dedup.drop_site_lines(_table(spark, folder, "documents"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return decontaminate.contaminated_words(documents, _table(spark, folder, "benchmark")).drop("text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to compressed archives, and their records read back."""
    return warc.archived_pages(_table(spark, folder, "pages"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return html_text.main_text(_table(spark, folder, "pages"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials and other secrets."""
    return secret_scan.find_secrets(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never sees the held-out fifth."""
    documents = _table(spark, folder, "documents")
    model = language.fit_language_model(documents.where(~language.held_out()))
    rows = documents.select("doc_id", language.held_out().alias("held_out"), "text")
    return language.predict_language(rows, model).drop("text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough, by counts and by a classifier learned from the labelled ones."""
    documents = _table(spark, folder, "documents")
    return quality.rate_quality(documents, quality.fit_quality_model(documents, _table(spark, folder, "labels")))


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that occur far more often than chance."""
    return phrases.collocations(_table(spark, folder, "documents"))
