"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` has the columns of the ``documents`` table, and
returns the documents it keeps with the same columns; the last returns the packed pieces.  Between stages
documents are written as Parquet to the shared checkpoint folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.decontaminate import contaminated_words
from adtally.llm.frames import cut_lineage, free_name, lookup_join
from adtally.llm.language import UNKNOWN, fit_language_model, predict_language
from adtally.llm.line_dedup import drop_site_lines
from adtally.llm.near_duplicates import near_duplicates
from adtally.llm.packing import pack_documents
from adtally.sources.workspace import fresh_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str, least_share: float = 0.4) -> DataFrame:
    """Documents whose language is known: those without letters, or with no language on ``least_share`` of their words, go.

    Documents without any language labels to learn from all stay.
    """
    model = fit_language_model(docs)
    if not model.labels:
        return docs
    found = predict_language(docs, model)
    label, score = found.columns[-2:]
    return found.where((F.col(label) != UNKNOWN) & (F.col(score) >= least_share)).select(*docs.columns)


def without_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that are boilerplate of their source."""
    return drop_site_lines(docs).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies, found by numbers that are written down before anything reads them."""
    row, path = free_name(docs, "row"), fresh_dir(spark, "numbered")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    copies = near_duplicates(numbered, row=row).where(~F.col("kept")).select(F.col("row").alias(row))
    return lookup_join(numbered, cut_lineage(copies), row, "left_anti", row_bytes=16).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = contaminated_words(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))
    return found.where(~F.col(found.columns[-1])).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents packed into sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("site lines", without_site_lines),
    ("near duplicates", one_of_each),
    ("benchmark passages", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES[:-1]:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
