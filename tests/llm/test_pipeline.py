"""The corpus pipeline's stages on small tables; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeilnorst", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture
def files(spark, tmp_path):
    """200 documents, each a near copy of one other, in many small files."""
    rows = [(i, prose(80, i // 2) + (" last words" if i % 2 else ""), "en", "a", 0) for i in range(200)]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(rows, DOCUMENT).repartition(12).write.parquet(path)
    return path


def test_the_same_copies_stay_however_files_are_split(spark, files):
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    kept = corpus_pipeline.one_of_each(spark, spark.read.parquet(files), "")
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", str(1 << 30))  # now one file a task
        assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 200, 2))
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)


def test_documents_without_language_labels_stay(spark):
    rows = [(1, prose(50, 1), None, "a", 0), (2, None, None, None, None), (2, "", None, "a", 0)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    assert corpus_pipeline.known_language(spark, docs, "").count() == 3


def test_whole_run(spark, tmp_path):
    rows = [(i, prose(60, i), "en", "a", 0) for i in range(40)] + [(50, prose(60, 3) + " end", "en", "a", 0), (51, "— •", "en", "b", 0), (52, None, None, None, None)]
    rows.append((53, prose(60, 77), "en", "c", 0))
    spark.createDataFrame(rows, DOCUMENT).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, prose(60, 77))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(range(40))


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_every_stage_takes_an_empty_table(spark, tmp_path, stage):
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert stage(spark, spark.createDataFrame([], DOCUMENT), str(tmp_path)).count() == 0
