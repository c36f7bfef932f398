"""Quality counts against a direct count, and the classifier on held-out texts; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from adtally.llm import quality

DOCUMENT = "doc_id long, text string, quality int, kept string"


def direct(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def rated(spark, texts, model=quality.QualityModel(None)):
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    return {r.doc_id: r for r in quality.rate_quality(spark.createDataFrame(rows, DOCUMENT), model).collect()}


def test_counts_are_those_of_a_direct_count(spark):
    rng = random.Random(1)
    parts = ["a", "b", "the", "é", "世界", "#", "$x", "\U0001f600", " ", " ", " ", "  ", "\t", "\n", "\n\n", "\r\n", "\x0b", "a b c\n", "same line\n", " same line\n"]
    texts: list[str | None] = ["".join(rng.choices(parts, k=rng.randint(0, 150))) for _ in range(500)]
    texts += [None, "", " \n ", "a a a a", "word", "x " * 300_000]
    found = rated(spark, texts)
    for i, text in enumerate(texts):
        counts = direct(text)
        assert tuple(found[i][c] for c in quality.COUNTS) == counts
        assert found[i].base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert found[i].kept == (not found[i].base_failed) and found[i].quality is None


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeilnorst", k=rng.randint(2, 8))) for _ in range(400)]
    good = [" ".join(rng.choices(words, k=rng.randint(60, 200))) for _ in range(300)]
    junk = [" ".join(w.upper() + "!!" for w in rng.choices(words, k=rng.randint(60, 200))) for _ in range(100)]
    return good, junk


def test_held_out_junk_is_told_from_good_text(spark, labelled):
    good, junk = labelled
    texts = good[:200] + junk[:60]
    rows = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)] + [(None, "x", None, None)], DOCUMENT)
    labels = spark.createDataFrame([(i, int(i < 200), 0) for i in range(len(texts))] + [(None, 1, 0), (3, None, 0), (9999, 0, 1)], "doc_id long, quality int, toxic int")
    model = quality.fit_quality_model(rows, labels)
    found = rated(spark, good[200:] + junk[60:], model)
    assert [found[i].kept for i in sorted(found)] == [True] * 100 + [False] * 40


def test_labels_of_one_kind_teach_nothing(spark):
    rows = spark.createDataFrame([(1, "a b", 1, None)], DOCUMENT)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert quality.fit_quality_model(rows, labels).weights is None
    assert quality.fit_quality_model(rows.limit(0), labels.limit(0)).weights is None


def test_empty_table(spark):
    assert rated(spark, []) == {}
