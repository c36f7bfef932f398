"""Hard negatives against a comparison of every two rows; all vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from adtally.llm import hard_negatives as mining

VECTOR = "vec_id long, embedding array<float>, label int, score string"


def direct(rows):
    usable = []
    for i, v, label, _ in rows:
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v):
            usable.append((i, [math.floor(256 * x) for x in v], label))
    out = set()
    for i, v, label in usable:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in usable if j != i)
        for p, j, _ in [x for x in scored if x[2] == label][:5]:
            window = [x for x in scored if x[2] != label and 80 * -p <= 100 * -x[0] <= 100 * -p]
            out |= {(i, j, rank + 1, k, -p, -s) for rank, (s, k, _) in enumerate(window[:5])}
    return out


def made_up(n: int, scale: float, seed: int):
    rng = random.Random(seed)
    centre = [[rng.gauss(0, scale) for _ in range(8)] for _ in range(3)]
    rows = [(i, [rng.choice(centre)[k] + rng.gauss(0, scale / 4) for k in range(8)], rng.randint(0, 3), None) for i in range(n)]
    same = rows[5][1]
    rows += [(n + i, same, i % 4, None) for i in range(60)]  # many ties
    rows += [(9001, None, 1, None), (9002, [None] * 8, 1, None), (9003, [float("nan")] * 8, 1, None), (9010, same, None, None), (None, same, 1, None)]
    return rows + [(9020, [], 1, None), (9030, [0.5], 1, "short")]


def as_floats(spark, rows):
    """The rows as stored: components lose digits in 32 bits."""
    return [(r.vec_id, r.embedding, r.label, r.score) for r in spark.createDataFrame(rows, VECTOR).collect()]


@pytest.mark.parametrize("scale", [0.3, 5000.0, 5e4])
def test_negatives_are_those_of_a_full_comparison(spark, monkeypatch, scale):
    monkeypatch.setattr(mining, "ROW_VALUES", 900)
    monkeypatch.setattr(mining, "ANCHOR_VALUES", 100)
    rows = as_floats(spark, made_up(400, scale, 3))
    found = mining.hard_negatives(spark.createDataFrame(rows, VECTOR), F.col("vec_id") % 10 == 0).collect()
    expected = direct(rows)
    assert len(expected) > 300 and {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_empty_table(spark):
    assert mining.hard_negatives(spark.createDataFrame([], VECTOR), F.col("vec_id") % 10 == 0).count() == 0
