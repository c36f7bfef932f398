"""Collocations against a direct count of all phrases; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from adtally.llm import phrases

DOCUMENT = "doc_id long, text string, lang string, rank int"


def direct(rows, least: int, most: int):
    counts: Counter = Counter()
    total: Counter = Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", folded):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang] += len(words)
            for k in range(1, 6):
                counts.update((lang, tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if a >= least and len(p[1]) > 1}
    covered = {(lang, words[i : i + k]) for (lang, words), a in found.items() for k in range(2, len(words)) for i in range(len(words) - k + 1) if a >= counts[lang, words[i : i + k]]}
    scored: dict[str, list] = {}
    for (lang, words), a in found.items():
        if (lang, words) not in covered:
            cuts = [(1000 * a * total[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            scored.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]], total[lang]))
    return {
        (lang, i + 1, p.decode(), -a, left, right, n, -s)
        for lang, all_ in scored.items() for i, (s, a, p, left, right, n) in enumerate(sorted(all_)[:most])
    }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = ["of", "the", "The", "a", "Éa", "x", "new", "york", "city", "hall", "U S", "#1", "世界"] + [f"w{i}" for i in range(30)]
    weights = [20, 20, 5, 15, 5, 5] + [2] * 37
    out = []
    for i in range(600):
        words = rng.choices(vocabulary, weights, k=rng.randint(0, 60))
        if i % 3 == 0:
            words[rng.randint(0, len(words)) :] = ["new", "york", "city", "hall"]
        out.append((i, "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for w in words), rng.choice(["en", "en", "de", None]), 1))
    return out + [(7, None, "en", None), (7, "", None, None), (7, "the " * 3000, "en", None)]


@pytest.mark.parametrize("fraction", [0.5, 0.02])
def test_phrases_are_those_of_a_direct_count(spark, rows, fraction):
    found = phrases.collocations(spark.createDataFrame(rows, DOCUMENT), least=12, most=40, fraction=fraction).collect()
    assert {tuple(r) for r in found} == direct(rows, 12, 40)


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 50)
    texts = ["a b. " * 100, "c d", "no end " * 30, ""]
    parts = [(bytes(data).decode(), first) for data, offsets, first in phrases._blocks(pa.array(texts)) if len(offsets) == 2]
    assert "".join(t for t, first in parts if first == 0) == texts[0] and len(parts) > 9
    assert all(not t.strip(". ") or t.count("a") == t.count("b") for t, first in parts if first == 0)


def test_scores_beyond_64_bits_are_exact(spark):
    row = spark.range(1).selectExpr("cast(900719925474099 as decimal(16,0)) a", "cast(9007199254740993 as decimal(16,0)) n")
    value = row.selectExpr("(cast(1000 as decimal(4,0)) * a * n) div (a * cast(3 as decimal(16,0)))").first()[0]
    assert value == 1000 * 9007199254740993 // 3


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCUMENT)).count() == 0
