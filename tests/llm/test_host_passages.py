"""Passages that a host repeats, against a direct search; all pages are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from adtally.llm import html_text

PAGES = "page_id long, url string, html string"


def words(n: int, rng: random.Random, letters: str = "abcdeilnorst") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n)]


def repeated(texts: list[str], share: float, length: int) -> set[tuple[str, ...]]:
    runs = Counter()
    for text in texts:
        w = text.split()
        runs.update({tuple(w[i : i + length]) for i in range(len(w) - length + 1)})
    return {run for run, n in runs.items() if n > share * len(texts)}


def cut(text: str, runs: set[tuple[str, ...]], length: int) -> str:
    w = text.split()
    gone = {i + k for i in range(len(w) - length + 1) if tuple(w[i : i + length]) in runs for k in range(length)}
    blocks, at = [], 0
    for block in text.split("\n\n"):
        own = block.split()
        blocks.append(" ".join(x for i, x in enumerate(own, at) if i not in gone))
        at += len(own)
    return "\n\n".join(b for b in blocks if b)


@pytest.mark.parametrize("length", [1, 2, 3, 5, 8])
def test_suffixes_find_all_repeated_runs(length):
    rng = random.Random(length)
    texts = [" ".join(words(rng.randint(0, 60), rng, "ab")) for _ in range(12)]
    found = html_text.shared_passages(pa.array(texts), 0.25, length)
    assert len(set(found.tolist())) == len(found) == len(repeated(texts, 0.25, length))


@pytest.mark.parametrize("chunk", [html_text.CHUNK, (2000, 4)])
def test_site_passages_are_cut_inside_blocks(spark, chunk):
    rng = random.Random(3)
    notice, byline, rare = (" ".join(words(n, rng)) for n in (30, 9, 20))
    texts = {}
    for i in range(40):
        own = [" ".join(words(rng.randint(1, 50), rng)) for _ in range(4)]
        own[1] = f"{own[1]} {byline} {own[2]}" if i % 4 else own[1]  # on three quarters of the pages
        own[2] = rare if i % 3 == 0 else own[2]  # on a third
        texts[i] = "\n\n".join([*own, *notice.split(" ", 3)])  # in blocks too short to be found alone
    rows = [(i, f"https://Site/{i}", "".join(f"<p>{b}</p>" for b in t.split("\n\n"))) for i, t in texts.items()]
    rows += [(100 + i, "https://site/copy", rows[0][2]) for i in range(60)]  # copies do not make an article boilerplate
    rows += [(200, "https://other/", rows[1][2]), (201, None, None), (202, "https://site/", ""), (None, "https://site/1", rows[1][2])]
    found = {r.page_id: r for r in html_text.main_text(spark.createDataFrame(rows, PAGES).repartition(5), chunk=chunk).collect()}
    runs = repeated(list(texts.values()), 0.5, 8)
    expected = {i: cut(t, runs, 8) for i, t in texts.items()}
    expected |= {100 + i: expected[0] for i in range(60)} | {200: texts[1], 201: "", 202: "", None: expected[1]}
    assert {i: r.text for i, r in found.items()} == expected
    assert all(r.n_chars == len(r.text) for r in found.values())
    assert rare in expected[0] and not any(notice.split()[5] in t.split() for i, t in expected.items() if i != 200)


def test_no_pages(spark):
    assert html_text.main_text(spark.createDataFrame([], PAGES)).collect() == []
