"""Corpus operations against plain versions of the same; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import zlib

import duckdb
import pytest

from adtally.llm import decontaminate, exact_dedup, packing, warc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made_texts(n: int, seed: int, most: int = 60) -> list[str | None]:
    """Texts of few different words, so that they share passages; with odd ones among them."""
    rng = random.Random(seed)
    texts = [rng.choice([" ", "\n", ", "]).join(rng.choices(["a", "B", "b", "été", "7"], k=rng.randint(0, most))) for _ in range(n)]
    return [None, "", " \t", "...", "世界", "a  b", "a b", "a\x0b\x0cb", "a b", *texts, texts[0]]


def lower_words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block_words", [2_000_000, 60])
def test_benchmark_passages(spark, block_words):
    documents = [*enumerate(made_texts(60, 1)), (500, "a b " * 20_000), (500, "x"), (None, "a b a b")]
    items = [(f"q{i}", t) for i, t in enumerate(made_texts(40, 2, 14))] + [(None, "a"), ("q12", "b 7 a")]
    expected = []
    for doc_id, text in documents:
        words, hit, found = lower_words(text), set(), set()
        for item, passage in items:
            w = lower_words(passage)
            size = min(10, len(w))
            wanted = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w and item else set()
            at = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in wanted] if wanted else []
            hit.update(i + k for i in at for k in range(size))
            found |= {item} if at else set()
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected.append((doc_id, len(words), len(hit), len(found), digest, bool(hit)))
    rows = [(*d, "kept") for d in documents]
    found = decontaminate.contaminated_words(
        spark.createDataFrame(rows, "doc_id long, text string, N_HIT string").repartition(3),
        spark.createDataFrame(items, "item_id string, text string"), block_words=block_words,
    )
    got = [(r[0], *r[3:]) for r in found.collect() if r[2] == "kept"]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("tracked", [4096, 4])
def test_groups_of_equal_texts(spark, tracked):
    texts = made_texts(50, 3, 4) + ["a b"] * 200
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "a b"), (None, "a b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", rows)
    got = [tuple(r) for r in exact_dedup.exact_duplicates(documents.repartition(4), tracked).collect()]
    assert sorted(got, key=str) == sorted(con.execute(exact_dedup.EXACT_DUPLICATES_SQL).fetchall(), key=str)


def test_packed_pieces_restore_every_document(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = dict(enumerate(made_texts(80, 4, 300)))
    pieces = packing.pack_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), size=256).collect()
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    for doc_id, own in ids.items():
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(own))
            part = own[at : at + p.length]
            assert p.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
            at += p.length
        assert at == len(own)
    total = sum(map(len, ids.values()))
    assert len({p.sequence_id for p in pieces}) * 256 <= total * 1.05 + 256


def test_revisits_name_the_first_page(spark):
    payloads = [None, "", "<p>a</p>", "<p>b</p>", "<p>a</p>", "", "<p>a</p>"]
    pages = [(i, f"http://site/{i}", p) for i, p in enumerate(payloads)]
    found = {r.page_id: r.refers_to for r in warc.archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    first = {p or "": i for i, p in reversed(list(enumerate(payloads)))}
    assert found == {i: None if first[p or ""] == i else first[p or ""] for i, p in enumerate(payloads)}
