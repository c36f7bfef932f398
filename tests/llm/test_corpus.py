"""Corpus operations against direct computations; all texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import pytest

from adtally.llm import decontaminate, exact_dedup, html_text, language, line_dedup, near_duplicates, packing, secret_scan, token_counts, warc

DOCUMENT = "doc_id long, text string, lang string, source string"


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeilnorst", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    base = prose(200, 1)
    rows = [(1, base, "en", "a"), (2, base.replace(" ", "  ", 3), "en", "a"), (3, base + " more words", "en", "b"), (4, prose(90, 2), "en", "b")]
    rows += [(5, None, None, None), (6, "", "en", "a"), (6, "", "en", "a"), (7, "It's 12 o'clock,\n\n  don't <|endoftext|> \u4e16\u754c", "en", "a")]
    return spark.createDataFrame(rows, DOCUMENT).cache()


def test_exact_duplicates(documents):
    rows = exact_dedup.exact_duplicates(documents).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in rows} == {(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 1), (5, 5, 3), (6, 5, 3), (7, 7, 1)}
    assert sum(r.kept for r in rows) == 5


def test_near_duplicates(documents):
    rows = near_duplicates.near_duplicates(documents).collect()
    assert {r.doc_id: r.class_id for r in rows} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7}
    assert sum(r.kept for r in rows if r.class_id == 1) == 1


def test_all_links_of_near_copies_are_counted(spark):
    base, rng = prose(120, 5).split(), random.Random(6)
    texts = []
    for i in range(300):  # more than a block; some pairs are similar enough and some are not
        words = list(base)
        for k in rng.sample(range(120), rng.randint(1, 4)):
            words[k] = f"w{i}x{k}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(116)} for t in texts]
    near = [[a is not b and len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets]
    rows = near_duplicates.near_duplicates(spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)], DOCUMENT)).collect()
    assert {r.doc_id: r.n_links for r in rows} == {i: sum(x) for i, x in enumerate(near)}


def test_pairs_among_many_texts_of_one_template_are_found(spark):
    template = prose(120, 8)
    rows = [(i, f"{template} {prose(15, 1000 + i // 2)} {prose(5, 9000 + i)}", "en", "a") for i in range(2000)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (i - i % 2, 1) for i in range(2000)}


def test_near_copies_without_an_id_are_found(spark):
    rows = [(None, prose(200, 1), "en", "a"), (None, prose(200, 1) + " more words", "en", "a"), (None, prose(90, 2), "en", "a")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert sorted((r.n_links, r.kept) for r in found) == [(0, True), (1, False), (1, True)]


@pytest.mark.parametrize("block_words", [2_000_000, 5])
def test_benchmark_windows(spark, documents, block_words):
    words = prose(200, 1).split()
    items = spark.createDataFrame([(1, " ".join(words[20:35])), (2, "IT S 12"), (3, None), (4, "absent words")], "item_id long, text string")
    found = {r.doc_id: (r.n_hit, r.n_items) for r in decontaminate.contaminated_words(documents, items, block_words=block_words).collect()}
    assert found == {1: (15, 1), 2: (15, 1), 3: (15, 1), 4: (0, 0), 5: (0, 0), 6: (0, 0), 7: (3, 1)}


def test_tokens_and_packing(documents):
    from tokenizers import Tokenizer

    word, byte = (Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], f)) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents).collect()}
    assert counts == {i: len(word.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    rows = packing.pack_documents(documents, size=64).collect()
    assert {r.doc_id: r.doc_tokens for r in rows} == {i: len(byte.encode(t, add_special_tokens=False).ids) + 1 for i, t in texts.items()}
    used: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 64


def test_site_lines(spark):
    rows = [(i, f"{prose(9, i)}\nShared by all pages", "en", "a") for i in range(20)]
    kept = line_dedup.drop_site_lines(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert {r.doc_id: r.text for r in kept} == {i: prose(9, i) for i in range(20)}


def test_random_strings_are_found_and_words_are_not(spark):
    rng = random.Random(3)
    keys = ["".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=60)) for _ in range(10)]
    rows = [(i, f"see {k} and thereisnothingsecretinthiswordatall", "en", "a") for i, k in enumerate(keys)]
    rows.append((99, "password = not-a-real-secret-1, AKIA" + "X" * 14, "en", "a"))
    found = {r.doc_id: r for r in secret_scan.find_secrets(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert sum(found[i].spans == "random:4:64" for i in range(10)) >= 8
    assert found[99].spans == "assign:0:30,access:32:50"


@pytest.mark.parametrize("alphabet", ["0123456789ABCDEF", "abcdefghijklmnopqrstuvwxyz234567", "abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"])
def test_random_strings_of_narrow_alphabets_are_found(spark, alphabet):
    rng = random.Random(4)  # made-up keys
    rows = [(i, f"see {''.join(rng.choices(alphabet, k=64 + i))} here", "en", "a") for i in range(40)]
    found = {r.doc_id: r.spans for r in secret_scan.find_secrets(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert sum(found[i] == f"random:4:{68 + i}" for i in range(40)) >= 36


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", f"<p>{prose(300, i % 7)}</p>" if i else None) for i in range(20)], "page_id long, url string, html string")
    rows = {r.page_id: r for r in warc.archived_pages(pages).collect()}
    for i in range(20):
        payload = f"<p>{prose(300, i % 7)}</p>".encode() if i else b""
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[i].payload_bytes == len(payload) and rows[i].error is None
        assert (rows[i].record_type == "revisit") == (i > 7)


def test_damaged_records_are_named():
    record = warc.record_bytes(1, "http://x", b"text", hashlib.sha1(b"text").digest(), None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(record)[0] == 1
    with pytest.raises(ValueError):
        warc.parse_record(record.replace(b"text", b"texts"))


def test_article_text_without_page_furniture():
    page = """<body><header><h1>Site</h1></header><nav>Menu</nav><article><h1>Title</h1><p>One &amp; <b>two</b>
      <br>three<script>var a = "</p>";</script><div class="comments"><article>Reader</article></div><aside>More</aside></article><footer>End</footer>"""
    assert html_text.article_blocks(page) == ["Title", "One & two three"]


def test_site_notice_goes_from_short_and_long_articles(spark):
    notice, sizes = prose(40, 77), [12, 15, 60, 90, 200, 300]
    rows = [(i, f"http://a/{i}", f"<article><p>{prose(n, i)}</p><p>{notice}</p></article>") for i, n in enumerate(sizes)]
    rows += [(10 + i, f"http://b/{i}", f"<article><p>{prose(50, 9)}</p></article>") for i in range(8)]  # one article, copied
    found = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: prose(n, i) for i, n in enumerate(sizes)} | {10 + i: prose(50, 9) for i in range(8)}


def test_signs_without_letters_have_no_language(spark):
    model = language.train(["the cat and the dog", "der Hund und die Katze"], ["en", "de"])
    rows = [(1, "\u2014 \u2022 " * 30, None, None), (2, "\u2014 " * 30 + "\u4e16", None, None), (3, None, None, None)]
    found = {r.doc_id: r.lang_pred for r in language.predict_language(spark.createDataFrame(rows, DOCUMENT), model).collect()}
    assert found[1] == found[3] == "und" and found[2] != "und"


def test_languages_of_mixed_text():
    sample = {"en": "the cat and the dog were there with this thing", "de": "der Hund und die Katze sind nicht auf dem Dach"}
    texts = [(" ".join(random.Random(i).sample(t.split(), 9) * 4), k) for k, t in sample.items() for i in range(20)]
    model = language.train([t for t, _ in texts], [k for _, k in texts])
    import pyarrow as pa

    shares, _ = language.label_shares(pa.array([sample["en"], sample["de"], sample["en"] + " " + sample["de"]]), model)
    assert [model.labels[k] for k in shares[:2].argmax(1)] == ["en", "de"] and 0.3 < shares[2, 0] < 0.7
    assert re.fullmatch("und", language.UNKNOWN)


def test_lines_of_small_sites(spark):
    rows = [(i, f"{prose(9, i)}\nOn all three pages", "en", "small") for i in range(3)]
    rows += [(10 + i, f"{prose(9, 10 + i)}" + ("\nOn three pages of twenty" if i < 3 else ""), "en", "large") for i in range(20)]
    kept = {r.doc_id: r.text for r in line_dedup.drop_site_lines(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert kept == {i: (prose(9, i) if s == "small" else t) for i, t, _, s in rows}
