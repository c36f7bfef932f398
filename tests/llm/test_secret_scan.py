"""The secret scan against Python's ``re``, on long strings and on random ones; all secrets are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import string
import uuid

import pytest

from adtally.llm.secret_scan import find_secrets

PATTERNS = [
    ("assign", re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
]


def direct(text: str | None) -> list[tuple[int, int, str, int]]:
    found = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return sorted(found)


def scan(spark, texts: list[str | None]):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in find_secrets(rows).collect()}


def test_known_patterns_are_those_of_a_direct_search(spark):
    rng = random.Random(11)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", " ", "  ", '"', "'", ":", "=", " = ", "AKIA", "AKIAAKIA", "é", "\n", "\U0001f600", "-", "xyz", "0f" * 8, "ABCDEFGH12345678", "deadbeef", "abc.def/ghi+jkl="]
    texts: list[str | None] = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(400)]
    texts += [None, "", " ", " ".join(f"password=made-up-{i:06d}" for i in range(3000))]
    found = scan(spark, texts)
    for i, text in enumerate(texts):
        base = direct(text)
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in base)
        assert found[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [found[i].n_assign, found[i].n_access, found[i].n_hex] == [sum(b[2] == k for b in base) for k, *_ in PATTERNS]
        assert set(joined.split(",")) - {""} <= set(found[i].spans.split(","))


def test_one_long_string_and_many_short_matches(spark):
    rng = random.Random(12)
    long = "".join(rng.choices(string.ascii_letters + string.digits + "+/", k=500_000))
    found = scan(spark, [f"x {long}", " ".join(f"token=abcdefgh{i:06d}" for i in range(20_000))])
    assert found[0].spans == "random:2:500002" and found[1].n_assign == 20_000


@pytest.mark.parametrize("kind, least", [("uuid", 0.95), ("lower", 0.9), ("upper", 0.9), ("both", 0.9)])
def test_keys_with_hyphens_or_of_letters_alone_are_found(spark, kind, least):
    rng = random.Random(13)
    letters = {"lower": string.ascii_lowercase, "upper": string.ascii_uppercase, "both": string.ascii_letters}
    texts = [f"see {str(uuid.UUID(int=rng.getrandbits(128))) if kind == 'uuid' else ''.join(rng.choices(letters[kind], k=96))} here" for _ in range(200)]
    assert sum(r.n_random for r in scan(spark, texts).values()) >= least * len(texts)


def test_hyphenated_words_and_dates_are_not_keys(spark):
    rng = random.Random(14)
    words = "the state of art house garden where people think about water and their friends".split()
    texts = ["-".join(rng.choices(words, k=8)) for _ in range(200)] + [f"2024-01-{i % 28 + 1:02d}-12-30-45-000{i:03d}" for i in range(200)]
    assert sum(r.n_random for r in scan(spark, texts).values()) <= 4


def test_empty_table(spark):
    assert scan(spark, []) == {}
