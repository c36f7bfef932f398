"""Secrets in texts: known patterns, and strings that pass for random.

Long unbroken strings are tested against the encoding their characters suggest, hyphens and underscores
taken as separators: a chi-squared test for an evenly used alphabet, a runs test and a serial-correlation
test.  A string that fails one isn't random.  One that passes all may still be a word, so the number of equal
character pairs is compared with what a word of that length would have; for hex, how rarely a word has no
letter after F.  Longer strings give smaller p-values, and over all strings of the corpus
Benjamini-Hochberg control bounds the share of words among the finds.

All steps are column expressions.  Their work grows in proportion to the text, whether it is one long string
or thousands of short ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import cut_lineage

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"
UNBROKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
DIGITS, LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"
HEX_DIGITS = DIGITS + "abcdef"
#: Encodings from the narrowest on: the strings that suggest each, and its alphabet in order of values.
ENCODINGS = {
    "^[0-9a-f]+$": HEX_DIGITS,
    "^[0-9A-F]+$": HEX_DIGITS.upper(),
    "^[a-z]+$": LETTERS,
    "^[A-Z]+$": LETTERS.upper(),
    "^[a-z2-7]+$": LETTERS + "234567",
    "^[A-Z2-7]+$": LETTERS.upper() + "234567",
    "^[a-z0-9]+$": DIGITS + LETTERS,
    "^[A-Z0-9]+$": DIGITS + LETTERS.upper(),
    "^[A-Za-z]+$": LETTERS.upper() + LETTERS,
    "^[A-Za-z0-9]+$": LETTERS.upper() + LETTERS + DIGITS,
}
BASE64 = LETTERS.upper() + LETTERS + DIGITS + "+/"
#: Characters that a string must have besides its separators.
LEAST_CHARACTERS = 16
#: -log of the chance that a letter of running text is one from A to F.
HEX_LETTER = 1.15
#: Chance that two letters, or three, of running text are equal.
PAIR, TRIPLE = 0.065, 0.0055
#: p-values are counted by so many steps for each factor e.
STEPS = 8
SPAN = "struct<start:int,end:int,kind:int,score:int>"
#: Matches of a text that are placed one after another; blocks of them are then placed as a whole.
BLOCK = 256


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(steps: Column, kind: int) -> Column:
    """Spans of the kept matches, from ``gap`` (characters since the match before), ``size``, ``keep`` and ``score``."""
    none = F.array().cast(f"array<{SPAN}>")
    blocks = _once(steps, lambda s: F.transform(F.sequence(F.lit(0), F.floor((F.size(s) - 1) / BLOCK).cast("int")), lambda b: F.slice(s, b * BLOCK + 1, BLOCK)))

    def add(state: Column, x: Column) -> Column:
        low = state["at"] + x["gap"]
        span = F.struct(low.alias("start"), (low + x["size"]).alias("end"), F.lit(kind).alias("kind"), x["score"].alias("score")).cast(SPAN)
        return F.struct((low + x["size"]).alias("at"), F.when(x["keep"], F.concat(state["out"], F.array(span))).otherwise(state["out"]).alias("out"))

    def shifted(spans: Column, by: Column) -> Column:
        return F.transform(spans, lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["kind"].alias("kind"), s["score"].alias("score")))

    placed = F.transform(blocks, lambda block: F.aggregate(block, F.struct(F.lit(0).alias("at"), none.alias("out")), add))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("out"))
    return F.flatten(F.aggregate(
        placed, start,
        lambda state, b: F.struct((state["at"] + b["at"]).alias("at"), F.concat(state["out"], F.array(shifted(b["out"], state["at"]))).alias("out")),
        lambda state: state["out"],
    ))


def _found(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0, scores=None) -> Column:
    """All matches, leftmost first and apart, as spans in characters; those with a shorter ``group`` are dropped."""
    rule = F.lit(pattern)
    whole = F.regexp_extract_all(text, rule, F.lit(0))
    tested = F.regexp_extract_all(text, rule, F.lit(group)) if group else whole
    score = scores(whole) if scores else F.transform(whole, lambda _: F.lit(0))
    steps = F.transform(
        F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(whole)).alias("gap"), whole.alias("whole"), tested.alias("tested"), score.alias("score")),
        lambda x: F.struct(
            F.length(x["gap"]).alias("gap"), F.length(x["whole"]).alias("size"), (F.length(x["tested"]) >= least).alias("keep"), x["score"].alias("score")
        ),
    )
    return F.when(text.rlike(pattern), _spans(steps, kind)).otherwise(F.array().cast(f"array<{SPAN}>"))


def _tail(z: Column) -> Column:
    """The chance that a normal value exceeds ``z``, to about 0.0002."""
    z = F.greatest(F.least(z, F.lit(12.0)), F.lit(-12.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def _scores(tokens: Column) -> Column:
    """For each string -log of the p-value that a word looks like this, in ``STEPS``; -1 if it fails as random.

    Every step works on the fields of the step before, so nothing is computed anew for each character.
    """
    bodies = F.transform(tokens, lambda t: F.regexp_replace(t, "[-_]|=+$", ""))
    typed = F.transform(
        bodies,
        lambda body: F.struct(
            body.alias("body"), F.split(body, "").alias("symbols"), F.length(body).cast("double").alias("n"),
            F.coalesce(*[F.when(body.rlike(pattern), alphabet) for pattern, alphabet in ENCODINGS.items()], F.lit(BASE64)).alias("letters"),
        ),
    )

    def step(k: Column, letters: Column):
        """Adds a character, its place in the alphabet taken from -0.5 to 0.5, to the changes of half and the products of neighbours."""

        def add(sums: Column, c: Column) -> Column:
            value = (F.position(c, letters) - 0.5) / k - 0.5
            changed = F.when((sums["last"] < 0) != (value < 0), 1.0).otherwise(0.0)
            return F.struct(value.alias("last"), (sums["changes"] + changed).alias("changes"), (sums["serial"] + sums["last"] * value).alias("serial"))

        return add

    none = F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("changes"), F.lit(0.0).alias("serial"))
    counted = F.transform(
        typed,
        lambda x: F.struct(
            x["n"].alias("n"), F.length(x["letters"]).cast("double").alias("k"), (F.length(x["letters"]) == len(HEX_DIGITS)).alias("hex"),
            F.length(F.regexp_replace(x["body"], "[^A-Za-z]", "")).alias("n_letters"),
            F.aggregate(
                F.array_distinct(x["symbols"]), F.lit(0.0), lambda sum, c: sum + F.pow(x["n"] - F.length(F.replace(x["body"], c, F.lit(""))), F.lit(2.0))
            ).alias("squares"),
            F.aggregate(x["symbols"], none, step(F.length(x["letters"]), x["letters"])).alias("walk"),
        ),
    )

    def score(x: Column) -> Column:
        n, k = F.greatest(x["n"], F.lit(2.0)), x["k"]
        uniform = (k / n * x["squares"] - n - (k - 1)) / F.sqrt(2 * (k - 1))
        # The first character counts as a change when it lies in the lower half, which is half a change on average.
        runs = (x["walk"]["changes"] - n / 2) / F.sqrt(n / 4)
        serial = x["walk"]["serial"] * 12 / F.sqrt(n - 1)
        equal, expected = (x["squares"] - n) / 2, n * (n - 1) / 2 * PAIR
        spread = F.sqrt(expected * (1 - PAIR) + n * (n - 1) * (n - 2) * (TRIPLE - PAIR * PAIR))
        # Hex has as many equal pairs as words have, but hardly any word is made of its letters alone.
        word = F.when(x["hex"], x["n_letters"] * HEX_LETTER).otherwise(-F.log(_tail((expected - equal) / spread)))
        random = (x["n"] >= LEAST_CHARACTERS) & (uniform < 3) & (F.abs(runs) < 3) & (F.abs(serial) < 3)
        return F.when(random, F.floor(word * STEPS)).otherwise(-1).cast("int")

    return F.transform(counted, score)


def _least_score(histogram: dict[int, int], rate: float) -> int:
    """The smallest score at which expected words are at most ``rate`` of the finds (Benjamini-Hochberg)."""
    import math

    total, above, best = sum(histogram.values()), 0, 1 << 30
    for score in sorted((s for s in histogram if s >= 0), reverse=True):
        above += histogram[score]
        if total * math.exp(-score / STEPS) <= rate * above:
            best = score
    return best


def find_secrets(documents: DataFrame, false_rate: float = 0.05) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_random`` for every document.

    ``spans`` lists ``kind:start:end`` in characters, end exclusive, by start and then by kind;
    ``base_sha256`` is over the same list without the random strings, which are only added where no
    pattern matched.  At most about ``false_rate`` of the random strings are words.  Null text is empty;
    rows that repeat are scanned each.
    """
    text = F.coalesce("text", F.lit(""))
    known = [_found(text, ASSIGN, 0, 2, 12), _found(text, ACCESS, 1), _found(text, HEX, 2)]
    rows = documents.select("doc_id", F.array_sort(F.concat(*known)).alias("base"), _found(text, UNBROKEN, 3, scores=_scores).alias("long"))
    rows = cut_lineage(rows)
    counts = rows.select(F.explode("long.score").alias("score")).groupBy("score").count().collect()
    least = _least_score({r["score"]: r["count"] for r in counts}, false_rate)
    new = F.filter(
        "long",
        lambda x: (x["score"] >= least) & ~F.exists("base", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])),
    )
    names = F.array(*map(F.lit, KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")

    def by_start(spans: Column) -> Column:
        key = F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
        return F.array_sort(key)

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long")

    return rows.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(joined(by_start(F.col("base"))), 256).alias("base_sha256"),
        joined(by_start(F.concat("base", new))).alias("spans"), F.size(new).cast("long").alias("n_random"),
    )
