"""The language of texts from a linear-chain conditional random field over their words.

Each word has a label.  Its features are its character n-grams, those at its edges (affixes) and the word
itself (lexicon), each hashed into one weight for each language; learned transitions tie neighbouring
words.  The model is trained on chains that switch between documents of different languages, so it labels
mixed text word by word.  Forward-backward gives each word's probabilities; a text's language is the one
with the largest share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.frames import free_name, with_workers
from adtally.llm.pretokens import distinct_spans, lower
from adtally.llm.words import U64, groups, mix, run_edges, text_bytes

UNKNOWN = "und"
BITS = 17
#: Words of a chain; longer texts are several chains.
CHAIN = 64

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray  # feature x label
    transitions: np.ndarray  # from x to


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word the number of its value, each text's first word, and the distinct words' features.

    Features come as one flat array and the index where each word's begin.
    """
    small = lower(data) if len(data) else data
    begin, end = run_edges(_LETTER[small], offsets)
    first = np.searchsorted(begin, offsets)
    if not len(begin):
        return np.zeros(0, np.int64), first, np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes, hashes, at = distinct_spans(small, begin, end)
    size = end[at] - begin[at] + 1
    low = np.cumsum(size) - size  # each word after a zero that marks its edge, and one zero more at the end
    place = np.arange(size.sum()) - np.repeat(low, size)
    letters = np.where(place > 0, small[np.repeat(begin[at], size) + place - 1], 0).astype(U64)
    letters = np.append(letters, U64(0))
    word = np.append(np.repeat(np.arange(len(at)), size), len(at))
    features, owner = [(hashes >> U64(64 - BITS)).astype(np.int64)], [np.arange(len(at))]
    for n in (2, 3, 4, 5):
        if len(letters) < n:
            break
        count = len(letters) - n + 1
        code, inside = np.full(count, n, U64), np.ones(count, bool)
        for k in range(n):
            code = code * U64(257) + letters[k : k + count]
            if 0 < k < n - 1:
                inside &= letters[k : k + count] > 0
        inside = np.flatnonzero(inside)
        features.append((mix(code[inside]) >> U64(64 - BITS)).astype(np.int64))
        owner.append(word[inside])
    flat, owner = np.concatenate(features), np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return codes, first, flat[order], np.searchsorted(owner[order], np.arange(len(at)))


def chain_rows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions by chain and place, and which are real; every text is cut into chains."""
    size = np.diff(first)
    chains = -(-size // CHAIN)
    text = np.repeat(np.arange(len(size)), chains)
    nth = np.arange(chains.sum()) - np.repeat(np.cumsum(chains) - chains, chains)
    at = (first[text] + nth * CHAIN)[:, None] + np.arange(CHAIN)
    return at, at < first[text + 1][:, None]


def forward_backward(scores: np.ndarray, real: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each word's labels, and the expected number of each transition."""
    emit = np.exp(scores - scores.max(2, keepdims=True))
    move = np.exp(transitions - transitions.max())
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
    for t in range(1, emit.shape[1]):
        x = (ahead[:, t - 1] @ move) * emit[:, t]
        x /= x.sum(1, keepdims=True)
        ahead[:, t] = np.where(real[:, t, None], x, ahead[:, t - 1])
    expected = np.zeros_like(move)
    for t in range(emit.shape[1] - 1, 0, -1):
        coming = behind[:, t] * emit[:, t]
        x = coming @ move.T
        pair = np.einsum("ni,nj->nij", ahead[:, t - 1], coming) * move
        pair /= pair.sum((1, 2), keepdims=True)
        expected += (pair * real[:, t, None, None]).sum(0)
        behind[:, t - 1] = np.where(real[:, t, None], x / x.sum(1, keepdims=True), 1.0)
    both = ahead * behind
    return both / both.sum(2, keepdims=True), expected


def train(texts: list[str], labels: list[str], rounds: int = 12, run: int = 16, seed: int = 7) -> LanguageModel:
    """Fit the field to texts of known language: starting from log-odds of each feature, then by gradient.

    Runs of ``run`` words from all texts are shuffled into chains, so that languages switch within them.
    """
    names = sorted(set(labels))
    codes, first, flat, at = word_codes(*text_bytes(pa.array(texts, pa.string())))
    if not len(codes):
        return LanguageModel([], np.zeros((1 << BITS, 0)), np.zeros((0, 0)))
    gold = np.repeat(np.searchsorted(names, labels), np.diff(first))
    runs = np.arange(len(codes)) // run
    order = np.lexsort((np.arange(len(codes)), np.random.default_rng(seed).permutation(runs[-1] + 1)[runs]))
    codes, gold, k = codes[order], gold[order], len(names)
    size = np.diff(np.append(at, len(flat)))
    owner = np.repeat(np.arange(len(at)), size)
    chains, real = chain_rows(np.arange(0, len(codes) + CHAIN, CHAIN).clip(max=len(codes)))
    chains = np.minimum(chains, len(codes) - 1)

    def by_feature(word_values: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(flat, word_values[owner, c], 1 << BITS) for c in range(k)], 1)

    truth = np.stack([np.bincount(codes, gold == c, len(at)) for c in range(k)], 1)
    seen = by_feature(truth)
    share = (seen + 0.5) / (seen.sum(0) + 0.5 * len(seen))
    weights = np.log(share)
    weights = (weights - weights.mean(1, keepdims=True)) * 0.2
    same = (real[:, 1:] & real[:, :-1]).ravel()
    a, b = gold[chains[:, :-1]].ravel()[same], gold[chains[:, 1:]].ravel()[same]
    steps = np.bincount(a * k + b, minlength=k * k).reshape(k, k)
    transitions = np.log((steps + 1) / (steps + 1).sum(1, keepdims=True))
    pace, pace_moves = np.full(weights.shape, 1e-6), np.full(transitions.shape, 1e-6)
    for _ in range(rounds):
        word = np.add.reduceat(weights[flat], at)
        chance, expected = forward_backward(word[codes[chains]], real, transitions)
        flat_codes, chance = codes[chains][real], chance[real]
        guess = np.stack([np.bincount(flat_codes, chance[:, c], len(at)) for c in range(k)], 1)
        slope = by_feature(truth - guess) / len(codes) - 1e-6 * weights
        pace += slope**2
        weights += 0.05 * slope / np.sqrt(pace)
        slope = (steps - expected) / len(codes)
        pace_moves += slope**2
        transitions += 0.05 * slope / np.sqrt(pace_moves)
    return LanguageModel(names, weights.astype(np.float32), transitions)


def label_shares(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """For each text the mean probability of each language over its words, and its number of words."""
    data, offsets = text_bytes(texts)
    shares, n = np.zeros((len(offsets) - 1, len(model.labels))), np.zeros(len(offsets) - 1, np.int64)
    for a, b in groups(offsets):
        codes, first, flat, at = word_codes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        n[a:b] = np.diff(first)
        if not len(codes) or not model.labels:
            continue
        word = np.add.reduceat(model.weights[flat], at)
        chains, real = chain_rows(first)
        chance, _ = forward_backward(word[codes[np.minimum(chains, len(codes) - 1)]], real, model.transitions)
        total = np.concatenate([np.zeros((1, len(model.labels))), np.cumsum(chance[real], 0)])
        shares[a:b] = (total[first[1:]] - total[first[:-1]]) / np.maximum(1, n[a:b, None])
    return shares, n


def fit_language_model(documents: DataFrame, per_language: int = 100) -> LanguageModel:
    """Train on at most ``per_language`` labelled texts of each value of ``lang``, chosen by a hash of their id."""
    known = documents.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_language).select("doc_id")
    rows = documents.where("lang IS NOT NULL AND text IS NOT NULL").join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")
    rows = rows.select("text", "lang").toArrow()
    return train(rows["text"].to_pylist(), rows["lang"].to_pylist())


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``documents`` and ``lang_pred, score``.

    ``score`` is the share of the text's words in that language.  A text without letters, null included,
    is ``und`` with score 0, as is every text if the model knows no language.  Result names that
    ``documents`` already has get an underscore.
    """
    spark = documents.sparkSession
    with_workers(spark)
    sent = spark.sparkContext.broadcast(model)
    names = [free_name(documents, n) for n in ("lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.schema.get_field_index("text"))
            shares, n = label_shares(text, sent.value)
            best = shares.argmax(1) if sent.value.labels else np.zeros(len(n), np.int64)
            # Signs beyond ASCII count as words, but are not letters.
            letters = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            known = (n > 0) & letters & bool(sent.value.labels)
            labels = [sent.value.labels[k] if ok else UNKNOWN for k, ok in zip(best, known)]
            score = np.where(known, shares.max(1, initial=0).clip(0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(labels, pa.string()), pa.array(score)], [*batch.schema.names, *names])

    own = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields]
    return documents.mapInArrow(predict, ", ".join([*own, f"{names[0]} string", f"{names[1]} double"]))


def held_out(doc_id: str = "doc_id"):
    """A fifth of all ids, set apart from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))
