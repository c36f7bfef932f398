"""Near duplicates by an n-gram Jaccard join over a MinHash LSH forest.

Each text becomes the set of its five-word shingles.  Texts with equal shingles are one node from the
start, so large groups of copies cost nothing further.  A node's MinHash signature is cut into trees, and
nodes meet when they share a prefix of some tree, as long as the target recall allows.  All nodes that
share a prefix are compared by size and sketch; those close enough, directly or through others, are a
family.  Within a family all nodes are compared on whole shingle sets, which gives every link.

Tasks compare the pairs but never send them on: a task returns for each node its number of links and one
node that it is joined to, so results grow with the number of nodes.  Large groups are cut into blocks, and
each two blocks meet in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import cut_lineage, lookup_join, with_workers
from adtally.llm.words import U64, groups, mix, text_bytes, windows, word_hashes

TREES, DEPTH = 12, 6
#: Hashes in the sketch that estimates a pair's similarity, two bits of each; the first are those of the trees.
SKETCH = 512
SKETCH_BYTES = SKETCH // 4
#: Nodes in a block of a large group: the fewest and the most.
BLOCK = (128, 1000)
#: Shingles taken at a time when common ones are counted.
COLUMNS = 8192


def shortest_prefix(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix at which a pair of this similarity still meets in some tree with ``recall``."""
    fits = [k for k in range(1, depth + 1) if 1 - (1 - similarity**k) ** trees >= recall]
    return max(fits, default=1)


def shingles(texts: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For ranges of texts ``(from, to, shingle hashes, text of each counted from 0)``."""
    data, offsets = text_bytes(texts)
    for a, b in groups(offsets):
        yield a, b, *windows(*word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]), width)


def source_key() -> Column:
    """A hash of a document's id and text, which finds the text again even if the id is null."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text").alias("source")


def signatures(documents: DataFrame, width: int, row: str | None = None) -> DataFrame:
    """``doc_id, row, source, node, size, signature, sketch``: ``node`` is a hash of all shingles, null for a text without words.

    ``row`` is the column of ``documents`` so named; without one, rows are numbered here.
    ``source`` is the ``source_key`` by which the text is found again.
    The size is the number of distinct shingles.  The sketch has the last two bits of each of many hashes, enough to estimate a similarity.
    """
    factors = mix(np.arange(1, SKETCH + 1, dtype=U64) * U64(977)) | U64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, size = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int32)
            parts: list[bytes | None] = [None] * batch.num_rows
            sketches: list[bytes | None] = [None] * batch.num_rows
            for a, _, hashes, text in shingles(batch.column(3), width):
                if not len(hashes):
                    continue
                own, at = np.unique(text, return_index=True)
                node[a + own] = np.add.reduceat(mix(hashes ^ U64(99)), at).view(np.int64)
                size[a + own] = [len(np.unique(x)) for x in np.split(hashes, at[1:])]
                least = np.empty((len(own), len(factors)), ">u4")
                for k, f in enumerate(factors):
                    least[:, k] = np.minimum.reduceat((hashes * f) >> U64(32), at)
                bits = (least & 3).astype(np.uint8).reshape(len(own), SKETCH_BYTES, 4)
                packed = np.bitwise_or.reduce(bits << np.array([0, 2, 4, 6], np.uint8), axis=2)
                for t, row, sketch in zip(own, least[:, : TREES * DEPTH], packed):
                    parts[a + int(t)], sketches[a + int(t)] = row.tobytes(), sketch.tobytes()
            ids = pa.array(node, mask=np.array([p is None for p in parts], bool))
            columns = [*batch.columns[:3], ids, pa.array(size), pa.array(parts, pa.binary()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "source", "node", "size", "signature", "sketch"])

    number = F.col(row).cast("long") if row else F.monotonically_increasing_id()
    rows = documents.select(F.col("doc_id").cast("long"), number.alias("row"), source_key(), "text")
    return rows.mapInArrow(sign, "doc_id long, row long, source long, node long, size int, signature binary, sketch binary")


def least_agreement(similarity: float) -> int:
    """Hashes whose bits agree in two sketches at this similarity, but for a chance of about 1 in 10,000.

    Two bits of different hashes agree by chance one time in four.
    """
    alike = similarity + (1 - similarity) / 4
    return max(0, math.floor(SKETCH * alike - 4 * math.sqrt(SKETCH * alike * (1 - alike))))


def in_parts(rows: DataFrame, group: str) -> DataFrame:
    """``part, side`` and the columns of ``rows``, which has ``node``, dealt so that any two of a ``group`` meet in one part.

    A large group is cut into blocks, and each block meets itself and every other in a part.  ``side`` is
    the row's block where two blocks meet, whose rows are then compared across only, and else -1.  Rows of
    a part follow each other by node, so parts with the same nodes join them to the same first one.
    """
    few, most = BLOCK
    size = F.least(F.lit(float(most)), F.greatest(F.lit(float(few)), 4 * F.sqrt("count")))
    large = rows.groupBy(group).count().where(F.col("count") > few).select(group, F.ceil(F.col("count") / size).cast("int").alias("blocks"))
    cut = lookup_join(rows, cut_lineage(large), group, "left", row_bytes=40).withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    cut = cut.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    cut = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    part = F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")).alias("part")
    side = F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("side")
    return cut.select(part, side, *[c for c in rows.columns if c != group]).repartition("part").sortWithinPartitions("part", "node")


def whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows cut between parts only, and where each part begins (one more than parts)."""
    kept: list[pa.RecordBatch] = []

    def out() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(kept).combine_chunks()
        part = table.column(0).to_numpy()
        return table, np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1, [len(part)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        part = batch.column(0).to_numpy()
        begin = int(np.append(-1, np.flatnonzero(part != part[-1]))[-1]) + 1
        if begin:
            kept.append(batch.slice(0, begin))
        if kept and (begin or kept[-1].column(0)[0].as_py() != part[-1]):
            yield out()
            kept = []
        kept.append(batch.slice(begin))
    if kept:
        yield out()


def least_joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the first that it is joined to by the pairs ``a, b``, directly or through others."""
    label = np.arange(n)
    while True:
        least, new = np.minimum(label[a], label[b]), label.copy()
        for items in (a, b, label[a], label[b]):
            np.minimum.at(new, items, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def alike(nodes: DataFrame, prefix: int, similarity: float) -> DataFrame:
    """Links ``a, b`` that join all nodes which share ``prefix`` hashes in some tree and may be as similar as asked.

    Every two nodes that share a prefix are compared by their sizes and sketches.
    """
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    rows = nodes.select("node", "size", "signature", "sketch", tree)
    shared = F.xxhash64("tree", F.substring("signature", F.col("tree") * (4 * DEPTH) + 1, F.lit(4 * prefix))).alias("shared")
    least = least_agreement(similarity)
    odd_bits = np.uint64(0x5555555555555555)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in whole_parts(batches):
            side, node, size = (table.column(k).to_numpy() for k in (1, 2, 3))
            sketch = text_bytes(table.column(4))[0].reshape(-1, SKETCH_BYTES).view(np.uint64)
            begin = np.repeat(first[:-1], np.diff(first))
            at, pairs = np.arange(len(node)), [np.zeros((2, 0), np.int64)]
            for step in range(1, int(np.diff(first).max())):
                at = at[at - step >= begin[at]]
                x, y = at - step, at
                close = ((side[x] < 0) | (side[x] != side[y])) & (np.minimum(size[x], size[y]) >= similarity * np.maximum(size[x], size[y]))
                x, y = x[close], y[close]
                differing = sketch[x] ^ sketch[y]
                differing = np.bitwise_count((differing | differing >> np.uint64(1)) & odd_bits).sum(1, dtype=np.int64)
                close = SKETCH - differing >= least
                pairs.append(np.stack([x[close], y[close]]))
            label = least_joined(len(node), *np.concatenate(pairs, axis=1))
            joined = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(node[label[joined]]), pa.array(node[joined])], ["a", "b"])

    return in_parts(rows.select(shared, "node", "size", "sketch"), "shared").mapInArrow(compare, "a long, b long").distinct()


def common_shingles(shingles: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many shingles each two of ``n`` sets have in common; ``owner`` is the set of each shingle."""
    _, column, times = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    kept = shared[column]
    column, owner = number[column[kept]], owner[kept]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    out = np.zeros((n, n), np.int64)
    for low in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        has = np.zeros((n, min(COLUMNS, int(column[b - 1]) - low + 1)), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        out += (has @ has.T).astype(np.int64)
    return out


def shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """``node, shingles``: the sorted distinct shingle hashes of each text with words."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, hashes, text in shingles(batch.column(0), width):
                own, at = np.unique(text, return_index=True)
                if len(own):
                    node = np.add.reduceat(mix(hashes ^ U64(99)), at).view(np.int64)
                    each = [np.unique(x).view(np.int64) for x in np.split(hashes, at[1:])]
                    yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(each, pa.list_(pa.int64()))], ["node", "shingles"])

    return documents.select("text").mapInArrow(sets, "node long, shingles array<long>")


def connected(links: DataFrame) -> DataFrame:
    """``node, label``: the smallest node that each linked node reaches, for links ``a, b``.

    Alternates the large-star and small-star steps, which hang every node on smaller neighbours until
    each group is a star around its smallest node.
    """
    edges, before = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        small = small.select("u", F.col("m").alias("v")).unionByName(small.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = cut_lineage(small.distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("label"))
        before = state


def linked(families: DataFrame, nodes: DataFrame, documents: DataFrame, similarity: float, width: int) -> DataFrame:
    """``node, other, n_links`` for ``families`` (``node, label``): links to nodes of the same family with as similar shingle sets.

    A node has a row for each part of its family in which it has links.  ``other`` is the first node that
    it is joined to there.
    """
    needed = cut_lineage(families.join(nodes, "node").select("source"))
    texts = lookup_join(documents.select(source_key(), "text"), needed, "source", "left_semi", row_bytes=40)
    sets = shingle_sets(texts, width).groupBy("node").agg(F.first("shingles").alias("shingles"))
    members = cut_lineage(families.join(sets, "node").select("label", "node", "shingles"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in whole_parts(batches):
            side, node = table.column(1).to_numpy(), table.column(2).to_numpy()
            lists = table.column(3).combine_chunks()
            lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
            size = lists.value_lengths().to_numpy().astype(np.int64)
            shingles, ends = lists.flatten().to_numpy(), np.append(0, np.cumsum(size))
            other, links = np.arange(len(node)), np.zeros(len(node), np.int64)
            for a, b in zip(first[:-1], first[1:]):
                if b - a < 2:
                    continue
                common = common_shingles(shingles[ends[a] : ends[b]], np.repeat(np.arange(b - a), size[a:b]), b - a)
                similar = common >= similarity * (size[a:b, None] + size[a:b] - common)
                similar &= (side[a:b, None] != side[a:b]) | (side[a:b] < 0)
                np.fill_diagonal(similar, False)
                links[a:b] = similar.sum(1)
                other[a:b] = a + least_joined(b - a, *np.nonzero(similar))
            has = np.flatnonzero(links)
            columns = [pa.array(node[has]), pa.array(node[other[has]]), pa.array(links[has])]
            yield pa.RecordBatch.from_arrays(columns, ["node", "other", "n_links"])

    return cut_lineage(in_parts(members, "label").mapInArrow(compare, "node long, other long, n_links long"))


def near_duplicates(documents: DataFrame, similarity: float = 0.8, width: int = 5, recall: float = 0.999, row: str | None = None) -> DataFrame:
    """One row per document: ``doc_id, row, class_id, n_links, kept``.

    Documents whose shingle sets have a Jaccard similarity of at least ``similarity``, directly or
    through others, form a class; ``class_id`` is its smallest ``doc_id``, and ``kept`` marks one row of
    each class.  ``n_links`` counts all different texts as similar as that to the document's text.  A text
    with fewer words than ``width`` is one shingle; null or wordless texts are classes of their own, and
    a null ``doc_id`` ranks last.  ``recall`` is the chance that a pair of just this similarity meets in the
    forest.  The result's ``row`` tells apart rows that repeat an id.  To find the rows of ``documents`` again,
    name its column of stored, distinct numbers in ``row``: numbers made up during a scan differ between scans.
    """
    with_workers(documents.sparkSession)
    signed = cut_lineage(signatures(documents, width, row))
    shared = [F.first(c).alias(c) for c in ("size", "signature", "sketch")]
    nodes = cut_lineage(signed.where("node IS NOT NULL").groupBy("node").agg(*shared, F.min("source").alias("source")))
    families = connected(alike(nodes, shortest_prefix(similarity, recall), similarity))
    families = cut_lineage(families.union(families.select("label", "label")).distinct())
    links = linked(families, nodes, documents, similarity, width)
    labels = connected(links.where("node != other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    degree = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labels = cut_lineage(labels.join(degree, "node", "full"))
    own = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row").alias("own")
    grouped = lookup_join(signed.select("node", own), labels, "node", "left", row_bytes=60)
    grouped = grouped.select("own", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("label", "node").alias("label"))
    first = grouped.where("label IS NOT NULL").groupBy("label").agg(F.min("own").alias("best"))
    best = F.coalesce("best", "own")
    return grouped.join(first, "label", "left").select(
        "own.doc_id", "own.row", best["doc_id"].alias("class_id"), "n_links", (best["row"] == F.col("own.row")).alias("kept")
    )
