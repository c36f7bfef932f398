"""The main text of web pages, without passages that most pages of a host share.

Markup says where the article is and which of its parts are menus, adverts, comments and the like.  What a
site puts into every article without marking it is found across pages: the words of a host's articles form
one stream, whose suffixes are sorted.  Suffixes that begin alike then stand together, and where they come
from enough different pages, their common beginning is boilerplate.  It is cut out wherever it stands, also
inside a paragraph; the words around it stay.

A large host is sorted in chunks of its pages.  A passage on more than a given share of all pages is on more
than that share of some chunk's, so no chunk has to see the others; what the chunks find is then counted on
all pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import cut_lineage, lookup_join, with_workers
from adtally.llm.words import U64, groups, mix, run_edges, span_hashes, text_bytes
from adtally.sources.workspace import fresh_dir

#: Bytes of a host's text that are sorted at a time, and the pages that this takes at least.
CHUNK = (1 << 20, 16)

#: Elements whose content is never text, and those that hold no article text.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "noembed", "noframes", "xmp"}
APART = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "canvas", "object", "video", "audio", "head"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "ruby", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Words in class, id or role that mark such parts.
APART_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner", "cookie", "cookies",
    "consent", "gdpr", "notice", "notices", "notification", "alert", "newsletter", "subscribe", "subscription", "sidebar", "complementary",
    "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "masthead", "footer", "contentinfo", "comment", "comments",
    "disqus", "reply", "replies", "respond", "share", "sharing", "social", "related", "recommended", "popup", "modal", "dialog", "paywall",
    "login", "signup", "search", "pagination", "pager", "toolbar",
}
#: Before such a word, these only say something about the element: ``has-sidebar``.
ABOUT_WORDS = {"has", "with", "no", "without", "not", "is", "hide", "under", "below", "above"}
#: Elements that may lack an end tag, and the start tags that then end them besides the end of what holds them.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "option": {"option", "optgroup"}, "p": None,
}
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)


def _is_apart(name: str, attributes: str) -> bool:
    if name in APART:
        return True
    if not attributes.strip() or name in ("html", "body", "main"):
        return False
    for key, value in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and "display:none" in value.replace(" ", ""):
            return True
        # A marked word within a sentence is still a word of it.
        if key in ("class", "id", "role") and (name == "a" or name not in INLINE) and any(map(_names_apart, value.split())):
            return True
    return False


def _names_apart(value: str) -> bool:
    for word in re.split(r"[^a-z]+", value):
        if word in ABOUT_WORDS:
            return False
        if word in APART_WORDS:
            return True
    return False


def _ends_apart(apart: str, inside: list[str], name: str, ends: bool) -> bool:
    """Whether this tag ends an element that may lack its end tag; ``inside`` lists what is open in it."""
    if apart not in ENDED_BY or name in INLINE or name in RAW or name in VOID and name != "hr":
        return False
    if ends:
        return name not in inside
    wanted = ENDED_BY[apart]
    return name in wanted and not inside if wanted else True


def article_blocks(page: str) -> list[str]:
    """The text blocks of the longest article, else of the main element, else of the body."""
    found: list[tuple[int, bool, str]] = []  # article, in main, text
    parts: list[str] = []
    at = articles = depth = 0
    main = header = heading = 0
    apart, nested = "", 0
    inside: list[str] = []

    def close() -> None:
        text = " ".join("".join(parts).split())
        if text:
            found.append((articles if depth else 0, main > 0, text))
        parts.clear()

    while at < len(page):
        tag = _TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text and not apart and (not header or heading):
            parts.append(html.unescape(text))
        if not tag:
            break
        at, name, ends = tag.end(), (tag[2] or "").lower(), bool(tag[1])
        if not name:
            continue
        if apart and _ends_apart(apart, inside, name, ends):
            apart = ""
        if apart:
            if name in RAW:
                at = at if ends else _after(page, at, name)
            elif apart not in ENDED_BY:  # count elements of the same name until the one that began it ends
                if name == apart:
                    nested += -1 if ends else 1
                    if not nested:
                        apart = ""
            elif name not in INLINE and name not in VOID:
                if not ends:
                    inside.append(name)
                elif name in inside:
                    del inside[len(inside) - 1 - inside[::-1].index(name) :]
            continue
        if name == "br":
            parts.append(" ")
        elif name not in INLINE:
            close()
        if name in RAW and not ends:
            at = _after(page, at, name)
        elif name not in VOID and not ends and _is_apart(name, tag[3]):
            apart, nested = name, 1
            inside.clear()
        elif name == "article":
            depth = max(0, depth + (-1 if ends else 1))
            articles += depth == 1 and not ends
        elif name == "main":
            main = max(0, main + (-1 if ends else 1))
        elif name == "header":  # of a page's or an article's header, only headings are text
            header = max(0, header + (-1 if ends else 1))
        elif re.fullmatch("h[1-6]", name):
            heading = 0 if ends else int(depth > 0)
    close()
    sizes: dict[int, int] = {}
    for article, _, text in found:
        sizes[article] = sizes.get(article, 0) + len(text)
    sizes.pop(0, None)
    if sizes:
        best = max(sizes, key=lambda a: (sizes[a], -a))
        return [t for a, _, t in found if a == best]
    return [t for _, m, t in found if m] or [t for _, _, t in found]


def _after(page: str, at: int, name: str) -> int:
    end = re.compile(rf"</{re.escape(name)}[^>]*>", re.I).search(page, at)
    return end.end() if end else len(page)


def token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between spaces and line ends of all texts, and the index of each text's first (one more than texts)."""
    data, offsets = text_bytes(texts)
    starts, ends = run_edges((data != 0x20) & (data != 0x0A), offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def passage_hashes(tokens: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """One hash for the ``length`` tokens from each position ``at``."""
    out = np.zeros(len(at), U64)
    for k in range(length):
        out = mix(out * U64(0x9E3779B97F4A7C15) + tokens[at + k])
    return out.view(np.int64)


def sorted_suffixes(tokens: np.ndarray, page: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all suffixes in the order of their first ``length`` tokens, and a rank that is equal where these are.

    A suffix ends with its page.  Ranks by one token give ranks by two, those give ranks by four, and so on.
    """
    rank, known = np.unique(tokens, return_inverse=True)[1] + 1, 1
    while known < length and known < len(tokens):
        step = min(known, length - known)
        later = np.zeros_like(rank)
        later[:-step] = np.where(page[:-step] == page[step:], rank[step:], 0)
        rank = np.unique(rank * (len(rank) + 1) + later, return_inverse=True)[1] + 1
        known += step
    order = np.argsort(rank, kind="stable")
    return order, rank[order]


def shared_passages(texts: pa.Array, share: float, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` tokens that are on more than ``share`` of the texts.

    Longer passages are found by the runs they consist of.
    """
    tokens, first = token_stream(texts)
    page = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if len(tokens) < length:
        return np.zeros(0, np.int64)
    order, rank = sorted_suffixes(tokens, page, length)
    begins = np.append(True, rank[1:] != rank[:-1])
    another = begins | np.append(True, page[order[1:]] != page[order[:-1]])
    pages = np.add.reduceat(another.astype(np.int64), np.flatnonzero(begins))
    at = order[begins][pages > share * len(texts)]
    at = at[at + length <= len(tokens)]
    return passage_hashes(tokens, at[page[at] == page[at + length - 1]], length)


def known_passages(texts: pa.Array, known: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text that holds some of its ``known`` passages: its number, where they begin, and a mask of their tokens."""
    _, offsets = text_bytes(texts)
    for a, b in groups(offsets):
        tokens, first = token_stream(texts.slice(a, b - a))
        for i in range(b - a):
            own = tokens[first[i] : first[i + 1]]
            if len(own) < length or not known[a + i].is_valid:
                continue
            hashes = passage_hashes(own, np.arange(len(own) - length + 1), length)
            hit = np.isin(hashes, known[a + i].values.to_numpy())
            if hit.any():
                edges = np.zeros(len(own) + 1, np.int64)
                edges[:-length] += hit
                edges[length:] -= hit
                yield a + i, hashes[hit], np.cumsum(edges[:-1]) > 0


def without(text: str, covered: np.ndarray) -> str:
    """The text without its ``covered`` tokens, and without blocks of which nothing is left."""
    blocks, at = [], 0
    for block in text.split("\n\n"):
        words = block.split(" ")
        kept = [w for w, c in zip(words, covered[at : at + len(words)]) if not c]
        at += len(words)
        if kept:
            blocks.append(" ".join(kept))
    return "\n\n".join(blocks)


def packed(text: str) -> tuple[bytes, int]:
    """The text in compressed UTF-8, in which it is stored and shuffled, and its bytes before."""
    data = text.encode()
    return pa.compress(data, "zstd", asbytes=True), len(data)


def unpacked(texts: pa.Array, sizes: pa.Array) -> pa.Array:
    data = (pa.decompress(t, n, "zstd", asbytes=True) if n else b"" for t, n in zip(texts.to_pylist(), sizes.to_pylist()))
    return pa.array([d.decode() for d in data], pa.string())


def host_of(url: str = "url") -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\w+://([^/?#]*)", 1)), F.lit(""))


def articles(pages: DataFrame) -> DataFrame:
    """``page_id, url, host, row, text, bytes``: every page's article, written to shared storage and read back.

    ``row`` tells rows apart; ``text, bytes`` are the ``packed`` article.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [packed("\n\n".join(article_blocks(page))) for page in batch.column(4).to_pylist()]
            columns = [*batch.columns[:4], pa.array([t for t, _ in texts], pa.binary()), pa.array([n for _, n in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "host", "row", "text", "bytes"])

    keyed = pages.select("page_id", "url", F.xxhash64(host_of()).alias("host"), F.monotonically_increasing_id().alias("row"), F.coalesce("html", F.lit("")))
    kind = pages.schema["page_id"].dataType.simpleString()
    path = fresh_dir(pages.sparkSession, "articles")
    texts = keyed.mapInArrow(extract, f"page_id {kind}, url string, host long, row long, text binary, bytes long")
    texts.write.parquet(path)
    return pages.sparkSession.read.schema(texts.schema).parquet(path)


def host_boilerplate(texts: DataFrame, share: float, least_pages: int, length: int, chunk: tuple[int, int]) -> DataFrame:
    """``host, common``: hashes of the runs of ``length`` tokens on more than ``share`` of a host's pages, and on ``least_pages``.

    Equal articles of a host count as one page.
    """
    different = texts.where("bytes > 0").groupBy("host", F.xxhash64("text").alias("article"))
    different = cut_lineage(different.agg(F.min("row").alias("row"), F.first("bytes").alias("bytes")))
    total = different.groupBy("host").agg(F.count(F.lit(1)).alias("pages"), F.sum("bytes").alias("bytes")).where(F.col("pages") >= least_pages)
    chunks = F.greatest(F.lit(1), F.least(F.ceil(F.col("bytes") / chunk[0]), F.floor(F.col("pages") / chunk[1]))).alias("chunks")
    total = cut_lineage(total.select("host", "pages", chunks))
    chosen = cut_lineage(lookup_join(different.select("host", "row"), total, "host", "inner", row_bytes=40).select("row", "chunks"))
    streams = lookup_join(texts.select("row", "host", "text", "bytes"), chosen, "row", "inner", row_bytes=40)

    def search(part: pa.Table) -> pa.Table:
        found = shared_passages(unpacked(part.column("text"), part.column("bytes")), share, length)
        return pa.table({"host": pa.array(np.full(len(found), part.column("host")[0].as_py())), "passage": pa.array(found)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, hashes, _ in known_passages(unpacked(batch.column(1), batch.column(2)), batch.column(3), length):
                hashes = np.unique(hashes)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), batch.column(0)[i].as_py())), pa.array(hashes)], ["host", "passage"])

    part = F.pmod(F.xxhash64("row"), "chunks").alias("part")
    found = streams.select("host", "text", "bytes", part).groupBy("host", "part").applyInArrow(search, "host long, passage long")
    found = cut_lineage(found.groupBy("host").agg(F.collect_set("passage").alias("found")))
    seen = with_passages(streams, found, "inner").select("host", "text", "bytes", "found").mapInArrow(count, "host long, passage long")
    seen = seen.groupBy("host", "passage").count().where(F.col("count") >= least_pages)
    common = lookup_join(seen, total, "host", "inner", row_bytes=40).where(F.col("count") > share * F.col("pages"))
    return cut_lineage(common.groupBy("host").agg(F.collect_list("passage").alias("common")))


def with_passages(texts: DataFrame, passages: DataFrame, how: str) -> DataFrame:
    """``texts`` with the list of passages of their host."""
    most = passages.agg(F.max(F.size(passages.columns[1]))).first()[0] or 0
    return lookup_join(texts, passages, "host", how, row_bytes=most * 8 + 50)


def main_text(pages: DataFrame, share: float = 0.5, least_pages: int = 3, length: int = 8, chunk: tuple[int, int] = CHUNK) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page (``page_id, url, html``).

    Blocks are joined by an empty line, white space within one becomes a space, ``text`` is empty if
    there is none.  Passages of ``length`` words or more that are on more than ``share`` of the host's pages,
    and on ``least_pages`` at least, are cut out.  Pages with equal article text count as one there, so an
    article is not boilerplate for being copied.  Null html is empty; pages with a null address form one
    host; repeated rows stay; an empty table gives an empty result.
    """
    with_workers(pages.sparkSession)
    texts = articles(pages)
    rows = with_passages(texts, host_boilerplate(texts, share, least_pages, length, chunk), "left").select("page_id", "url", "text", "bytes", "common")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = unpacked(batch.column(2), batch.column(3))
            out = texts.to_pylist()
            for i, _, covered in known_passages(texts, batch.column(4), length):
                out[i] = without(out[i], covered)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(out, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
