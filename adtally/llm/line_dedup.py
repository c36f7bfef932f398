"""Boilerplate lines of a site: lines that a large share of its pages carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import cut_lineage, free_name, lookup_join


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _least_share(on: Column, pages: Column, z: float = 1.96) -> Column:
    """The share that ``on`` of ``pages`` shows at least: the lower end of Wilson's 95 per cent interval."""
    share, more = on / pages, z * z / pages
    return (share + more / 2 - z * F.sqrt(share * (1 - share) / pages + more / pages / 4)) / (1 + more)


def site_lines(pages: DataFrame, ratio: float = 0.1, least_pages: int = 3, host: str = "source") -> DataFrame:
    """Lines to drop, one row per host: ``<host>, lines`` (hashes of the trimmed lines).

    A line is boilerplate when it stands on more than ``ratio`` of the host's pages, beyond what chance would give at
    that number of pages, and on at least ``least_pages``.  Pages with the same text count once, so the lines of a page that was merely
    copied often stay.  A host has at most (lines per page) / ``ratio`` such lines.
    """
    each = pages.where(F.col("text").isNotNull()).select(
        F.coalesce(F.col(host), F.lit("")).alias("host"),
        F.xxhash64("text").alias("page"),
        F.explode(F.array_distinct(F.transform(F.split("text", "\n"), _key))).alias("line"),
    )
    # The line of the whole page's hash counts the page itself.
    total = pages.where(F.col("text").isNotNull()).select(F.coalesce(F.col(host), F.lit("")).alias("host"), F.xxhash64("text").alias("page"))
    total = total.distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    seen = each.distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("on")).where(F.col("on") >= least_pages)
    blank = F.xxhash64(F.lit(""))
    over = seen.join(total, "host").where((_least_share(F.col("on"), F.col("pages")) > ratio) & (F.col("line") != blank))
    return over.groupBy("host").agg(F.collect_list("line").alias("lines"))


def drop_site_lines(pages: DataFrame, ratio: float = 0.1, least_pages: int = 3, host: str = "source") -> DataFrame:
    """``pages`` with its columns, boilerplate lines taken out of ``text``, and ``lines_dropped`` added.

    Every row stays, also one whose lines all go (its text is then empty).  Blank lines stay.  Null
    text stays null; rows with a null host form one site.  An empty table gives an empty result.
    """
    drop, key, dropped = free_name(pages, "boilerplate"), free_name(pages, "site"), free_name(pages, "lines_dropped")
    lines = cut_lineage(site_lines(pages, ratio, least_pages, host).select(F.col("host").alias(key), F.col("lines").alias(drop)))
    keyed = pages.withColumn(key, F.coalesce(F.col(host), F.lit("")))
    most = (lines.agg(F.max(F.size(drop))).first()[0] or 0) * 8 + 100
    joined = lookup_join(keyed, lines, key, "left", row_bytes=most)
    parts = F.split("text", "\n")
    kept = F.filter(parts, lambda line: ~F.array_contains(F.col(drop), _key(line)))
    text = F.when(F.col(drop).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    count = F.when(F.col(drop).isNull() | F.col("text").isNull(), 0).otherwise(F.size(parts) - F.size(kept))
    out = [text.alias("text") if c == "text" else F.col(f"`{c}`") for c in pages.columns]
    return joined.select(*out, count.cast("int").alias(dropped))
