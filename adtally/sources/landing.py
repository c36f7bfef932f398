"""Landed report files on shared storage.

:func:`land_raw` writes each report as one UTF-8 text file named after the
report, under a ``report_date=yyyy-mm-dd`` folder, lines in order and each
ended by LF.  Spark's own text writer cannot name files, so executors write
them with Arrow's file system layer (local disks, HDFS, S3 and so on): lines
are shuffled by report and sorted within each task, and a task streams its
reports file after file, never holding a whole report in memory.  A rerun
task rewrites the same files, so task retries are harmless.

:func:`read_landed` reads such a folder back with Spark's text source.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.casts import drop_trailing_cr
from adtally.sources.paths import file_system

WRITTEN_SCHEMA = "report_id string, path string, lines long"


def _writer(root: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = file_system(root)
        current, handle, count, out, unfinished = None, None, 0, [], ""

        def close():
            if handle is not None:
                handle.close()
                fs.move(unfinished, current[1])
                out.append((current[0], current[1], count))

        for batch in batches:
            for rid, rel, value in zip(batch["report_id"], batch["rel_path"], batch["value"]):
                if current is None or rid != current[0]:
                    close()
                    path = f"{base.rstrip('/')}/{rel}"
                    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    # Written under another name, so attempts of one task never share a file.
                    unfinished = f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}"
                    current, handle, count = (rid, path), fs.open_output_stream(unfinished), 0
                if value is not None:
                    handle.write(value.encode("utf-8") + b"\n")
                    count += 1
        close()
        yield pd.DataFrame(out, columns=["report_id", "path", "lines"])

    return write


def land_raw(lines: DataFrame, files: DataFrame, root: str, partitions: int | None = None, client_folders: bool = False) -> DataFrame:
    """Write one text file per listed report under ``root``; return what was written.

    Files lie under ``report_date=``, with ``client_folders`` under ``client=`` first, from which a
    listing of the folder takes the client again.  Every ``files`` row gets a file, so zero-byte reports are written empty.
    The returned DataFrame (report, path, line count) is lazy: running it
    writes the files.
    """
    name = F.element_at(F.split("report_id", "/"), -1)
    rel = F.concat(F.lit("report_date="), F.date_format("report_date", "yyyy-MM-dd"), F.lit("/"), name)
    if client_folders:
        rel = F.concat(F.lit("client="), F.coalesce("client_login", F.lit("")), F.lit("/"), rel)
    listed = files.select("report_id", rel.alias("rel_path"))
    rows = listed.join(lines.select("report_id", "line_no", "value"), "report_id", "left")
    n = partitions or rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = rows.repartition(int(n), "report_id").sortWithinPartitions("report_id", "line_no")
    return ordered.mapInPandas(_writer(root), WRITTEN_SCHEMA)


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Read landed files back: ``report_date`` (from the folder), ``file_name``, ``value``.

    Lines split on LF only, so a U+2028 or a lone CR inside a line stays in
    it; a CR before the LF is removed.
    """
    return spark.read.option("lineSep", "\n").text(root).select(
        F.col("report_date").cast("date").alias("report_date"),
        F.col("_metadata.file_name").alias("file_name"),
        drop_trailing_cr("value").alias("value"),
    )


def _landed_path(uri: Column) -> Column:
    """A file's URI with its escapes decoded; a local file's as a plain path, any other with its store."""
    return F.url_decode(F.replace(F.regexp_replace(uri, r"^file:(//)?(?=/)", ""), F.lit("+"), F.lit("%2B")))


def scan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed text files as report lines: ``report_id`` (the file's path) and ``value``.

    Text sources carry no line numbers, so ``line_no`` is NULL; the frame
    checks and the load never depend on line order.  Zero-byte files give no
    lines: take the listing from :func:`listed_files` so the audit calls them
    empty.
    """
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root).select(
        _landed_path(F.col("_metadata.file_path")).alias("report_id"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value"),
    )


def listed_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``, zero-byte ones included, as a landing listing.

    The listing is file metadata only (one row per file), read on the driver
    the way Spark's own file index is.  ``client_login`` and ``report_date``
    come from ``client=`` and ``report_date=`` folders of the path;
    ``landed_at`` is the file's modification time.
    """
    import pyarrow.fs as pafs

    fs, base = file_system(root)
    store = re.match(r"[A-Za-z][A-Za-z0-9+.-]*://[^/]*", root)
    # Paths within a bucket begin with its name, which the store's address has already.
    at = store[0].partition("://")[2] if store else ""
    infos = fs.get_file_info(pafs.FileSelector(base, recursive=True))
    rows = [
        (("/" + i.path.lstrip("/")) if isinstance(fs, pafs.LocalFileSystem) else f"{store[0]}/{i.path.removeprefix(at).lstrip('/')}", i.mtime)
        for i in infos
        if i.type == pafs.FileType.File and not os.path.basename(i.path).startswith((".", "_"))
    ]
    listing = spark.createDataFrame(rows, "path string, landed_at timestamp")
    return listing.select(
        F.col("path").alias("report_id"),
        F.regexp_extract("path", r"client=([^/]+)", 1).alias("client_login"),
        F.regexp_extract("path", r"report_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date").alias("report_date"),
        "landed_at",
    )


def landing_listing_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of newly landed files under ``root``, as a landing listing.

    Only file metadata is selected, so file contents are not read here; the
    stream's lines come from :func:`adtally.streaming.landed.landed_file_lines`.
    A zero-byte file never appears in a file stream; it could not be loaded
    anyway (its audit is ``empty``).
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(root).select("path", "modificationTime")
    path = _landed_path(F.col("path"))
    return files.select(
        path.alias("report_id"),
        F.regexp_extract(path, r"client=([^/]+)", 1).alias("client_login"),
        F.regexp_extract(path, r"report_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date").alias("report_date"),
        F.col("modificationTime").alias("landed_at"),
    )


#: Given a DataFrame of ``report_id`` values, the lines (``report_id, line_no, value``) of exactly those reports.
LineSource = Callable[[DataFrame], DataFrame]
#: So many reports are asked for by name, which lets the scan skip files and row groups without them.
NAMED_REPORTS = 1000


def table_lines(lines: DataFrame) -> LineSource:
    """Lines kept in a table: few reports are picked by a filter on their names, more by a semi join."""

    def pick(report_ids: DataFrame) -> DataFrame:
        wanted = report_ids.select("report_id").distinct()
        names = [r["report_id"] for r in wanted.limit(NAMED_REPORTS + 1).collect()]
        if len(names) > NAMED_REPORTS:
            return lines.join(wanted, "report_id", "left_semi")
        return lines.where(F.col("report_id").isin(names))

    return pick


def landed_file_lines(spark: SparkSession) -> LineSource:
    """Lines read from the landed text files themselves, only the wanted ones.

    The wanted paths (a batch's files, or one day's newest deliveries) are a
    short list, so they are read as a list of paths and no other file is
    opened.
    """

    def pick(report_ids: DataFrame) -> DataFrame:
        paths = [r["report_id"] for r in report_ids.select("report_id").distinct().collect()]
        if not paths:
            return spark.createDataFrame([], "report_id string, line_no int, value string")
        return scan_lines(spark, paths)

    return pick


def line_source(lines: DataFrame | LineSource) -> LineSource:
    """``lines`` itself if it is a source already, else a source over that table."""
    return table_lines(lines) if isinstance(lines, DataFrame) else lines


def scan_tsv(spark: SparkSession, path: str, quote: str = '"') -> DataFrame:
    """Frameless tab-separated report files with the fixed 34-field schema, all as text.

    Columns bind by position and the header is not consulted; ``Date`` is
    converted with :func:`adtally.functions.casts.parse_date` from the
    first field, so a header line or a malformed date gives NULL there.
    """
    from adtally.functions.casts import parse_date
    from adtally.schema import COLUMN_NAMES, raw_schema_ddl

    raw = (
        spark.read.schema(raw_schema_ddl())
        .option("sep", "\t")
        .option("quote", quote if quote else "\u0000")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.select(parse_date("Date").alias("Date"), *COLUMN_NAMES[1:])
