"""Paths of shared storage as Arrow's file systems know them.

Spark and Arrow name some stores differently; every file that Python reads or writes itself is reached through here.
"""

from __future__ import annotations

import re

import pyarrow.fs as pafs

#: Schemes under which Arrow knows a store that Spark names otherwise.
SAME_STORE = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}
KNOWN = {"s3", "gs", "gcs", "hdfs", "viewfs", "abfs", "abfss"}


def arrow_uri(path: str) -> str | None:
    """``path`` as an address that Arrow opens, or None for a local path."""
    found = re.match(r"([A-Za-z][A-Za-z0-9+.-]*):(?=/)", path)
    if not found or found[1].lower() == "file":
        return None
    scheme = SAME_STORE.get(found[1].lower(), found[1].lower())
    if scheme not in KNOWN:
        raise ValueError(f"files under {found[1]}:// can't be reached from Python; use one of {', '.join(sorted(KNOWN | set(SAME_STORE)))} or a local path")
    return scheme + path[len(found[1]) :]


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``path`` and the path within it."""
    uri = arrow_uri(path)
    if uri:
        return pafs.FileSystem.from_uri(uri)
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return pafs.LocalFileSystem(), path
