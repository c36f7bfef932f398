"""Make a Python package importable by Python workers on the executors.

Jobs that run Python on executors (``mapInPandas``) need the package there.
On a cluster it is usually installed on every node or passed with
``--py-files``; otherwise :func:`ship_package` zips it in memory, writes the
zip to the session's shared checkpoint folder and adds it to the session
once, and Spark copies it to every executor.
"""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import SparkSession

_shipped: set[tuple[str, str]] = set()


def _zip_package(pkg: str) -> bytes:
    parent = os.path.dirname(pkg)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, dirs, files in os.walk(pkg):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, parent))
    return buf.getvalue()


def _write_bytes(path: str, data: bytes) -> None:
    from adtally.sources.paths import file_system

    fs, target = file_system(path)
    fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(target) as out:
        out.write(data)


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Add ``package_dir`` (default: this library) to the executors' Python path."""
    from adtally.sources.workspace import fresh_dir

    pkg = os.path.abspath(package_dir or os.path.dirname(os.path.dirname(__file__)))
    key = (spark.sparkContext.applicationId, pkg)
    if key in _shipped:
        return
    target = f"{fresh_dir(spark, 'python')}/{os.path.basename(pkg)}.zip"
    _write_bytes(target, _zip_package(pkg))
    spark.sparkContext.addPyFile(target)
    _shipped.add(key)
