"""Spark's names of stores as Arrow's."""

from __future__ import annotations

import pyarrow.fs as pafs
import pytest

from adtally.sources.paths import arrow_uri, file_system


@pytest.mark.parametrize(
    "path, expected",
    [
        ("s3a://bucket/a b", "s3://bucket/a b"), ("s3n://b/k", "s3://b/k"), ("s3://b/k", "s3://b/k"), ("wasbs://c@a/k", "abfss://c@a/k"), ("abfss://c@a/k", "abfss://c@a/k"),
        ("gs://b/k", "gs://b/k"), ("hdfs://n:8020/k", "hdfs://n:8020/k"), ("hdfs:///k", "hdfs:///k"), ("file:///k", None), ("file:/k", None), ("/k/x:/y", None), ("k", None),
    ],
)
def test_addresses(path, expected):
    assert arrow_uri(path) == expected


def test_unknown_stores_are_named():
    with pytest.raises(ValueError, match="dbfs"):
        file_system("dbfs:/k")


@pytest.mark.parametrize("path", ["file:///k/l", "file:/k/l", "/k/l"])
def test_local_paths(path):
    fs, inside = file_system(path)
    assert isinstance(fs, pafs.LocalFileSystem) and inside == "/k/l"


def test_s3a_reaches_the_s3_file_system():
    fs, inside = file_system("s3a://bucket/key?region=us-east-1&allow_bucket_creation=false")
    assert isinstance(fs, pafs.S3FileSystem) and inside == "bucket/key"
