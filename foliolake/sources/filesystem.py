"""Helpers for folder listings and small state files on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(folder: str, *segments: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([folder.rstrip("/"), *(segment.strip("/") for segment in segments)])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists. Storage errors propagate to the caller."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the folders that match a glob pattern, without listing their contents."""
    return [
        status.getPath().toString()
        for status in _glob(spark, pattern)
        if status.isDirectory()
    ]


def entries(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


def count(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob pattern."""
    return len(_glob(spark, pattern))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file via a temporary file and rename, so readers never see a partial write."""
    filesystem, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()

    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        filesystem.getUri(), filesystem.getConf()
    )
    context.rename(temp_path, hadoop_path, options)


def _glob(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    filesystem, hadoop_path = _resolve(spark, pattern)
    return filesystem.globStatus(hadoop_path) or []


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
