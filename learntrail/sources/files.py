"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    file_system, hadoop_path = locate(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    _write(file_system.create(temp_path, False), content)
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def overwrite_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Overwrite a small file. This is not atomic, so a concurrent reader may see partial content."""
    file_system, hadoop_path = locate(spark, path)
    _write(file_system.create(hadoop_path, True), content)


def _write(stream, content: bytes) -> None:
    try:
        stream.write(content)
    finally:
        stream.close()
