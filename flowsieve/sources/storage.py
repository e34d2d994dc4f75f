"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Maximum micro-batch size when a stream processes a backlog of files.
MAX_BYTES_PER_BATCH = 256 << 30

# A table directory may contain only partition directories, hidden entries and data files.
_PARTITION_OR_HIDDEN = re.compile(r".*=.*|[_.].*")
_DATA_FILE_PATTERN = re.compile(r"part-.*|.*\.jsonl?(\.\w+)?")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob_names(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the base name of every path that matches a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return (status.getPath().getName() for status in fs.globStatus(hadoop_path) or [])


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_file_prefix(
    spark: SparkSession, uri: str, num_bytes: int
) -> tuple[str, bytes]:
    """Return the ``_metadata.file_path`` and first ``num_bytes`` decompressed bytes for a URI from ``inputFiles()``."""
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    hadoop_path = path_class(
        path_class(getattr(spark._jvm, "java.net.URI")(uri)).toString()
    )
    codec_streams = getattr(
        spark._jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
    )
    stream = codec_streams.createInputStream(
        spark._jsc.hadoopConfiguration(), hadoop_path
    )
    try:
        return hadoop_path.toUri().toString(), bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small new file by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid4().hex}.tmp"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``ValueError`` if one path equals or contains another, since overwriting it would destroy the other."""
    seen: list[str] = []
    for path in paths:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        qualified_path = fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
        for other in seen:
            if qualified_path.startswith(other) or other.startswith(qualified_path):
                raise ValueError(f"paths overlap: {other} and {qualified_path}")
        seen.append(qualified_path)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if the path exists but does not look like a table, to guard against misconfiguration."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)

    def is_table_entry(status: JavaObject) -> bool:
        name = status.getPath().getName()
        return bool(
            _PARTITION_OR_HIDDEN.fullmatch(name)
            or _DATA_FILE_PATTERN.fullmatch(name)
            and status.isFile()
        )

    if fs.exists(hadoop_path):
        if fs.isFile(hadoop_path) or not all(
            map(is_table_entry, fs.listStatus(hadoop_path))
        ):
            raise ValueError(f"{path} is not a table and will not be replaced")
