"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from __future__ import annotations

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def split(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split a path into its fully qualified parent directory and its base name."""
    fs, hadoop_path = resolve_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    return hadoop_path.getParent().toString(), hadoop_path.getName()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_marked_folders(spark: SparkSession, folder: str, marker: str) -> list[str]:
    """Return the sorted names of the subdirectories that contain the marker file."""
    return sorted(
        path.split("/")[-2] for path in glob_paths(spark, f"{folder}/*/{marker}")
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory, creating the target's parent directories as needed."""
    (fs, source), (_, target) = resolve_path(spark, path), resolve_path(spark, new_path)
    if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
        raise OSError(f"cannot rename {path} to {new_path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a marker or small text file, creating parent directories as needed."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
