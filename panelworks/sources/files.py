"""Helpers for small files and directory listings on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split a path into ``<scheme>://<authority>`` and the path Arrow file systems expect."""
    fs, hadoop_path = _resolve_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    arrow_path = (
        uri.getPath() if uri.getScheme() == "file" else uri.getPath().lstrip("/")
    )
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}", arrow_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Recursively yield the files at or under a path, skipping hidden files as Spark does."""
    fs, hadoop_path = _resolve_path(spark, path)
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        entry_path = status.getPath().toString()
        if not name.startswith(".") and ("=" in name or not name.startswith("_")):
            yield from (
                list_data_files(spark, entry_path)
                if status.isDirectory()
                else [entry_path]
            )


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_verified_text(spark: SparkSession, path: str) -> str | None:
    """Return a file's text, or None if it is missing or fails its checksum after a crash."""
    try:
        return read_text(spark, path) if exists(spark, path) else None
    except Py4JJavaError:
        return None


def read_first_bytes(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(n_bytes))
    finally:
        stream.close()


def claim(spark: SparkSession, path: str) -> str:
    """Mark a path as an output that reruns may overwrite. Raise if it exists without a marker."""
    if not exists(spark, _marker_path(path)) and exists(spark, path):
        raise FileExistsError(
            f"{path} is not an earlier output, and will not be replaced"
        )
    write_text(spark, _marker_path(path), uuid.uuid4().hex)
    return path


def read_output_marker(spark: SparkSession, path: str) -> str | None:
    """Return an output's marker token, which changes before each write, or None if missing."""
    return (
        read_verified_text(spark, _marker_path(path)) if exists(spark, path) else None
    )


def _marker_path(path: str) -> str:
    folder, _, name = path.rpartition("/")
    return f"{folder}/.{name}.output"


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_resolve_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")
