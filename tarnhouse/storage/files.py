"""Directory listing and small text file I/O, using the Hadoop API to support any file system Spark can read."""

import re
from dataclasses import dataclass
from functools import lru_cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    """A file or subdirectory in a directory listing."""

    name: str
    path: str
    size: int
    is_folder: bool


@lru_cache(maxsize=256)
def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    uri_prefix = re.match(r"[a-zA-Z][\w+.-]*:(//[^/]*)?(?=/|$)", path)
    return _get_file_system(
        spark, f"{uri_prefix[0] if uri_prefix else ''}/"
    ), _hadoop_path_class(spark)(path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that readers, writers and catalogs resolve it consistently."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[Entry]:
    """List a directory's entries sorted by name, skipping hidden entries as Spark's readers do."""
    file_system, hadoop_path = resolve(spark, folder)
    statuses = {
        status.getPath().getName(): status
        for status in file_system.listStatus(hadoop_path)
    }
    return [
        Entry(
            name,
            f"{folder.rstrip('/')}/{name}",
            statuses[name].getLen(),
            statuses[name].isDirectory(),
        )
        for name in sorted(statuses)
        if not name.startswith(("_", "."))
    ]


def list_if_present(spark: SparkSession, folder: str) -> list[Entry]:
    """Like `list_folder`, but return an empty list if the directory does not exist."""
    return list_folder(spark, folder) if exists(spark, folder) else []


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


@lru_cache(maxsize=16)
def _hadoop_path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


@lru_cache(maxsize=64)
def _get_file_system(spark: SparkSession, root: str) -> JavaObject:
    file_system = _hadoop_path_class(spark)(root).getFileSystem(
        spark._jsc.hadoopConfiguration()
    )
    # Bypass local checksums: they are separate files, which a concurrent reader could see out of sync with the data.
    return (
        file_system.getRawFileSystem()
        if file_system.getUri().getScheme() == "file"
        else file_system
    )
