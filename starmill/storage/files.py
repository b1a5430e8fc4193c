"""Hadoop FileSystem helpers that work with local, HDFS and object store paths."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and directories that match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def claim_folder(spark: SparkSession, path: str, marker: str) -> bool:
    """Atomically create a directory containing an empty marker file.

    Return False if another writer created it first. A rename never replaces a non-empty directory,
    so only one concurrent writer can place its marker directly under ``path``.
    """
    staging_dir, file_system, hadoop_path = _create_unique_folder(
        spark, path.rpartition("/")[0]
    )
    write_bytes(spark, f"{staging_dir}/{marker}", b"")
    file_system.rename(hadoop_path, _resolve(spark, path)[1])
    return file_system.exists(_resolve(spark, f"{path}/{marker}")[1])


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed. Fails if the file exists."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every node."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique directory under ``parent`` that is deleted when the application exits."""
    path, file_system, hadoop_path = _create_unique_folder(spark, parent)
    file_system.deleteOnExit(hadoop_path)
    return path


def create_removable_folder(
    spark: SparkSession, parent: str
) -> tuple[str, Callable[[], object]]:
    """Create a unique directory under ``parent`` and return its path and a cleanup callback."""
    path, file_system, hadoop_path = _create_unique_folder(spark, parent)
    return path, lambda: file_system.delete(hadoop_path, True)


@contextmanager
def scoped_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique directory under ``parent`` that is deleted when the context exits."""
    path, cleanup = create_removable_folder(spark, parent)
    try:
        yield path
    finally:
        cleanup()


def _create_unique_folder(spark: SparkSession, parent: str):
    path = f"{parent.rstrip('/')}/starmill-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    return path, file_system, hadoop_path
