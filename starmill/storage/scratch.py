"""Scratch directories and intermediate tables on storage shared by all executors.

Each application gets its own directory under ``spark.checkpoint.dir``. Intermediate tables
written there survive executor loss. Only the application's own directory is deleted when the
application exits.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starmill.storage import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str | None], str] = {}
_run_folders_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)
_shuffle_cleanup_ref_counts: WeakKeyDictionary[SparkSession, int] = WeakKeyDictionary()
_shuffle_cleanup_lock = threading.Lock()


def _fallback_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach."
    )


def _get_or_create_run_folder(spark: SparkSession) -> str:
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _run_folders_lock:
        if cache_key not in _run_folders:
            root = checkpoint_dir or _fallback_root(spark)
            _run_folders[cache_key] = files.create_temporary_folder(spark, root)
        return _run_folders[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up with the enclosing ``scratch_scope`` or the application."""
    return f"{_scope.get() or _get_or_create_run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scope's intermediate tables on exit so long-running jobs don't accumulate them."""
    with files.scoped_folder(spark, _get_or_create_run_folder(spark)) as scratch_dir:
        token = _scope.set(scratch_dir)
        try:
            yield
        finally:
            _scope.reset(token)


@contextmanager
def _shuffle_cleanup_scope(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each job, unless the session already configures it.

    Otherwise shuffle files remain until garbage collection, and a long job can fill the disks.
    """
    with _shuffle_cleanup_lock:
        manages_config = (
            spark in _shuffle_cleanup_ref_counts
            or spark.conf.get(_SHUFFLE_CLEANUP, None) is None
        )
        if manages_config:
            _shuffle_cleanup_ref_counts[spark] = (
                _shuffle_cleanup_ref_counts.get(spark, 0) + 1
            )
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            if manages_config:
                _shuffle_cleanup_ref_counts[spark] -= 1
                if not _shuffle_cleanup_ref_counts[spark]:
                    del _shuffle_cleanup_ref_counts[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    Besides truncating lineage, this gives the planner accurate size statistics and enables column
    pruning downstream, neither of which a plain checkpoint does. ``compression`` overrides the
    session's Parquet codec.
    """
    spark = rows.sparkSession
    scratch_dir, cleanup = files.create_removable_folder(
        spark, _scope.get() or _get_or_create_run_folder(spark)
    )
    with _shuffle_cleanup_scope(spark):
        rows.write.parquet(f"{scratch_dir}/table", compression=compression)
    table = spark.read.schema(rows.schema).parquet(f"{scratch_dir}/table")
    _cleanup_callbacks[table] = cleanup
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables from ``materialize`` that are no longer needed. Ignores other DataFrames."""
    for table in tables:
        if cleanup := _cleanup_callbacks.pop(table, None):
            cleanup()
