"""A versioned Parquet table with atomic commits and optimistic concurrency control.

Each write goes to a new directory and is committed by an empty marker file that names it.
Readers never see a partial write, and a failed job leaves only an unreferenced directory.
Nothing is overwritten or deleted. Each version number can be claimed only once, so a write fails
if another write has committed since it started.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmill.storage import files

Merge = Callable[[Sequence[DataFrame]], DataFrame]

MAX_GROWTH = 4


class ConcurrentWriteError(RuntimeError):
    """A write was not committed because another writer modified the table concurrently."""


class Commit(NamedTuple):
    """A commit log entry that retains the table's oldest ``keeps`` parts and appends ``part``.

    The marker file name is the version number followed by these fields, separated by dots.
    """

    keeps: int
    part: str
    label: str


class VersionedTable:
    """A table consisting of its latest full replacement and the parts appended since.

    ``merge`` combines consecutive parts, oldest first, at read time (merge-on-read), so the cost
    of an append depends only on the new part. To keep reads cheap, the newest parts are compacted
    into one when there are more than ``max_parts``, or when the total size exceeds ``MAX_GROWTH``
    times that of the largest part. A large old part is rewritten only once the newer parts add up
    to its size. Without ``merge``, the table is the union of its parts.

    A write may have a label, which acts as an idempotency key. Later writes with the same label
    are skipped, so it is safe to replay a batch or restart a job.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merge: Merge | None = None,
        max_parts: int = 16,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._merge = merge
        self._max_parts = max_parts
        self._commits: list[Commit] = []
        self._schemas: dict[str, StructType] = {}
        self._bytes_of = cache(
            lambda part: files.total_bytes(spark, f"{self.root}/{part}")
        )

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        commits = self._commits
        while True:
            # Markers are immutable, so after the first listing only check for the next version.
            version_glob = f"{len(commits):010d}" if commits else "[0-9]*"
            markers = files.list_names(
                self.spark, f"{self.root}/_commits/{version_glob}/[0-9]*"
            )
            if not markers:
                self._commits = commits
                return list(commits)
            marker_fields = (marker.split(".") for marker in markers)
            commits = commits + [
                Commit(int(num_retained), *rest)
                for _, num_retained, *rest in marker_fields
            ]

    def version(self) -> int:
        """Return the current version, which is the number of commits."""
        return len(self.commits())

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.commits())

    def has_label(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"Labels may hold only letters, digits, _ and -: {label!r}"
            )
        return bool(label) and any(commit.label == label for commit in self.commits())

    def live_parts(self) -> list[str]:
        """Return the parts in the current snapshot, oldest first."""
        parts = []
        for commit in self.commits():
            parts[commit.keeps :] = [commit.part]
        return parts

    def current_folder(self) -> str:
        """Return the current snapshot's immutable directory, for a table that is only replaced."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been saved at {self.root}")
        [part] = self.live_parts()
        return f"{self.root}/{part}"

    def read(self, or_empty: str | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        If the table has no commits, return an empty DataFrame with the schema ``or_empty``, or
        raise ``FileNotFoundError`` if no schema is given.
        """
        parts = self.live_parts()
        if not parts and or_empty:
            return self.spark.createDataFrame([], or_empty).limit(0)
        if not parts:
            raise FileNotFoundError(f"No table has been saved at {self.root}")
        return self._merged(parts)

    def read_parts(self, *parts: str) -> DataFrame:
        """Read the given parts without applying ``merge``."""
        schema = self._schemas.get(parts[-1])
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        rows = reader.parquet(*(f"{self.root}/{part}" for part in parts))
        self._schemas[parts[-1]] = rows.schema
        return rows

    def replace(
        self, rows: DataFrame, label: str = "", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table contents with ``rows`` and return the stored snapshot."""
        if not self.has_label(label):
            base_version = self.version()
            self.replace_by(self.stage(rows, partition_by), label, base_version)
        return self.read()

    def replace_by(self, part: str, label: str, base_version: int) -> None:
        """Replace the table with a staged part. The table must still be at ``base_version``."""
        self._mark(base_version, Commit(0, part, label))

    def replace_with_files(self, write_files: Callable[[str], None]) -> None:
        """Replace the table with the files ``write_files`` creates in the directory it is given."""
        base_version = self.version()
        part = _new_part_name()
        write_files(f"{self.root}/{part}")
        self.replace_by(part, "", base_version)

    def add(self, rows: DataFrame, label: str = "") -> None:
        """Append ``rows`` as a new part."""
        if not self.has_label(label):
            base_version = self.version()
            self.commit(self.stage(rows), label, base_version)

    def add_each(self, rows: DataFrame, label: Column) -> list[str]:
        """Append one part per distinct value of ``label`` and return the sorted labels.

        All parts are written in a single pass over ``rows`` and then committed sequentially.
        """
        prefix = _new_part_name()
        rows.withColumn(prefix, label).write.parquet(
            self.root, mode="append", partitionBy=prefix
        )
        parts = files.list_names(self.spark, f"{self.root}/{prefix}=*")
        labels = [part.removeprefix(f"{prefix}=") for part in parts]
        for part, part_label in zip(parts, labels):
            self._schemas[part] = rows.schema
            self.commit(part, part_label)
        return labels

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write a part that is not visible to readers until committed, and return its name."""
        part = _new_part_name()
        rows.write.parquet(
            f"{self.root}/{part}", partitionBy=list(partition_by) or None
        )
        self._schemas[part] = rows.schema
        return part

    def commit(
        self, part: str, label: str = "", base_version: int | None = None
    ) -> None:
        """Append a staged part. The table must still be at ``base_version``."""
        base_version = self.version() if base_version is None else base_version
        if self.has_label(label):
            return
        existing_parts = self.live_parts()
        self._mark(base_version, Commit(len(existing_parts), part, label))
        if self._merge and existing_parts:
            # If another writer commits first, leave compaction to that writer.
            with suppress(ConcurrentWriteError):
                self._merge_if_due([*existing_parts, part], base_version + 1)

    def unused_paths(self) -> list[str]:
        """Return superseded and uncommitted part directories for a retention job to expire."""
        live_parts = set(self.live_parts())
        parts = files.list_names(self.spark, f"{self.root}/part-*")
        return [f"{self.root}/{part}" for part in parts if part not in live_parts]

    def _merged(self, parts: Sequence[str]) -> DataFrame:
        if self._merge is None or len(parts) == 1:
            return self.read_parts(*parts)
        return self._merge([self.read_parts(part) for part in parts])

    def _merge_if_due(self, parts: Sequence[str], base_version: int) -> None:
        sizes = [self._bytes_of(part) for part in parts]
        if len(parts) <= self._max_parts and sum(sizes) <= MAX_GROWTH * max(sizes):
            return
        num_retained = 0
        while num_retained < len(parts) - 2 and sizes[num_retained] > sum(
            sizes[num_retained + 1 :]
        ):
            num_retained += 1
        self._mark(
            base_version,
            Commit(num_retained, self.stage(self._merged(parts[num_retained:])), ""),
        )

    def _mark(self, base_version: int, commit: Commit) -> None:
        marker = ".".join([f"{base_version:010d}", *map(str, commit)])
        commit_dir = f"{self.root}/_commits/{base_version:010d}"
        if self.version() != base_version or not files.claim_folder(
            self.spark, commit_dir, marker
        ):
            raise ConcurrentWriteError(
                f"{self.root} has changed since version {base_version}; try again"
            )


def _new_part_name() -> str:
    return f"part-{uuid.uuid4().hex}"
