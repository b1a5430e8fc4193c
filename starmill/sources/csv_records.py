"""Split CSV files into records in parallel, with support for multiline quoted fields.

Files are read as lines, so they remain splittable at any size. A line with an unclosed quoted field
is joined with the following lines, up to the one that validly closes the record. If there is no
such line, it is treated as a single-line record and the following lines are unaffected.

Each task assembles its own records, except near split boundaries, which a record may cross.
These few unresolved lines are shuffled by file and then assembled in the same way.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.arrays import register_pickle_by_value
from starmill.operators.sizing import estimate_size_bytes
from starmill.storage.scratch import materialize

POSITION = "file_position"
MAX_RECORD_LINES = 10_000
ONE_TASK_BYTES = 2**21

_QUOTED_CONTENT = '(?:[^"]|"")*'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|[^",][^,]*|)'
_OPENS_QUOTE = f'^(?:{_FIELD},)*"{_QUOTED_CONTENT}$'
_CONTINUES_QUOTE = f'^{_QUOTED_CONTENT}(?:",(?:{_FIELD},)*"{_QUOTED_CONTENT})?$'
_CLOSES_QUOTE = f'^{_QUOTED_CONTENT}"(?:,{_FIELD})*\r?$'

_POSITION_COLUMNS = ["file_path", "file_block_start", "row"]
_RECORDS_SCHEMA = (
    "file_path string, file_block_start long, row long, text binary, state tinyint"
)
_SETTLED, _UNSETTLED, _ENDS_UNSETTLED_RUN = range(3)


def read_records(spark: SparkSession, paths: list[str], header: str) -> DataFrame:
    """Read each record's ``raw_text`` and sortable position. Files must start with ``header``."""
    split_start = F.col("_metadata.file_block_start")
    split_length = F.col("_metadata.file_block_length")
    raw_lines = spark.read.text(paths, lineSep="\n")
    lines = raw_lines.select(
        "_metadata.file_path",
        split_start,
        F.monotonically_increasing_id().alias("row"),
        F.col("value").cast("binary").alias("text"),
        (split_start + split_length < F.col("_metadata.file_size")).alias(
            "file_goes_on"
        ),
    )
    scan_partition = partial(_scan_splits, header, MAX_RECORD_LINES)
    if estimate_size_bytes(raw_lines) <= ONE_TASK_BYTES:
        # Read a small export in a single task, so no records need merging across splits.
        single_split_columns = {
            "file_block_start": F.lit(0).cast("long"),
            "row": F.monotonically_increasing_id(),
            "file_goes_on": F.lit(False),
        }
        sorted_lines = lines.coalesce(1).sortWithinPartitions(*_POSITION_COLUMNS)
        records = sorted_lines.withColumns(single_split_columns).mapInArrow(
            scan_partition, _RECORDS_SCHEMA
        )
    else:
        scanned = materialize(lines.mapInArrow(scan_partition, _RECORDS_SCHEMA))
        is_resolved = F.col("state") == _SETTLED
        boundary_lines = (
            scanned.filter(~is_resolved)
            .repartition("file_path")
            .sortWithinPartitions(*_POSITION_COLUMNS)
        )
        merged = boundary_lines.mapInArrow(
            partial(_merge_boundary_records, MAX_RECORD_LINES), _RECORDS_SCHEMA
        )
        records = scanned.filter(is_resolved).union(merged)
    return records.select(
        _strip_carriage_return(F.col("text").cast("string")).alias("raw_text"),
        F.struct(*_POSITION_COLUMNS).alias(POSITION),
    )


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _scan_splits(
    header: str, most: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def get_split_key(lines: pa.RecordBatch) -> list:
        return [
            lines[name][0].as_py() for name in (*_POSITION_COLUMNS[:2], "file_goes_on")
        ]

    for (path, split_start, has_next_split), split_batches in groupby(
        _rebatch_by_split(batches), get_split_key
    ):
        may_start_mid_record = split_start > 0
        pending = None
        for batch in split_batches:
            if pending is None and not may_start_mid_record:
                _check_header(batch["text"][0].as_py(), header, path)
            pending = batch if pending is None else pa.concat_batches([pending, batch])
            boundaries = _find_safe_boundaries(
                pending["text"], may_start_mid_record, most
            )
            if len(boundaries):
                yield _mark_unresolved_lines(pending[: boundaries[0]], ends_run=True)
                yield _assemble_records(pending[boundaries[0] : boundaries[-1]], most)
                may_start_mid_record = False
                pending = pending[boundaries[-1] :]
        yield (
            _mark_unresolved_lines(pending, not has_next_split)
            if has_next_split or may_start_mid_record
            else _assemble_records(pending, most)
        )


def _merge_boundary_records(
    most: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, file_batches in groupby(
        _rebatch_by_split(batches), lambda lines: lines["file_path"][0].as_py()
    ):
        pending = []
        for batch in file_batches:
            run_ends = (
                np.flatnonzero(batch["state"].to_numpy() == _ENDS_UNSETTLED_RUN) + 1
            )
            if len(run_ends):
                yield _assemble_records(
                    pa.concat_batches([*pending, batch[: run_ends[0]]]), most
                )
                pending, batch = [], batch[run_ends[0] :]
            pending.append(batch)
        yield _assemble_records(pa.concat_batches(pending), most)


def _rebatch_by_split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each contains rows from a single file split."""
    for batch in batches:
        split_ends = np.union1d(
            *(pc.run_end_encode(batch[name]).run_ends for name in _POSITION_COLUMNS[:2])
        )
        yield from (
            batch[start:end] for start, end in zip([0, *split_ends], split_ends)
        )


def _check_header(line: bytes, header: str, path: str) -> None:
    actual_header = line.decode(errors="replace").replace('"', "").strip()
    if actual_header and actual_header.lower() != header.lower():
        raise ValueError(
            f"The header of {path} is {actual_header[:200]!r} and not {header!r}"
        )


def _find_multiline_spans(lines: pa.Array, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last line indices of candidate multiline records, up to ``most`` lines.

    Index -1 marks a record that starts before ``lines``, and ``len(lines)`` one that ends after.
    """

    def matches_regex(texts: pa.Array, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)

    quoted_indices = np.flatnonzero(
        pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)
    )
    starts = np.append(
        -1, quoted_indices[matches_regex(lines.take(quoted_indices), _OPENS_QUOTE)]
    )
    candidate_ends = quoted_indices[
        ~matches_regex(lines.take(quoted_indices), _CONTINUES_QUOTE)
    ]
    next_end_indices = np.searchsorted(candidate_ends, starts, "right")
    ends = np.append(candidate_ends, len(lines))[next_end_indices]
    closes_record = np.append(
        matches_regex(lines.take(candidate_ends), _CLOSES_QUOTE), True
    )[next_end_indices]
    is_candidate = closes_record & (ends - starts < most)
    return starts[is_candidate], ends[is_candidate]


def _find_safe_boundaries(
    lines: pa.Array, may_start_mid_record: bool, most: int
) -> np.ndarray:
    """Return the line offsets that no record can cross, regardless of the surrounding input."""
    starts, ends = _find_multiline_spans(lines, most)
    span_mask = may_start_mid_record | (starts >= 0)
    open_span_deltas = np.bincount(starts[span_mask] + 1, minlength=len(lines) + 2)
    open_span_deltas -= np.bincount(ends[span_mask] + 1, minlength=len(lines) + 2)
    return np.flatnonzero(open_span_deltas.cumsum()[:-1] == 0)


def _assemble_records(lines: pa.RecordBatch, most: int) -> pa.RecordBatch:
    """Join lines into records. The batch must start and end on record boundaries."""
    is_record_start = np.ones(len(lines) + 1, dtype=bool)
    for start, end in zip(*_find_multiline_spans(lines["text"], most)):
        if start >= 0 and end < len(lines) and is_record_start[start]:
            is_record_start[start + 1 : end + 1] = False
    offsets = np.flatnonzero(is_record_start).astype(np.int32)
    texts = pc.binary_join(pa.ListArray.from_arrays(offsets, lines["text"]), b"\n")
    records = (
        lines.select(_POSITION_COLUMNS).take(offsets[:-1]).append_column("text", texts)
    )
    return records.append_column(
        "state", np.full(len(records), _SETTLED, dtype=np.int8)
    )


def _mark_unresolved_lines(lines: pa.RecordBatch, ends_run: bool) -> pa.RecordBatch:
    states = np.full(len(lines), _UNSETTLED, dtype=np.int8)
    if ends_run:
        states[-1:] = _ENDS_UNSETTLED_RUN
    return lines.select([*_POSITION_COLUMNS, "text"]).append_column("state", states)


register_pickle_by_value(__name__)
