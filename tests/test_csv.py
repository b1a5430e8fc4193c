"""Tests for reading CSV files written by other tools. Malformed records are synthetic."""

import csv
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.sources import csv_records, queries
from starmill.sources.csv_files import (
    MISSING_TOKENS,
    MOVIES_CSV,
    POSITION,
    RATINGS_CSV,
    TAGS_CSV,
    load_csv,
    read_accepted,
    read_csv,
)
from tests.support import assert_rows_equal, collect_tuples, write_data_dir

ID = st.integers(-(2**63), 2**63 - 1)
TEXT = st.text(alphabet='ab ,"\\\n#é🎬', max_size=6)


def write(path, text):
    path.write_bytes(text.encode())
    return str(path)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(st.tuples(ID, TEXT, TEXT), min_size=60, max_size=99),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    line_end=st.sampled_from(["\n", "\r\n"]),
)
def test_catalog_round_trip_preserves_rows_and_order(
    spark, tmp_path_factory, rows, quoting, line_end
):
    path = tmp_path_factory.mktemp("export") / "movies.csv"
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, quoting=quoting, lineterminator=line_end)
        writer.writerows([MOVIES_CSV.header.split(","), *rows])

    df = read_csv(spark, str(path), MOVIES_CSV).orderBy(POSITION).drop(POSITION)
    expected = [
        (*(None if v in MISSING_TOKENS else v for v in row), None) for row in rows
    ]
    assert collect_tuples(df) == expected


@pytest.mark.parametrize(
    "header", [RATINGS_CSV.header, '\ufeff"userId","movieId",rating,timestamp']
)
def test_ratings_are_typed_and_rejected_records_keep_raw_text(spark, tmp_path, header):
    malformed = ["1,2,3", "1,2,4f,4", '"1",2,four,4', "99999999999999999999,2,3,4"]
    lines = [header, "1,2,3.5,4", "", 'NA,"2",NaN,null', *malformed, "1,2,3.5,4"]
    path = write(tmp_path / "ratings.csv", "\r\n".join(lines))
    result = load_csv(spark, path, RATINGS_CSV, str(tmp_path / "load"))

    assert [dtype for _, dtype in result.accepted.dtypes] == [
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
    assert_rows_equal(
        result.accepted, [(1, 2, 3.5, 4), (1, 2, 3.5, 4), (None, 2, None, None)]
    )
    assert_rows_equal(result.rejected, [(text,) for text in malformed])


def test_column_pruning_does_not_affect_record_validation(spark, tmp_path):
    path = write(
        tmp_path / "movies.csv", f"{MOVIES_CSV.header}\n1,a,b\n2,short\n3,a,b,c\n"
    )
    assert_rows_equal(read_accepted(spark, path, MOVIES_CSV).select("movie_id"), [(1,)])
    rejected = read_csv(spark, path, MOVIES_CSV).select("rejected_text").dropna()
    assert_rows_equal(rejected, [("2,short",), ("3,a,b,c",)])


def test_positions_are_ordered_by_file_name_not_size(spark, tmp_path):
    write(tmp_path / "a.csv", f"{MOVIES_CSV.header}\n1,x,y\n")
    write(tmp_path / "b.csv", f"{MOVIES_CSV.header}\n2,{'long' * 100},y\n3,x,y\n")
    df = read_csv(spark, str(tmp_path), MOVIES_CSV)
    assert collect_tuples(df.orderBy(POSITION).select("movie_id")) == [(1,), (2,), (3,)]


@pytest.mark.parametrize("layout", [RATINGS_CSV, MOVIES_CSV])
def test_reordered_columns_raise_header_error(spark, tmp_path, layout):
    header = ",".join(reversed(layout.header.split(",")))
    path = write(
        tmp_path / "export.csv", f"{header}\n{','.join('1' * len(layout.fields))}\n"
    )
    with pytest.raises(Exception, match="header"):
        read_csv(spark, path, layout).collect()


UNCLOSED_QUOTE_RECORDS = [
    '0,"Unclosed,Drama',
    *(f"{n},Film {n},War" for n in range(1_000)),
    '9,"A, B",',
]
MALFORMED_RATING_RECORD = '1,2,"x\n7,8,4.0,9\ny",5'


def load_records(spark, data_dir, source, layout, name, records):
    """Load records from a CSV file or an archive table and return accepted and rejected rows."""
    lines = [layout.header, *records]
    if source == "archive":
        archive = [
            (line_number, "file.csv", line) for line_number, line in enumerate(lines)
        ]
        job = getattr(queries, f"csv_{name}")
        return collect_tuples(
            job(spark, write_data_dir(data_dir, **{f"{name}_csv": archive}))
        )
    result = load_csv(
        spark,
        write(data_dir / "file.csv", "\n".join(lines)),
        layout,
        f"{data_dir}/load",
    )
    df = result.accepted.select(*layout.columns).unionByName(result.rejected, True)
    return collect_tuples(df)


@pytest.mark.parametrize("source", ["file", "archive"])
def test_unclosed_quote_rejects_only_affected_record(spark, tmp_path, source):
    rows = load_records(
        spark, tmp_path, source, MOVIES_CSV, "movies", UNCLOSED_QUOTE_RECORDS
    )
    assert [row[-1] for row in rows if row[-1]] == UNCLOSED_QUOTE_RECORDS[:1]
    assert len(rows) == 1_002 and (9, "A, B", None, None) in rows


@pytest.mark.parametrize("source", ["file", "archive"])
def test_multiline_rating_is_rejected_as_single_record(spark, tmp_path, source):
    rows = load_records(
        spark,
        tmp_path,
        source,
        RATINGS_CSV,
        "ratings",
        [MALFORMED_RATING_RECORD, "3,4,5,6"],
    )
    assert_rows_equal(
        rows, [(None, None, None, None, MALFORMED_RATING_RECORD), (3, 4, 5.0, 6, None)]
    )


@pytest.mark.parametrize(
    ("split_bytes", "record_lines", "one_task_bytes"),
    [(150, 10_000, 0), (2_000, 12, 0), (150, 10_000, 2**21)],
)
def test_parsing_is_independent_of_split_boundaries(
    spark, tmp_path, monkeypatch, split_bytes, record_lines, one_task_bytes
):
    monkeypatch.setattr(csv_records, "ONE_TASK_BYTES", one_task_bytes)
    monkeypatch.setattr(csv_records, "MAX_RECORD_LINES", record_lines)
    rng = random.Random(1)
    tags = [
        "".join(rng.choices('a,"\n\n\r\0', k=rng.randint(1, 9))) for _ in range(300)
    ]
    rows = [
        (n, 1, tag, 2)
        for n, tag in enumerate([*tags, *["plain"] * 200, "long\n" * 9, *tags])
    ]
    with open(tmp_path / "tags.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([TAGS_CSV.header.split(","), *rows])

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    assert session.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
    assert_rows_equal(
        read_csv(session, str(tmp_path), TAGS_CSV), [(*row, None) for row in rows]
    )
