"""Helpers shared by the tests."""

import math
import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from starmill.schemas import TABLES

NAN = float("nan")
DAY = 86_400
BIG_ID = 5_000_000_001

_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}


def get_data_dir(scale_factor: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def make_arrow_table(name: str, rows) -> pa.Table:
    fields = [field.split() for field in TABLES[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, name: str, rows) -> DataFrame:
    """Create a DataFrame from rows using the declared schema of the named table."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_data_dir(data_dir, **tables) -> str:
    """Write all tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = f"{data_dir}/{name}.parquet"
            if os.path.exists(path):
                file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(statement).to_arrow_table()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    data = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in data.columns)))


def assert_rows_equal(actual, expected) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point rounding error."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Return the physical plan of an executed DataFrame without the AQE initial plan sections."""
    plan_lines, initial_plan_depth = [], None
    for line in get_physical_plan(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if "== Initial Plan ==" in line and initial_plan_depth is None:
            initial_plan_depth = depth
        elif initial_plan_depth is None or depth < initial_plan_depth:
            initial_plan_depth = None
            plan_lines.append(line)
    return "\n".join(plan_lines)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def _sort_key(row):
    exact_values = [None if isinstance(value, float) else value for value in row]
    rounded_floats = [
        round(value, 7) + 0.0 for value in row if isinstance(value, float)
    ]
    return repr(exact_values), [value is None for value in row], repr(rounded_floats)
