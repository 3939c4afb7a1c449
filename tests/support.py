"""Shared test helpers."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rxreach.operators.joins import create_local_table
from rxreach.queries.sql_parts import (
    ACCEPTED_LINES,
    WORKING_SELECT_LIST,
    cleaned_extract_sql,
)
from rxreach.schemas import TABLE_SCHEMAS

CLEANED_LINES_SQL = (
    f"SELECT line_id, {WORKING_SELECT_LIST} FROM {cleaned_extract_sql(ACCEPTED_LINES)}"
)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def run_sql(sql, data_dir):
    """Run a DuckDB query on the tables in ``data_dir`` and return its (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types, strict=True)), result.fetchall()


def _to_tuples(rows):
    return [tuple(row) for row in (rows if isinstance(rows, list) else rows.collect())]


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected, ordered=False):
    """Assert that two DataFrames or lists of rows match within floating-point tolerance."""
    actual = _to_tuples(actual)
    expected = _to_tuples(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected, strict=True):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} instead of {right}"


def assert_matches_sql(df, sql, data_dir, ordered=False):
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(df, expected_rows, ordered)


def create_table_df(spark, name, rows):
    """Create a DataFrame from dicts using the named table's schema. Missing columns are null."""
    return create_local_table(
        spark,
        [[row.get(column) for column in TABLE_SCHEMAS[name].names] for row in rows],
        TABLE_SCHEMAS[name],
    )


def write_rows(path, name, rows):
    """Write dicts to a single Parquet file using the named table's schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema=to_arrow_schema(TABLE_SCHEMAS[name])), path
    )


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
