"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from marginbook.sources.layout import REQUIRED_COLUMNS
from marginbook.specifications import shared_definitions


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in REQUIRED_COLUMNS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                file_pattern = f"{path}/**/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(sql))


def query_with_shared_definitions(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a query prefixed with the specifications' shared SQL definitions and return its rows."""
    return to_tuples(run_sql(data_dir, shared_definitions() + sql))


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Convert rows to tuples, with timestamps as timezone-naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a relative tolerance of 1e-9."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    float_mask = [pa.types.is_floating(field.type) for field in actual.schema]

    def get_non_float_values(row: tuple) -> tuple:
        return tuple(
            value
            for value, is_float in zip(row, float_mask, strict=True)
            if not is_float
        )

    actual_rows = to_tuples(actual)
    expected_rows = to_tuples(expected)
    actual_counts = Counter(map(get_non_float_values, actual_rows))
    expected_counts = Counter(map(get_non_float_values, expected_rows))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"

    if any(float_mask):
        expected_by_key = {get_non_float_values(row): row for row in expected_rows}
        for row in actual_rows:
            for value, expected_value in zip(
                row, expected_by_key[get_non_float_values(row)], strict=True
            ):
                assert value == expected_value or math.isclose(
                    value, expected_value, rel_tol=1e-9, abs_tol=1e-12
                ), (row, expected_value)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_").partition("[")[0])
        for field in table.schema
    ]
