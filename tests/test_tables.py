"""Tests for input schema validation and for reading tables from a catalog instead of a directory."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marginbook.plans.pnl.sections import consolidated_kpis
from marginbook.sources import layout
from marginbook.sources.schema import SchemaError
from marginbook.sources.tables import Tables
from marginbook.streaming.dashboards import stream_load_monitor
from tests.agreement import assert_tables_equal, to_tuples


@pytest.fixture(scope="module")
def warehouse(spark, samples, tmp_path_factory) -> str:
    """Register the smallest sample as external tables in a catalog schema, with detail partitioned by period."""
    sample_dir = samples / "sf0.001"
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    spark.sql(f"CREATE SCHEMA finance LOCATION '{warehouse_dir}'")
    for name in (layout.SEGMENTS, layout.ACCOUNT_LINES, layout.ACCOUNT_TERMS):
        pq.write_to_dataset(
            pq.read_table(sample_dir / f"{name}.parquet"), warehouse_dir / name
        )
        spark.catalog.createTable(f"finance.{name}", str(warehouse_dir / name))
    pq.write_to_dataset(
        pq.read_table(sample_dir / f"{layout.DETAIL}.parquet"),
        warehouse_dir / layout.DETAIL,
        ["period"],
    )
    spark.catalog.createTable(
        f"finance.{layout.DETAIL}", str(warehouse_dir / layout.DETAIL)
    )
    spark.catalog.recoverPartitions(f"finance.{layout.DETAIL}")
    return "catalog:finance"


def test_catalog_and_directory_sources_give_same_result(spark, samples, warehouse):
    assert_tables_equal(
        consolidated_kpis(spark, warehouse),
        consolidated_kpis(spark, str(samples / "sf0.001")),
    )


def test_reads_partition_column_from_catalog(spark, warehouse):
    tables = Tables(spark, warehouse)
    assert [
        tables.partition_column(name) for name in (layout.DETAIL, layout.SEGMENTS)
    ] == ["period", None]


def test_stream_rejects_catalog_source(spark, warehouse):
    with pytest.raises(ValueError, match="needs a folder"):
        stream_load_monitor(spark, warehouse)


def cast_stored_column(data_dir: str, column: str, data_type: pa.DataType) -> str:
    path = f"{data_dir}/{layout.DETAIL}.parquet/part-000.parquet"
    table = pq.read_table(path)
    pq.write_table(
        table.drop_columns(column).append_column(column, table[column].cast(data_type)),
        path,
    )
    return data_dir


def test_accepts_amounts_with_different_decimal_precision(spark, tables):
    data_dir = cast_stored_column(
        tables(detail=[{"volume": 5, "txns": 2}]), "volume", pa.decimal128(19, 4)
    )
    assert to_tuples(
        consolidated_kpis(spark, data_dir).select(
            "volume_consolidated", "txns_consolidated"
        )
    ) == [(5, 2)]


def test_rejects_known_measure_with_string_type(spark, tables):
    data_dir = cast_stored_column(
        tables(detail=[{"bad_debt": 5}]), "bad_debt", pa.string()
    )
    with pytest.raises(SchemaError, match="not numeric: bad_debt"):
        consolidated_kpis(spark, data_dir)
