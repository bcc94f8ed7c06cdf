"""Builders for test input tables. All codes, names and corrupted values here are synthetic."""

import random
import shutil
from collections.abc import Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from fnmatch import fnmatchcase
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marginbook.sources import layout

DEFAULT_ROWS = {
    layout.DETAIL: {
        "period": 202608,
        "source": "CORE",
        "merchant_code": "1",
        "tax_id": "10",
        "product": "BS",
        "subproduct": "BP",
        "service": "ACQUIRING",
    },
    layout.SEGMENTS: {"source_flag": "N"},
    layout.CATALOG: {},
    layout.LEGACY: {
        "period": 202608,
        "source": "CORE",
        "merchant_code": "1",
        "terminal": "01",
    },
    layout.MIGRATED: {
        "lake_period": "202608",
        "lake_source": "CORE",
        "lake_merchant_code": "1",
        "lake_terminal": "01",
    },
}

EDGE_CASE_CODES = [
    None,
    "",
    " ",
    "+700001002",
    "-5",
    "0",
    "\t700001003",
    "700001003\n",
    "7 0",
    "1.5",
    "1e3",
    "７７",
    "9" * 19,
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "-",
    "core",
    "SUB ",
    "a,b\"c'd\\",
    "é",
    "é",
    "～",
    "\U0001f600",
]
EDGE_CASE_VALUES = {
    "period": [
        None,
        0,
        -1,
        202400,
        202413,
        202599,
        202600,
        202607,
        202608,
        202608,
        202609,
        99999999,
    ],
    "lake_period": [
        None,
        "",
        "2026-08",
        " 202608",
        "202608\n",
        "0202608",
        "202600",
        "000000",
        "２０２６０８",
    ],
    "source": [*EDGE_CASE_STRINGS, "SUB", "PROC"],
    "merchant_code": [
        *EDGE_CASE_CODES,
        " 000700000001 ",
        str(2**63 - 1),
        str(-(2**63)),
    ],
    "sponsored_code": [*EDGE_CASE_CODES, "700001001"],
    "tax_id": [*EDGE_CASE_CODES, "90000000001", " 90000000001", "90000000002"],
    "terminal": [None, "", "1", "0000000001", "0000000001 "],
    "product": [None, "", "0", " 0", "VD", " VD ", "vd", "VL", "VT", "VV", "VD-2"],
    "subproduct": [None, "", "2", " 2", "3", "4", "20", "BP", "PR"],
    "service": [None, "", "LOANS", "TOPUPS", "loans"],
    "mcc": [None, -1, 0],
    "loaded_at": [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2026, 9, 1, tzinfo=UTC),
        datetime(2026, 9, 6, 23, 59, 59, 999999, UTC),
        datetime(2026, 9, 7, tzinfo=UTC),
    ],
    "source_flag": [None, "n", "V", "N"],
    "segment": EDGE_CASE_STRINGS,
    "economic_group": [*EDGE_CASE_STRINGS, "Zelmoq Group", "Zelmoq Group"],
    "joined_on": [None, date(2023, 8, 31), date(2023, 9, 1), date(2030, 1, 1)],
}
EDGE_CASE_DOUBLES = [
    None,
    float("nan"),
    float("inf"),
    -1e14,
    1e300,
    -0.0,
    4e-7,
    -6e-7,
    0.1 + 0.2,
    123456.7890126,
]
EDGE_CASE_AMOUNTS = [
    None,
    *map(
        Decimal,
        [
            "0",
            "0.0001",
            "-0.005",
            "0.01",
            "-1",
            "987654321987.6543",
            "-999999999999.9999",
        ],
    ),
]


def build_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build a table with the required columns plus any used in ``rows``. Omitted values fall back to defaults."""
    required_schema = to_arrow_schema(StructType(layout.REQUIRED_COLUMNS[table_name]))
    declared_schema = to_arrow_schema(layout.FEED_SCHEMAS.get(table_name, StructType()))
    extra_columns = [
        column
        for column in dict.fromkeys(key for row in rows for key in row)
        if column not in required_schema.names
    ]
    extra_types = [
        (
            declared_schema.field(column).type
            if column in declared_schema.names
            else pa.decimal128(18, 4)
        )
        for column in extra_columns
    ]
    schema = pa.schema(
        [*required_schema, *zip(extra_columns, extra_types, strict=True)]
    )

    def coerce_value(column: str, value: object) -> object:
        return (
            Decimal(str(value))
            if value is not None and pa.types.is_decimal(schema.field(column).type)
            else value
        )

    records = [
        {
            column: coerce_value(column, value)
            for column, value in (DEFAULT_ROWS[table_name] | row).items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def build_full_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build a table like :func:`build_table`, but with all declared columns."""
    null_row = dict.fromkeys(layout.FEED_SCHEMAS.get(table_name, StructType()).names)
    return build_table(
        table_name, [null_row | DEFAULT_ROWS[table_name] | row for row in rows]
    )


def without(table: pa.Table, pattern: str) -> pa.Table:
    """Drop the columns whose names match a glob pattern."""
    return table.drop_columns(
        [name for name in table.column_names if fnmatchcase(name, pattern)]
    )


def cast_column(table: pa.Table, column: str, data_type: pa.DataType) -> pa.Table:
    """Cast one column of the table to ``data_type``."""
    return table.set_column(
        table.column_names.index(column), column, table[column].cast(data_type)
    )


def write_tables(
    data_dir: Path,
    sample: Path,
    detail=(),
    segments=(),
    catalog=(),
    legacy=(),
    migrated=(),
) -> str:
    """Write the given rows as tables and copy the sample's chart of accounts.

    Each table is a directory, so more files can be appended later.
    """
    rows_per_table = (detail, segments, catalog, legacy, migrated)
    for table_name, rows in zip(DEFAULT_ROWS, rows_per_table, strict=True):
        add_file(data_dir, table_name, build_table(table_name, rows))
    copy_chart_of_accounts(sample, data_dir)
    return str(data_dir)


def add_file(data_dir: str | Path, table_name: str, table: pa.Table) -> None:
    """Append a Parquet part file to a table's directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def copy_chart_of_accounts(sample: Path, data_dir: Path) -> None:
    """Copy the sample's chart of accounts to ``data_dir``."""
    for table_name in (layout.ACCOUNT_LINES, layout.ACCOUNT_TERMS):
        shutil.copyfile(
            sample / f"{table_name}.parquet", data_dir / f"{table_name}.parquet"
        )


def emptied(sample: Path, data_dir: Path) -> str:
    """Write empty tables with the sample's schemas and copy its chart of accounts."""
    for table_name in DEFAULT_ROWS:
        pq.write_table(
            pq.read_table(sample / f"{table_name}.parquet").slice(0, 0),
            data_dir / f"{table_name}.parquet",
        )
    copy_chart_of_accounts(sample, data_dir)
    return str(data_dir)


def write_dirty_sample(sample: Path, data_dir: Path, seed: int = 1) -> str:
    """Write the sample as three shuffled files per table, adding 50% more rows that are duplicated or corrupted."""
    rng = random.Random(seed)
    for table_name in DEFAULT_ROWS:
        table = pq.read_table(sample / f"{table_name}.parquet")
        rows = table.to_pylist()
        rows += [
            _corrupt_row(row, table.schema, rng)
            for row in rng.choices(rows, k=len(rows) // 2)
        ]
        rows += [dict.fromkeys(table.column_names)] * 2
        rng.shuffle(rows)
        for part in range(3):
            add_file(
                data_dir, table_name, pa.Table.from_pylist(rows[part::3], table.schema)
            )
    copy_chart_of_accounts(sample, data_dir)
    return str(data_dir)


def _corrupt_row(row: dict, schema: pa.Schema, rng: random.Random) -> dict:
    corrupted_row = dict(row)
    nullify_measures = rng.random() < 0.05
    for field in schema if rng.random() < 0.8 else ():
        edge_cases = EDGE_CASE_VALUES.get(field.name) or EDGE_CASE_VALUES.get(
            field.name.removeprefix(layout.MIGRATED_PREFIX)
        )
        if edge_cases:
            if rng.random() < 0.2:
                corrupted_row[field.name] = rng.choice(edge_cases)
        elif nullify_measures:
            corrupted_row[field.name] = None
        elif rng.random() < (0.003 if row[field.name] is None else 0.08):
            corrupted_row[field.name] = rng.choice(_get_edge_case_measures(field.type))
    return corrupted_row


def _get_edge_case_measures(data_type: pa.DataType) -> list:
    if pa.types.is_integer(data_type):
        return [None, 0, -1, 2 ** (data_type.bit_width - 1) - 1]
    return EDGE_CASE_DOUBLES if pa.types.is_floating(data_type) else EDGE_CASE_AMOUNTS
