"""Schema validation and merging, so that a directory of files has one consistent schema like a warehouse view."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StructField,
    StructType,
)

from marginbook.business_rules import BusinessRules
from marginbook.functions.literals import quoted
from marginbook.sources.footers import Layout, parse_partition_values
from marginbook.sources.layout import FEED_SCHEMAS, REQUIRED_COLUMNS
from marginbook.sources.schema import (
    MISSING_IN_METADATA_KEY,
    SchemaError,
    format_missing_measures,
    find_measures,
    require_columns,
)

# Spark can widen each type on read to any later type in the same chain.
_TYPE_WIDENING_CHAINS = (
    [ByteType(), ShortType(), IntegerType(), LongType()],
    [FloatType(), DoubleType()],
)
_MAX_DECIMAL_PRECISION = 38


def normalize_column_case(table: str, layouts: Sequence[Layout]) -> list[Layout]:
    """Normalize column name casing across layouts, using the declared name or else the first one seen."""
    declared_fields = [*FEED_SCHEMAS.get(table, ()), *REQUIRED_COLUMNS[table]]
    canonical_names = {field.name.lower(): field.name for field in declared_fields}

    def normalize_layout(layout: Layout) -> Layout:
        columns = {
            canonical_names.setdefault(name.lower(), name): dtype
            for name, dtype in layout.columns.items()
        }
        if len(columns) < len(layout.columns):
            raise SchemaError(
                f"table {table} in {_describe_files([layout])}: columns differ only in case"
            )
        return Layout(columns, layout.files)

    return list(map(normalize_layout, layouts))


def validate_layouts(table: str, layouts: Sequence[Layout]) -> None:
    """Raise ``SchemaError`` unless every file has the required columns and any declared measures in it are numeric."""
    measures = find_measures(FEED_SCHEMAS[table]) if table in FEED_SCHEMAS else []
    for layout in layouts:
        location, partition_values = (
            f"{table} in {_describe_files([layout])}",
            parse_partition_values(min(layout.files)),
        )
        file_schema = StructType(
            [StructField(name, dtype) for name, dtype in layout.columns.items()]
        )
        require_columns(
            location,
            file_schema,
            [
                field
                for field in REQUIRED_COLUMNS[table]
                if field.name not in partition_values
            ],
        )
        present_measures = filter(layout.columns.get, measures)
        if non_numeric := [
            name
            for name in present_measures
            if not isinstance(layout.columns[name], NumericType)
        ]:
            raise SchemaError(
                f"table {location}: measures not numeric: {', '.join(non_numeric)}"
            )


def merge_schemas(layouts: Sequence[Layout], inferred_schema: StructType) -> StructType:
    """Return the union of all layouts' columns, each widened to a common type, followed by the partition columns."""
    partition_values = parse_partition_values(min(layouts[0].files))
    inferred = {field.name: field for field in inferred_schema}
    fields = []
    for name in dict.fromkeys(
        name
        for layout in layouts
        for name in layout.columns
        if name not in partition_values
    ):
        dtype = _find_common_type(
            name, [layout for layout in layouts if name in layout.columns]
        )
        fields.append(
            inferred[name]
            if name in inferred and inferred[name].dataType == dtype
            else StructField(name, dtype)
        )
    return StructType(
        fields + [field for field in inferred_schema if field.name in partition_values]
    )


def find_missing_measures(
    layouts: Sequence[Layout], measures: Iterable[str], rules: BusinessRules
) -> dict[str, str]:
    """Map each measure that is missing from some files, and not declared absent, to a description of those files."""
    missing_in = {
        name: [layout for layout in layouts if name not in layout.columns]
        for name in measures
    }
    return {
        name: _describe_files(affected)
        for name, affected in missing_in.items()
        if affected and not rules.may_lack(name)
    }


def mark_incomplete_measures(
    df: DataFrame, missing_measures: dict[str, str]
) -> DataFrame:
    """Replace measures that are missing from some files with error expressions, so only jobs that use them fail.

    Operators detect these columns at planning time through their metadata. Any other use raises on the first row.
    """
    error_columns = {
        name: raise_error(format_missing_measures({name: files}))
        .cast(df.schema[name].dataType)
        .alias(name, metadata={MISSING_IN_METADATA_KEY: files})
        for name, files in missing_measures.items()
    }
    return df.select(*[error_columns.get(name, quoted(name)) for name in df.columns])


def _find_common_type(name: str, layouts: Sequence[Layout]) -> DataType:
    layout_by_type = {layout.columns[name]: layout for layout in layouts}
    if len(layout_by_type) == 1:
        return next(iter(layout_by_type))
    if all(isinstance(dtype, DecimalType) for dtype in layout_by_type):
        scale = max(dtype.scale for dtype in layout_by_type)
        if (
            precision := scale
            + max(dtype.precision - dtype.scale for dtype in layout_by_type)
        ) <= _MAX_DECIMAL_PRECISION:
            return DecimalType(precision, scale)
    for chain in _TYPE_WIDENING_CHAINS:
        if set(layout_by_type) <= set(chain):
            return max(layout_by_type, key=chain.index)
    conflict = " and ".join(
        f"{dtype.simpleString()} in {_describe_files([layout])}"
        for dtype, layout in layout_by_type.items()
    )
    raise SchemaError(f"column {name} is {conflict}")


def _describe_files(layouts: Sequence[Layout]) -> str:
    remaining_count = sum(len(layout.files) for layout in layouts) - 1
    return next(iter(layouts[0].files)) + (
        f" and {remaining_count} more" if remaining_count else ""
    )
