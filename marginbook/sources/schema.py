"""Column resolution and schema validation. These helpers only inspect schemas and never read rows."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    StructType,
)

from marginbook import settings
from marginbook.business_rules import BusinessRules
from marginbook.functions.literals import quoted

# Identifiers may have a numeric type, but summing them is meaningless, so they are not measures.
IDENTIFIER_COLUMNS = (
    "period",
    "tax_id",
    "merchant_code",
    "sponsored_code",
    "mcc",
    "document_number",
    "document_type",
)

MISSING = "MISSING"
NOT_NUMERIC = "NOT_NUMERIC"

# Column metadata key that records which scanned files are missing the measure.
MISSING_IN_METADATA_KEY = "lacking_in"


class SchemaError(ValueError):
    """Raised when a table does not have the columns or types that a job requires."""


@dataclass(frozen=True)
class MeasureResolution:
    """The columns matched by the requested names, and the reason for each name that could not be resolved."""

    columns: list[str]
    unresolved: dict[str, str]


def find_measures(schema: StructType) -> list[str]:
    """Return the names of all numeric, non-identifier columns in schema order."""
    measures = [
        f.name
        for f in schema
        if isinstance(f.dataType, NumericType)
        and f.name.lower() not in IDENTIFIER_COLUMNS
    ]
    if not measures:
        raise SchemaError(f"no measure among the columns {schema.names}")
    return measures


def get_measure_metadata(
    schema: StructType, measures: Iterable[str]
) -> list[tuple[str, int, str]]:
    """Return the name, 1-based ordinal position in the schema, and data type of each measure."""
    requested = set(measures)
    fields = enumerate(schema, start=1)
    return [
        (field.name, ordinal, field.dataType.simpleString())
        for ordinal, field in fields
        if field.name in requested
    ]


def require_measures(schema: StructType, names: Sequence[str]) -> None:
    """Raise ``SchemaError`` unless every name is a numeric column that is not flagged as missing from any file."""
    metadata = {
        field.name: field.metadata
        for field in schema
        if isinstance(field.dataType, NumericType)
    }
    if invalid := [name for name in names if name not in metadata]:
        raise SchemaError(f"measures missing or not numeric: {', '.join(invalid)}")
    if missing := {
        name: metadata[name][MISSING_IN_METADATA_KEY]
        for name in names
        if MISSING_IN_METADATA_KEY in metadata[name]
    }:
        raise SchemaError(format_missing_measures(missing))


def require_measures_unless_absent(
    columns: Iterable[str], measures: Iterable[str], rules: BusinessRules
) -> None:
    """Raise ``SchemaError`` if a measure is missing from ``columns`` and the rules do not declare it absent."""
    if missing := [
        name for name in set(measures).difference(columns) if not rules.may_lack(name)
    ]:
        raise SchemaError(
            format_missing_measures(dict.fromkeys(missing, "the whole table"))
        )


def format_missing_measures(location_by_measure: Mapping[str, str]) -> str:
    """Build an error message that lists the missing measures, grouped by location."""
    measures_by_location = defaultdict(list)
    for name in sorted(location_by_measure):
        measures_by_location[location_by_measure[name]].append(name)
    details = "; ".join(
        f"{', '.join(names)} in {location}"
        for location, names in measures_by_location.items()
    )
    return (
        f"measures missing: {details}; or else list them in {settings.ABSENT_MEASURES}"
    )


def require_columns(
    table: str, schema: StructType, expected: Iterable[StructField]
) -> None:
    """Raise ``SchemaError`` listing every expected column that is missing or has the wrong type.

    Precision and scale are ignored when comparing decimal types.
    """
    actual_types = {field.name: field.dataType.simpleString() for field in schema}
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name, "").partition("(")[0]
        != field.dataType.simpleString().partition("(")[0]
    ]
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")


def exact_sql(field: StructField) -> str:
    """Return SQL for a measure as an exact numeric. Floats round to six decimals; NaN and overflow (1e14) give null."""
    if isinstance(field.dataType, DoubleType | FloatType):
        return f"try_cast({quoted(field.name)} AS decimal(20,6))"
    return quoted(field.name)


def exact_columns(schema: StructType, measures: Sequence[str]) -> list[Column]:
    """Validate the given measures and return them as exact numeric columns."""
    require_measures(schema, measures)
    return [expr(exact_sql(schema[name])) for name in measures]


def normalize_name(name: str) -> str:
    """Lowercase a name and remove whitespace, underscores and hyphens."""
    return re.sub(r"[\s_-]", "", name).lower()


def resolve_measures(schema: StructType, requested: Sequence[str]) -> MeasureResolution:
    """Resolve the requested names to numeric columns by normalized name, selecting every column that matches."""
    fields_by_normalized_name = defaultdict(list)
    for field in schema:
        fields_by_normalized_name[normalize_name(field.name)].append(field)

    selected, unresolved = set(), {}
    for name in requested:
        candidates = fields_by_normalized_name[normalize_name(name)]
        numeric_columns = [
            field.name
            for field in candidates
            if isinstance(field.dataType, NumericType)
        ]
        selected.update(numeric_columns)
        if not numeric_columns:
            unresolved[name] = NOT_NUMERIC if candidates else MISSING
    return MeasureResolution(
        [name for name in schema.names if name in selected], unresolved
    )


def match_names(
    columns: Sequence[str], targets: Iterable[str], renames: Mapping[str, str]
) -> dict[str, str]:
    """Map each column to a target name: apply explicit renames, then try an exact match, then a normalized match.

    Returns a mapping from target name to source column. Raises ``SchemaError`` if a column is unmatched or ambiguous,
    or if two columns map to the same target.
    """
    targets_by_normalized_name = defaultdict(set)
    for target in targets:
        targets_by_normalized_name[normalize_name(target)].add(target)

    mapping, unmatched = {}, []
    for column in columns:
        name = renames.get(column, column)
        matches = targets_by_normalized_name[normalize_name(name)]
        candidates = {name} if name in matches else matches
        if len(candidates) == 1:
            (mapping[column],) = candidates
        else:
            unmatched.append(column)
    if unmatched:
        raise SchemaError(
            f"columns without a counterpart, or with several: {', '.join(unmatched)}"
        )

    target_counts = Counter(mapping.values())
    if collisions := [
        f"{column} -> {target}"
        for column, target in mapping.items()
        if target_counts[target] > 1
    ]:
        raise SchemaError(f"columns that share a target name: {', '.join(collisions)}")
    return {target: column for column, target in mapping.items()}
