"""Conform the legacy and migrated terminal tables to shared column names and key types."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from marginbook.functions.codes import parse_numeric_key
from marginbook.functions.periods import parse_period
from marginbook.operators.filters import drill_down, scan_periods
from marginbook.sources import layout
from marginbook.sources.schema import SchemaError, find_measures, match_names

MERCHANT_KEYS = ("period", "source", "merchant")
TERMINAL_KEYS = (*MERCHANT_KEYS, "terminal")


@dataclass(frozen=True)
class Systems:
    """The legacy (left) and the migrated (right) table, with the same keys and measure names."""

    left: DataFrame
    right: DataFrame
    paired: Sequence[str]
    left_only: Sequence[str]
    right_only: Sequence[str]

    @property
    def one_sided(self) -> list[str]:
        """Measures present in only one system. They count as 0 in the other, so their differences are expected."""
        return [*self.left_only, *self.right_only]

    @property
    def measures(self) -> list[str]:
        """All measures of either system."""
        return [*self.paired, *self.one_sided]

    def where(self, condition: Column) -> "Systems":
        """Apply the same filter to both tables."""
        return replace(
            self, left=self.left.where(condition), right=self.right.where(condition)
        )

    def drill_down(self, **keys: object) -> "Systems":
        """Filter both tables to the given key values."""
        return replace(
            self,
            left=drill_down(self.left, **keys),
            right=drill_down(self.right, **keys),
        )


def legacy_keys() -> dict[str, Column]:
    """Return the shared keys as expressions over the legacy table."""
    return {name: col(name) for name in TERMINAL_KEYS} | {
        "merchant": parse_numeric_key("merchant_code")
    }


def migrated_keys() -> dict[str, Column]:
    """Return the shared keys as expressions over the migrated table."""
    return {
        "period": parse_period(col("lake_period")),
        "source": col("lake_source"),
        "merchant": parse_numeric_key("lake_merchant_code"),
        "terminal": col("lake_terminal"),
    }


def conform_schema(
    df: DataFrame, keys: Mapping[str, Column], measures: Mapping[str, str]
) -> DataFrame:
    """Project the given key expressions and source measure columns under their shared names."""
    rename_map = {column: name for name, column in measures.items()}
    renamed_cols = [rename_map.get(column, column) for column in df.columns]
    unused_cols = [
        name for name in renamed_cols if name not in keys and name not in measures
    ]
    return df.toDF(*renamed_cols).withColumns(dict(keys)).drop(*unused_cols)


def conform_legacy(
    legacy: DataFrame,
    target_names: Sequence[str] = layout.TERMINAL_MEASURES,
    renames: Mapping[str, str] = layout.LEGACY_RENAMES,
) -> DataFrame:
    """Conform the legacy table to the shared keys and rename each measure to its matching target name."""
    return conform_schema(
        legacy,
        legacy_keys(),
        match_names(find_measures(legacy.schema), target_names, renames),
    )


def conform_migrated(
    migrated: DataFrame, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Conform a period range of the migrated table to the shared keys and strip the prefix from its measure names.

    The period filter is applied to the raw string column so that the scan can still skip files.
    """
    measures = {
        column.removeprefix(layout.MIGRATED_PREFIX): column
        for column in find_measures(migrated.schema)
    }
    return conform_schema(
        scan_periods(migrated, first, last, "lake_period"), migrated_keys(), measures
    )


def conform_systems(
    legacy: DataFrame,
    migrated: DataFrame,
    first: int | None = None,
    last: int | None = None,
    one_sided: Sequence[str] = layout.LEGACY_ONLY + layout.MIGRATED_ONLY,
) -> Systems:
    """Conform a period range of both tables. Raises if a measure has no counterpart and is not declared one-sided."""
    right = conform_migrated(migrated, first, last)
    right_measures = [name for name in right.columns if name not in TERMINAL_KEYS]
    left = conform_legacy(
        scan_periods(legacy, first, last), [*right_measures, *one_sided]
    )
    left_measures = [name for name in left.columns if name not in TERMINAL_KEYS]

    shared = set(left_measures).intersection(right_measures)
    right_only = [name for name in right_measures if name not in shared]
    if undeclared := [name for name in right_only if name not in one_sided]:
        raise SchemaError(
            f"migrated measures without a counterpart: {', '.join(undeclared)}"
        )
    return Systems(
        left,
        right,
        paired=[name for name in right_measures if name in shared],
        left_only=[name for name in left_measures if name not in shared],
        right_only=right_only,
    )
