"""Incremental refresh of the published margin table, rebuilding only periods whose detail rows have changed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from marginbook.business import CURRENT_PERIOD, HISTORY_START
from marginbook.functions.periods import add_months
from marginbook.operators import ledger
from marginbook.operators.filters import scan_periods
from marginbook.operators.statement import (
    SEGMENT_KEYS,
    StatementOptions,
    compute_statement_lines,
)
from marginbook.sources.publishing import PublishedTable, sized_by_period
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import output_folder


def pnl_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh and return the table of margins by period, source and segment.

    If the table does not exist, an initial load builds it as of the end of ``last_period``. The ``refreshed`` column
    flags periods rebuilt after that load.
    """
    tables = Tables(spark, data_dir, first_period, last_period)
    target = PublishedTable(spark, output_folder(spark, output_dir, "margins"))
    if not target.exists():
        year, month = divmod(add_months(last_period, 1), 100)
        refresh_margins(
            tables,
            target,
            first_period,
            last_period,
            before=datetime(year, month, 1, tzinfo=UTC),
        )
    refresh_margins(tables, target, first_period, last_period)
    return target.read()


def refresh_margins(
    tables: Tables,
    target: PublishedTable,
    first_period: int,
    last_period: int,
    before: datetime | None = None,
) -> list[int]:
    """Rebuild stale partitions and return their periods. If ``before`` is set, skip rows loaded at or after it.

    Each period's watermark (latest load time) and row count are saved in the same commit as the data. The row count
    also detects rows that arrive out of order or without a load time.
    """
    detail = scan_periods(tables.detail, first_period, last_period)
    if before is not None:
        detail = detail.where(col("loaded_at").isNull() | (col("loaded_at") < before))

    # Cheap to collect: scans two columns and returns one row per period in the range.
    load_stats = (
        detail.groupBy("period")
        .agg(unix_micros(F.max("loaded_at")), F.count("*"))
        .collect()
    )
    source_state = {
        str(period): {"loaded_through": watermark, "rows": count}
        for period, watermark, count in load_stats
    }
    saved_state = target.progress()
    out_of_range = {
        period: stats
        for period, stats in saved_state.items()
        if not first_period <= int(period) <= last_period
    }
    new_state = out_of_range | source_state
    stale_periods = sorted(
        int(period)
        for period in {*new_state, *saved_state}
        if new_state.get(period) != saved_state.get(period)
    )
    if target.exists() and not stale_periods:
        return []

    terms = ledger.build_margin_terms(tables.terms)
    options = StatementOptions(first_period, last_period)
    lines = compute_statement_lines(
        detail.where(col("period").isin(stale_periods)), tables.segments, terms, options
    )
    margins = ledger.margins(
        lines, SEGMENT_KEYS, detail_rows=ledger.row_count()
    ).select(
        *SEGMENT_KEYS,
        "detail_rows",
        "revenue",
        *ledger.MARGINS,
        lit(target.exists()).alias("refreshed")
    )
    target.replace_partitions(
        sized_by_period(margins), covering=stale_periods, progress=new_state
    )
    return stale_periods
