"""Small running aggregates that are fully overwritten after each micro-batch.

No watermarks are used: rows for closed months can arrive at any time and must still be counted. The state stays small
because it grows with the number of dates, not the number of merchants.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_if, year

from marginbook.business import CURRENT_PERIOD, HISTORY_START
from marginbook.functions.amounts import total
from marginbook.functions.codes import parse_numeric_key
from marginbook.functions.periods import date_to_period, to_utc_date
from marginbook.operators import ledger
from marginbook.operators.statement import (
    SEGMENT_KEYS,
    StatementOptions,
    build_segment_postings,
)
from marginbook.sources.layout import DETAIL
from marginbook.sources.publishing import PublishedTable, sized_by_period
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import output_folder
from marginbook.streaming.feeds import (
    DEFAULT_STREAM_OPTIONS,
    FileStreamSource,
    StreamOptions,
    is_batch_published,
    run_streaming_query,
)


def stream_segment_margins(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Incrementally update revenue and margins by period, source and segment as detail files arrive.

    Each batch is posted like a statement, so skewed merchants are detected per batch, then added to the stored totals.
    """
    tables = Tables(spark, data_dir, first_period, last_period)
    output_dir = output_folder(spark, options.output_dir, "segment_margins")
    margins_table = PublishedTable(
        spark, f"{output_dir}/margins", keep_replaced=options.keep_replaced
    )
    terms = ledger.build_margin_terms(tables.terms)
    metric_columns = ["detail_rows", "revenue", *ledger.MARGINS]

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_published(margins_table, batch_id):
            return
        postings_df = build_segment_postings(
            batch_df,
            tables.segments,
            terms,
            StatementOptions(first_period, last_period),
        )
        margins_df = ledger.margins(
            ledger.sum_lines(postings_df, SEGMENT_KEYS),
            SEGMENT_KEYS,
            detail_rows=ledger.row_count(),
        )
        totals_df = margins_df.select(*SEGMENT_KEYS, *metric_columns)
        if margins_table.exists():
            totals_df = (
                totals_df.union(margins_table.read())
                .groupBy(*SEGMENT_KEYS)
                .sum(*metric_columns)
                .toDF(*totals_df.columns)
            )
        margins_table.replace_all(
            sized_by_period(totals_df), progress={"batch": batch_id}
        )

    source = FileStreamSource(tables, DETAIL, options, [term.measure for term in terms])
    run_streaming_query(
        [source], source.rows, "append", publish_batch, output_dir, options
    )
    return margins_table.read()


def stream_load_monitor(
    spark: SparkSession, data_dir: str, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Track load metrics per UTC load day and source.

    Counts all rows, backdated rows (for periods before the previous month) and rows with unparseable merchant codes.
    """
    output_dir = output_folder(spark, options.output_dir, "load_monitor")
    loads_table = PublishedTable(
        spark, f"{output_dir}/loads", "load_year", keep_replaced=options.keep_replaced
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitioned_df = batch_df.withColumn("load_year", year("load_day")).repartition(
            "load_year"
        )
        loads_table.replace_all(partitioned_df, progress={"batch": batch_id})

    expected_period = date_to_period(add_months("load_day", -1))
    source = FileStreamSource(Tables(spark, data_dir), DETAIL, options, ["volume"])
    load_metrics_df = (
        source.rows.where(col("loaded_at").isNotNull())
        .withColumn("load_day", to_utc_date(col("loaded_at")))
        .groupBy("load_day", "source")
        .agg(
            count("*").alias("detail_rows"),
            count_if(col("period") < expected_period).alias("backdated_rows"),
            count_if(parse_numeric_key("merchant_code").isNull()).alias(
                "unreadable_rows"
            ),
            F.min("period").alias("oldest_period"),
            total("volume").alias("volume"),
        )
    )
    run_streaming_query(
        [source], load_metrics_df, "complete", publish_batch, output_dir, options
    )
    return loads_table.read().drop("load_year")
