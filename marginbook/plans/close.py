"""Month-end close: a restartable entry point that writes the month's five standard outputs."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from marginbook.business import CURRENT_PERIOD
from marginbook.functions.amounts import total
from marginbook.operators.conform import conform_systems
from marginbook.operators.filters import scan_periods
from marginbook.operators.profile import ProfileOptions, profile
from marginbook.operators.statement import StatementOptions
from marginbook.plans.migration.reconciliation import reconcile_merchants
from marginbook.plans.pnl.statements import (
    FEE_SUMMARY_OPTIONS,
    scheme_fee_summary,
    segment_pnl,
)
from marginbook.plans.quality.products import orphan_products
from marginbook.sources import layout
from marginbook.sources.publishing import PublishedTable, export_result
from marginbook.sources.schema import (
    find_measures,
    require_measures,
    require_measures_unless_absent,
)
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import output_folder, releasing_stages

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Output:
    """One output of the close: the function that computes it, and the SQL expression summed for its control total."""

    compute: Callable[[], DataFrame]
    control: str


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    period: int = CURRENT_PERIOD,
    output_dir: str | None = None,
    redo: bool = False,
) -> DataFrame:
    """Write the statement, fee summary, profile, reconciliation and product check, and return their control totals.

    Each output is written as a period partition of ``<output_dir>/<job>`` and then recorded in the ``control`` table.
    A restart skips the recorded jobs and runs the rest. ``redo`` reruns them all, to close a month again after
    late-arriving data. An interrupted redo resumes in the same way, whether or not ``redo`` is passed again.
    Reconciliation differences and orphan products are reported but don't fail the close.
    """
    tables = Tables(spark, data_dir, period, period)
    validate_inputs(tables)
    output_path = output_folder(spark, output_dir, "close")
    control_table = PublishedTable(spark, f"{output_path}/control/{period}", "job")
    outputs = _build_outputs(tables, period)
    saved_progress = control_table.progress()
    finished_jobs = saved_progress.get("finished", [])
    if saved_progress.get("redo") and len(finished_jobs) < len(outputs):
        redo = True
    elif redo and finished_jobs:
        # Clear the control records before overwriting any output, so that none refers to deleted files.
        finished_jobs = []
        control_table.replace_all(
            control_table.read().limit(0),
            progress={"finished": finished_jobs, "redo": redo},
        )
    pending_jobs = [job for job in outputs if job not in finished_jobs]
    log.info(
        "closing %d: already finished %s, to run %s",
        period,
        finished_jobs,
        pending_jobs,
    )

    def publish(job: str) -> DataFrame:
        with releasing_stages(spark):
            output_df = outputs[job].compute().withColumn("period", lit(period))
            exported_df = export_result(output_df, f"{output_path}/{job}", [period])
        return scan_periods(exported_df, period, period).agg(
            lit(job).alias("job"),
            lit(period).alias("period"),
            count("*").alias("output_rows"),
            total(expr(outputs[job].control)).alias("control_total"),
        )

    # The jobs are independent, so run them concurrently. A failed job does not prevent the others from being recorded.
    with ThreadPoolExecutor(len(outputs)) as pool:
        future_to_job = {
            pool.submit(inheritable_thread_target(spark)(publish), job): job
            for job in pending_jobs
        }
        for future in as_completed(future_to_job):
            if error := future.exception():
                log.error(
                    "%s failed and will run again on a restart: %s",
                    future_to_job[future],
                    error,
                )
            else:
                finished_jobs.append(future_to_job[future])
                control_table.replace_partitions(
                    future.result(), progress={"finished": finished_jobs, "redo": redo}
                )
    for future in future_to_job:
        future.result()
    return control_table.read()


def validate_inputs(tables: Tables) -> None:
    """Raise unless every scanned file has its table's declared columns and the terminal measures can be paired."""
    input_dfs = {name: tables.read(name) for name in layout.REQUIRED_COLUMNS}
    for name, declared_schema in layout.FEED_SCHEMAS.items():
        require_measures_unless_absent(
            input_dfs[name].columns, find_measures(declared_schema), tables.rules
        )
        require_measures(input_dfs[name].schema, find_measures(input_dfs[name].schema))
    conform_systems(input_dfs[layout.LEGACY], input_dfs[layout.MIGRATED])


def _build_outputs(tables: Tables, period: int) -> dict[str, Output]:
    job_args = (tables.spark, tables.data_dir)
    detail_df = tables.detail
    fee_options = replace(FEE_SUMMARY_OPTIONS, first_period=period, last_period=period)
    measures = find_measures(detail_df.schema)
    return {
        "segment_pnl": Output(
            lambda: segment_pnl(*job_args, StatementOptions(period, period)),
            "direct_margin",
        ),
        "scheme_fee_summary": Output(
            lambda: scheme_fee_summary(*job_args, fee_options),
            "acquiring_fees + push_fees",
        ),
        "profile_all_measures": Output(
            lambda: profile(detail_df, measures, ProfileOptions(period)), "amount"
        ),
        "reconcile_merchants": Output(
            lambda: reconcile_merchants(*job_args, period), "abs(difference)"
        ),
        "orphan_products": Output(
            lambda: orphan_products(*job_args, period), "detail_rows"
        ),
    }
