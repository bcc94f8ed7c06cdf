"""Impact of exact versus normalized code matching on the statement.

Many warehouses treat ``'core '`` and ``'CORE'`` as equal. These jobs do so only if ``spark.marginbook.looseCodes``
enables it. When reconciling a statement with such a warehouse, rule out this difference first.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from marginbook.business import CURRENT_PERIOD, HISTORY_START, POSTING_CODES
from marginbook.functions.amounts import total
from marginbook.functions.codes import normalize_code
from marginbook.operators import ledger
from marginbook.operators.statement import filter_lines
from marginbook.sources.tables import Tables

_KEYS = ("period", "source")


def code_spelling_impact(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
) -> DataFrame:
    """Compute the change in each line, by period and source, if case and trailing spaces in codes were ignored.

    Only rows with unnormalized codes are posted, once as is and once normalized, in a single scan. Subtotals are
    included and unchanged lines are omitted, so an empty result means normalization has no impact.
    """
    tables = Tables(spark, data_dir, first_period, last_period)
    is_loose = col("is_loose")
    amount = col("amount")
    variants_df = (
        tables.detail.where(
            reduce(or_, [col(code) != normalize_code(code) for code in POSTING_CODES])
        )
        .withColumn("is_loose", explode(lit([False, True])))
        .withColumns(
            {
                code: when(is_loose, normalize_code(code)).otherwise(col(code))
                for code in POSTING_CODES
            }
        )
    )
    difference = total(when(is_loose, amount).otherwise(-amount)).alias("difference")
    deltas_df = (
        ledger.build_postings(variants_df, tables.terms)
        .groupBy(*_KEYS, "line_code")
        .agg(difference)
    )
    changed_df = ledger.rollup_accounts(deltas_df, _KEYS, ["difference"]).where(
        col("difference") != 0
    )
    return filter_lines(changed_df, tables.lines).select(
        *_KEYS, "line_code", "label", "difference"
    )
