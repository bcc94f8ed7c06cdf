"""Detect merchant-months that deviate from the merchant's own history.

The model works on the log magnitude of each monthly total. A measure's expected value is the merchant's leave-one-out
mean, adjusted by a fitted slope times that month's volume deviation. Commissions track volume and rents do not, so a
busy month is not an anomaly but an isolated spike is. Without enough history, the expected value falls back to the
mean across all merchants. If a measure that the merchant usually has is missing, it is imputed as 0, and scores higher
the less often it is missing in other months.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expm1,
    get,
    greatest,
    lit,
    log,
    log1p,
    map_contains_key,
    map_keys,
    row_number,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    transform_values,
    try_divide,
    when,
)

from marginbook.business import CURRENT_PERIOD, HISTORY_START
from marginbook.functions.amounts import money, total
from marginbook.functions.literals import string_array_literal
from marginbook.operators.bundles import estimate_task_count, apply_bundled
from marginbook.operators.filters import scan_months
from marginbook.operators.ranking import with_running_totals
from marginbook.operators.reshape import collect_amount_map, to_long
from marginbook.operators.segments import with_party_keys
from marginbook.sources.chart import EACH_ROW
from marginbook.sources.schema import find_measures
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import checkpoint, staged

_MIN_OTHER_MONTHS = 3

# Floor on the standard deviation, so even a constant measure can deviate by about this fraction without a high score.
_MIN_SPREAD = 0.1


def measure_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
    reasons: int = 3,
) -> DataFrame:
    """Rank every merchant-month that has rows by anomaly score, and list the top contributing measures.

    A measure's ``surprise`` is the negative log-likelihood of its presence, sign and magnitude. ``score`` sums the top
    ``reasons`` values, and ``responsible_measures`` names their measures; the first is shown with its expected magnitude.
    A month with no booked or missing measures scores 0.
    """
    detail = Tables(spark, data_dir, first_period, last_period).detail
    merchant_rows = with_party_keys(scan_months(detail)).where(
        col("merchant").isNotNull()
    )
    keys = ["period", "merchant"]
    measures = [*find_measures(detail.schema), EACH_ROW]
    num_partitions = estimate_task_count(merchant_rows)

    def repartition_by_merchant(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, "merchant")

    amounts = apply_bundled(
        to_long(merchant_rows, keys, measures).drop("measure"),
        keys,
        repartition_by_merchant,
    )
    monthly_totals = amounts.groupBy(*keys, "measure_id").agg(
        total("amount").alias("amount")
    )
    histories = staged(
        _build_measure_histories(monthly_totals.where(col("amount") != 0))
    )

    # The baselines have one row per measure column, so they are small enough to broadcast.
    is_measure = col("measure_id") != measures.index(EACH_ROW)
    baselines = _compute_measure_baselines(
        _compare_to_history(histories, measures).where(
            is_measure & (col("amount") != 0)
        ),
        measures,
    )
    deviations = _compare_to_history(repartition_by_merchant(histories), measures)
    scored = _add_anomaly_scores(
        deviations.join(broadcast(baselines), "measure_id", "left")
    )
    finding = when(is_measure, struct("surprise", "measure_id", "amount", "expected"))
    findings = col("findings")
    measure_names = transform(
        findings["measure_id"],
        lambda measure_id: string_array_literal(measures)[measure_id],
    )
    score = aggregate(findings["surprise"], lit(0.0), lambda acc, x: acc + x)

    # The data is already partitioned by merchant, so selecting each month's top measures needs no shuffle.
    rank_window = Window.partitionBy(*keys).orderBy(
        desc("surprise"), desc("measure_id")
    )
    monthly_scores = checkpoint(
        scored.withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= reasons)
        .groupBy(*keys)
        .agg(sort_array(collect_list(finding), asc=False).alias("findings"))
        .select(
            *keys,
            F.round(score, 6).alias("score"),
            array_join(measure_names, ", ").alias("responsible_measures"),
            get(measure_names, 0).alias("top_measure"),
            get(findings, 0)["amount"].alias("top_amount"),
            expm1(get(findings, 0)["expected"]).alias("top_expected_size"),
        )
    )
    ranked = with_running_totals(
        monthly_scores, [], [desc("score"), *keys], {"months": lit(1)}
    )
    return ranked.select(col("running_months").alias("place"), *monthly_scores.columns)


def _log_magnitude(amount: Column) -> Column:
    return log1p(F.abs(amount))


def _leave_one_out_deviation(
    magnitude: Column, total_magnitude: Column, num_other_months: Column
) -> Column:
    return magnitude - when(
        num_other_months >= _MIN_OTHER_MONTHS,
        (total_magnitude - magnitude) / num_other_months,
    )


def _build_measure_histories(monthly_totals: DataFrame) -> DataFrame:
    """Build each merchant's ``history``: per measure, totals by period (``booked``) and summed log magnitude (``total_size``).

    Row size is bounded by one total per measure column and month, regardless of the merchant's detail row count.
    """
    return (
        monthly_totals.groupBy("merchant", "measure_id")
        .agg(
            collect_amount_map("period", "amount").alias("booked"),
            F.sum(_log_magnitude(col("amount"))).alias("total_size"),
        )
        .groupBy("merchant")
        .agg(
            collect_amount_map("measure_id", struct("booked", "total_size")).alias(
                "history"
            )
        )
    )


def _compare_to_history(histories: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Explode histories to one row per monthly total, with its log magnitude and leave-one-out deviations.

    ``size`` is the log magnitude, ``swing`` is its deviation from the merchant's other months, and ``volume_swing`` is
    the same deviation for the month's volume. Recurring measures are filled with 0 in months where they are missing.
    """
    row_counts, volume = (
        col("history")[measures.index(name)] for name in (EACH_ROW, "volume")
    )
    booked = col("series.booked")
    active_periods = col("with_rows")
    period = col("period")
    is_recurring = (size(booked) >= _MIN_OTHER_MONTHS) & (
        2 * size(booked) >= size(active_periods)
    )
    volume_deviations = transform_values(
        volume["booked"],
        lambda _, amount: _leave_one_out_deviation(
            _log_magnitude(amount), volume["total_size"], size(volume["booked"]) - 1
        ),
    )
    return (
        histories.withColumns(
            {
                "with_rows": map_keys(row_counts["booked"]),
                "volume_swings": volume_deviations,
            }
        )
        .select(
            "merchant",
            "with_rows",
            "volume_swings",
            explode("history").alias("measure_id", "series"),
        )
        .withColumn(
            "period",
            explode(when(is_recurring, active_periods).otherwise(map_keys(booked))),
        )
        .select(
            *["merchant", "measure_id", "period", "series.total_size"],
            money(booked[period]).alias("amount"),
            (size(booked) - map_contains_key(booked, period).cast("int")).alias(
                "other_months"
            ),
            size(active_periods).alias("months"),
            coalesce(col("volume_swings")[period], lit(0.0)).alias("volume_swing"),
        )
        .withColumn("size", _log_magnitude(col("amount")))
        .withColumn(
            "swing",
            _leave_one_out_deviation(
                col("size"), col("total_size"), col("other_months")
            ),
        )
    )


def _compute_measure_baselines(
    deviations: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compute each measure's negative share, global mean and stddev, slope on volume, and residual stddev."""
    deviation = col("swing")
    volume_deviation = when(col("swing").isNotNull(), col("volume_swing"))
    fitted_slope = try_divide(
        avg(deviation * volume_deviation), avg(volume_deviation * volume_deviation)
    )
    slope = coalesce(
        when(col("measure_id") != measures.index("volume"), fitted_slope), lit(0.0)
    )
    residual_variance = avg(deviation * deviation) - slope * avg(
        deviation * volume_deviation
    )
    return deviations.groupBy("measure_id").agg(
        (count_if(col("amount") < 0) / count("*")).alias("negative_share"),
        avg("size").alias("common_level"),
        greatest(stddev_pop("size"), lit(_MIN_SPREAD)).alias("common_spread"),
        slope.alias("slope"),
        sqrt(greatest(residual_variance, lit(_MIN_SPREAD**2))).alias("own_spread"),
    )


def _add_anomaly_scores(deviations: DataFrame) -> DataFrame:
    """Add the ``expected`` log magnitude and the anomaly score (``surprise``) to rows joined with their baselines."""
    magnitude = col("size")
    deviation = col("swing")
    negative_share = col("negative_share")
    expected = coalesce(
        magnitude - deviation + col("slope") * col("volume_swing"), "common_level"
    )
    stddev = when(deviation.isNotNull(), col("own_spread")).otherwise(
        col("common_spread")
    )
    booking_probability = (col("other_months") + 0.5) / col("months")
    sign_probability = when(col("amount") < 0, negative_share).otherwise(
        1 - negative_share
    )
    booked_score = F.pow((magnitude - expected) / stddev, 2) / 2 - log(
        booking_probability * sign_probability
    )

    # Other months in which the measure is missing increase the variance used to score this one.
    presence_rate = col("other_months") / greatest(col("months") - 1, lit(1))
    missing_score = (
        expected
        * expected
        / (stddev * stddev + presence_rate * (1 - presence_rate) * expected * expected)
        / 2
    )
    score = when(col("amount") != 0, booked_score).otherwise(missing_score)
    return deviations.withColumns({"expected": expected, "surprise": score})
