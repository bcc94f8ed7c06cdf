"""Margin leakage checks: unbilled recurring charges and network fee overcharges."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    posexplode,
    row_number,
    sort_array,
    when,
)

from marginbook.business import (
    COMPARABLE_START,
    CURRENT_PERIOD,
    HISTORY_START,
    SUB,
    TOLERANCE,
)
from marginbook.functions.amounts import (
    AMOUNT_TYPE,
    PROFILE_AMOUNT_TYPE,
    to_millionths,
    money,
    quotient,
    total,
)
from marginbook.functions.periods import month_index
from marginbook.operators.filters import filter_sources, scan_months
from marginbook.operators.joins import lookup_join
from marginbook.operators.ranking import lower_median, with_run_ids
from marginbook.operators.reshape import control_totals, to_long
from marginbook.operators.segments import with_party_keys
from marginbook.sources.layout import expand_measure_names
from marginbook.sources.publishing import export_result, sized_by_period
from marginbook.sources.schema import exact_columns, find_measures
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import output_folder, staged

RECURRING_MEASURES = expand_measure_names(
    "rev_rental:2 rev_maintenance:3 rev_menbership"
)

# Measures that a network fee can be based on, in order of preference.
FEE_BASES = ("volume", "txns", "volume_foreign", "vas_volume")

_BILLED_MONTHS = 3
_RATE_UNIT = Decimal("1e-8")

# Far above any stored charge. Computing a larger expected charge exactly could overflow.
_CHARGE_UPPER_BOUND = 1e22


def missed_billing(
    spark: SparkSession,
    data_dir: str,
    first_period: int = HISTORY_START,
    last_period: int = CURRENT_PERIOD,
    measures: Sequence[str] = RECURRING_MEASURES,
) -> DataFrame:
    """Find gaps in open merchants' recurring charges after three billed months, and estimate the missed income.

    A gap continues while the merchant is open and the measure's monthly total is at most 0. The expected amount is the
    median of the three preceding months, so refunds during the gap increase the loss. ``resumed`` indicates whether
    billing resumed in the following month.
    """
    rows = with_party_keys(
        scan_months(Tables(spark, data_dir, first_period, last_period).detail)
    )
    monthly_totals = control_totals(
        rows.where(col("merchant").isNotNull()),
        ["merchant", "period"],
        [*measures, "status"],
    )
    long_df = monthly_totals.unpivot(
        ["merchant", "period", "status"], list(measures), "measure", "amount"
    ).withColumns({"amount": money("amount"), "month": month_index(col("period"))})

    def amount_at_offset(offset: int) -> Column:
        offset_window = (
            Window.partitionBy("merchant", "measure")
            .orderBy("month")
            .rangeBetween(offset, offset)
        )
        return money(F.max("amount").over(offset_window))

    prior_amounts = col("before")
    unbilled = (
        long_df.withColumn(
            "before",
            sort_array(array(*map(amount_at_offset, range(-_BILLED_MONTHS, 0)))),
        )
        .withColumns(
            {
                "usual": when(prior_amounts[0] > 0, prior_amounts[_BILLED_MONTHS // 2]),
                "next_billed": amount_at_offset(1) > 0,
            }
        )
        .where((col("status") > 0) & (col("amount") <= 0))
    )
    # Only a gap's first month can follow billed months and only its last can precede one, so max() picks those values.
    return (
        with_run_ids(unbilled, ["merchant", "measure"])
        .groupBy("merchant", "measure", "run")
        .agg(
            F.min("period").alias("first_period"),
            count("*").cast("int").alias("months"),
            F.max("usual").alias("usual_amount"),
            (F.max("usual") * count("*") - F.sum("amount"))
            .cast(AMOUNT_TYPE)
            .alias("missed_income"),
            F.max("next_billed").alias("resumed"),
        )
        .where(col("usual_amount").isNotNull())
        .drop("run")
    )


def fee_tariff_audit(
    spark: SparkSession,
    data_dir: str,
    first_period: int = COMPARABLE_START,
    last_period: int = CURRENT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Infer each network fee's basis and rate per period, and publish the overcharges.

    The rate for a candidate basis is the lower median of charge divided by basis. A charge fits if it is within one
    cent or one percent of the expected charge at that rate. The basis with the most fitting charges is selected,
    provided they are more than half of the charges with a positive value for that basis. A fee with no qualifying
    basis is reported with its charge count only. The subsidiary is excluded.
    """
    detail = Tables(spark, data_dir, first_period, last_period).detail
    rows = with_party_keys(filter_sources(detail, [SUB], exclude=True))
    bases = array(
        *[base.cast(AMOUNT_TYPE) for base in exact_columns(detail.schema, FEE_BASES)]
    ).alias("bases")
    fee_measures = [
        name for name in find_measures(detail.schema) if name.startswith("fee_")
    ]
    long_df = to_long(
        rows, ["period", "source", "merchant", bases], fee_measures
    ).withColumnRenamed("amount", "charge")
    charges = staged(long_df.where(col("charge") > 0).drop("measure_id"))

    fee_keys = ["period", "measure"]
    charge = col("charge")
    base = col("base")
    expected = col("expected")
    basis_keys = [*fee_keys, "place"]
    charges_by_basis = (
        charges.select("*", posexplode("bases").alias("place", "base"))
        .where(base > 0)
        .drop("bases")
    )
    rate_units = quotient(
        to_millionths(charge) * int(2 / _RATE_UNIT) + to_millionths(base),
        to_millionths(base) * 2,
    )
    rates = staged(
        lower_median(
            charges_by_basis.withColumn("units", rate_units),
            basis_keys,
            "units",
            "units",
        )
    )

    def evaluate_charges(tariffs: DataFrame) -> DataFrame:
        priced = lookup_join(
            charges_by_basis, tariffs.select(*basis_keys, "units"), basis_keys
        ).withColumn("expected", _expected_charge())
        abs_error = F.abs(charge - expected)
        return priced.withColumn(
            "fits", (abs_error <= TOLERANCE) | (abs_error * 100 <= expected)
        )

    is_overcharge = ~col("fits") & (charge > expected)
    best_fit_window = Window.partitionBy(*fee_keys).orderBy(desc("fitting"), "place")
    tariffs = staged(
        evaluate_charges(rates)
        .groupBy(*basis_keys, "units")
        .agg(
            count("*").alias("tested"),
            count_if("fits").alias("fitting"),
            count_if(is_overcharge).alias("overcharges"),
            total(charge - expected, is_overcharge).alias("excess"),
        )
        .where(2 * col("fitting") > col("tested"))
        .withColumn("rank", row_number().over(best_fit_window))
        .where(col("rank") == 1)
    )
    overcharges = (
        evaluate_charges(tariffs)
        .where(is_overcharge)
        .select("period", "source", "merchant", "measure", "charge", "expected")
    )
    folder = output_folder(spark, output_dir, "overcharges")
    export_result(
        sized_by_period(overcharges),
        folder,
        covering=range(first_period, last_period + 1),
    )

    charge_counts = charges.groupBy(*fee_keys).agg(count("*").alias("charges"))
    return charge_counts.join(tariffs, fee_keys, "left").select(
        *charge_counts.columns,
        get(lit(list(FEE_BASES)), "place").alias("basis"),
        (col("units").cast("decimal(29,0)") * _RATE_UNIT)
        .cast(PROFILE_AMOUNT_TYPE)
        .alias("rate"),
        *["fitting", "overcharges", "excess"],
    )


def _expected_charge() -> Column:
    """Return the rate (in ``units``) times ``base``, rounded once to four decimals, or null if it is out of range."""
    rate_units, base = col("units"), col("base")
    ten_thousandths = quotient(
        rate_units * to_millionths(base) + 5 * 10**9, lit(10**10)
    )
    approx_charge = rate_units.cast("double") * float(_RATE_UNIT) * base.cast("double")
    return when(
        approx_charge < _CHARGE_UPPER_BOUND, (ten_thousandths / 10**4).cast(AMOUNT_TYPE)
    )
