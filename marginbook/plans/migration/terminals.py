"""Terminal ownership audits and idle terminal detection."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from marginbook.business import CURRENT_PERIOD, TOLERANCE
from marginbook.functions.amounts import money, sum_amounts, total
from marginbook.functions.periods import add_months, has_valid_month
from marginbook.operators import compare
from marginbook.operators.components import connected_components, build_star_edges
from marginbook.operators.conform import Systems, conform_migrated
from marginbook.operators.joins import lookup_join
from marginbook.plans.migration.reconciliation import read_systems
from marginbook.sources.layout import expand_measure_names
from marginbook.sources.schema import exact_columns
from marginbook.sources.tables import Tables
from marginbook.sources.workspace import checkpoint

UPKEEP_MEASURES = expand_measure_names("cost_field:19 cost_depreciation:7")
RENTAL_MEASURES = expand_measure_names("rev_rental:2")


def terminal_ownership_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per month, the terminals that are missing from one system or whose merchants differ between systems."""
    in_left = col("in_left")
    in_right = col("in_right")
    merchant = col("merchant")
    status = (
        when(~F.max(in_right), compare.LEFT_ONLY)
        .when(~F.max(in_left), compare.RIGHT_ONLY)
        .otherwise("MOVED")
    )
    return (
        _get_terminal_owners(read_systems(spark, data_dir))
        .groupBy("period", "terminal")
        .agg(
            status.alias("status"),
            count_if(in_left).alias("left_merchants"),
            count_if(in_right).alias("right_merchants"),
            F.min(when(~in_right, merchant)).alias("lost_merchant"),
            F.min(when(~in_left, merchant)).alias("gained_merchant"),
        )
        .where(coalesce("lost_merchant", "gained_merchant").isNotNull())
    )


def reconcile_break_clusters(
    spark: SparkSession,
    data_dir: str,
    period: int = CURRENT_PERIOD,
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Cluster merchants linked by misassigned terminals and flag the clusters whose volume differences net out.

    The cluster id is the lowest merchant key in the cluster.
    """
    systems = read_systems(spark, data_dir, period).where(col("merchant").isNotNull())

    # For a terminal in both systems, star edges connect all of its owners from either system within two hops.
    in_both = F.max("in_left") & F.max("in_right")
    components = connected_components(
        build_star_edges(
            checkpoint(_get_terminal_owners(systems)), ["terminal"], having=in_both
        )
    )

    differences = compare.net_differences(
        systems.left, systems.right, ["merchant"], ["volume"]
    )
    members = checkpoint(
        components.join(differences, "merchant", "left").withColumn(
            "difference", money("difference")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("merchant").alias("cluster_id"),
        count("*").alias("cluster_merchants"),
        total("difference").alias("cluster_difference"),
    )
    return lookup_join(members, clusters, ["component"]).select(
        *(
            "merchant",
            "cluster_id",
            "cluster_merchants",
            "difference",
            "cluster_difference",
        ),
        (F.abs("cluster_difference") <= tolerance).alias("explained"),
    )


def idle_terminals(
    spark: SparkSession, data_dir: str, period: int = CURRENT_PERIOD, months: int = 3
) -> DataFrame:
    """Return the terminals with zero transactions in each of the last ``months`` months.

    Each row includes the terminal's upkeep cost and rental income, and its merchant's count of active terminals.
    """
    migrated = conform_migrated(
        Tables(spark, data_dir, add_months(period, 1 - months), period).migrated
    )
    keys = ["merchant", "terminal"]
    txns = col("txns")
    terminals = checkpoint(
        migrated.where(~compare.any_null(keys) & has_valid_month(col("period")))
        .groupBy(*keys, "period")
        .agg(
            total(txns).alias("txns"),
            total(sum_amounts(exact_columns(migrated.schema, UPKEEP_MEASURES))).alias(
                "upkeep"
            ),
            total(sum_amounts(exact_columns(migrated.schema, RENTAL_MEASURES))).alias(
                "rental"
            ),
        )
        .groupBy(*keys)
        .agg(
            total("upkeep").alias("upkeep_cost"),
            total("rental").alias("rental_income"),
            (count_if(txns == 0) == months).alias("idle"),
            F.max((col("period") == period) & (txns > 0)).alias("busy"),
        )
    )
    active_counts = (
        terminals.where("busy")
        .groupBy("merchant")
        .agg(count("*").alias("busy_terminals"))
    )
    idle_df = terminals.where("idle").drop("idle", "busy")
    return lookup_join(idle_df, active_counts, ["merchant"]).fillna(
        0, ["busy_terminals"]
    )


def _get_terminal_owners(systems: Systems) -> DataFrame:
    """Return the distinct (period, terminal, merchant) keys of both systems with ``in_left`` and ``in_right`` flags."""
    keys = ["period", "terminal", "merchant"]
    left = systems.left.select(*keys, lit(True).alias("is_left"))
    right = systems.right.select(*keys, lit(False))
    valid_rows = left.union(right).where(~compare.any_null(keys))
    return valid_rows.groupBy(*keys).agg(
        F.max("is_left").alias("in_left"), F.max(~col("is_left")).alias("in_right")
    )
