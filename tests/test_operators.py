import random
from collections import defaultdict
from decimal import Decimal
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    lit,
    spark_partition_id,
    when,
)

from marginbook.operators import filters, joins
from marginbook.operators.components import connected_components
from marginbook.operators.ranking import exact_quantiles, with_running_totals
from marginbook.operators.reshape import control_totals, to_long
from marginbook.settings import BROADCAST_BYTES
from marginbook.sources.chart import EACH_ROW
from marginbook.sources.constants import create_constant_table
from marginbook.sources.schema import SchemaError
from tests.agreement import assert_tables_equal, to_tuples


def values(df, column):
    return [row[0] for row in df.select(column).collect()]


def test_scan_periods_filters_integer_and_string_columns(spark):
    rows = [(202512, "202512"), (202601, "202601"), (202602, "2026011"), (None, None)]
    df = create_constant_table(spark, rows, "period int, text string")
    assert values(filters.scan_periods(df, 202601), "period") == [202601, 202602]
    assert values(filters.scan_periods(df, last=202601), "period") == [202512, 202601]
    assert values(filters.scan_periods(df, 202601, 202612, "text"), "text") == [
        "202601"
    ]
    assert filters.scan_periods(df).count() == 4
    with pytest.raises(ValueError, match="after its end"):
        filters.scan_periods(df, 202602, 202601)


def test_null_source_matches_neither_include_nor_exclude_list(spark):
    df = create_constant_table(spark, [("CORE",), ("SUB",), (None,)], "source string")
    assert values(filters.filter_sources(df, ["SUB"], exclude=True), "source") == [
        "CORE",
        None,
    ]
    assert values(filters.filter_sources(df, ["SUB"], exclude=False), "source") == [
        "SUB"
    ]
    assert filters.filter_sources(df, [], exclude=False).count() == 3


def test_filter_merchants_handles_short_long_and_empty_lists(spark):
    df = create_constant_table(spark, [(1,), (2,), (2,), (None,)], "merchant bigint")
    assert values(filters.filter_merchants(df, [2, 2]), "merchant") == [2, 2]
    assert values(filters.filter_merchants(df, [*range(2, 50_000), 2]), "merchant") == [
        2,
        2,
    ]
    assert filters.filter_merchants(df, []).count() == 4


def test_drop_immaterial_drops_amount_equal_to_threshold(spark):
    df = create_constant_table(
        spark,
        [(Decimal("0.005"),), (Decimal("-0.006"),), (0,), (None,)],
        "amount decimal(9,3)",
    )
    assert values(filters.drop_immaterial(df, Decimal("0.005")), "amount") == [
        Decimal("-0.006")
    ]


def test_to_long_is_exact_across_numeric_types_and_special_column_names(spark):
    schema = "id int, `Costo. año` decimal(18,4), `a``b` decimal(38,8), big bigint, tiny tinyint, real double"
    rows = [
        (
            1,
            Decimal("99999999999999.9999"),
            Decimal("0.00000001"),
            2**63 - 1,
            -1,
            0.1 + 0.2,
        ),
        (2, None, None, None, None, float("nan")),
        (3, 0, None, None, None, 1e14),
    ]
    wide_df = create_constant_table(spark, rows, schema)
    long_df = to_long(wide_df, ["id"], [*wide_df.columns[1:], EACH_ROW]).select(
        "id", "measure", "amount"
    )
    assert set(to_tuples(long_df)) == {
        (1, "Costo. año", Decimal("99999999999999.9999")),
        (1, "a`b", Decimal("0.00000001")),
        (1, "big", 2**63 - 1),
        (1, "tiny", -1),
        (1, "real", Decimal("0.3")),
        (3, "Costo. año", 0),
        *((row_id, EACH_ROW, 1) for row_id in (1, 2, 3)),
    }
    assert to_long(wide_df, ["id"], []).count() == 0
    with pytest.raises(SchemaError, match="absent"):
        to_long(wide_df, ["id"], ["absent"])
    with pytest.raises(ValueError, match="counted twice: big"):
        to_long(wide_df, ["id"], ["big", "tiny", "big"])


def test_control_totals_preserve_nulls_and_do_not_overflow(spark):
    df = create_constant_table(
        spark,
        [(1, 2**63 - 1, None), (1, 2**63 - 1, None)],
        "id int, big bigint, unused double",
    )
    assert to_tuples(control_totals(df, ["id"], ["big", "unused"])) == [
        (1, 2**64 - 2, None)
    ]


def test_salted_join_distributes_duplicate_rows_and_matches_broadcast_join(
    spark, as_if_large
):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    df = spark.range(0, 3000, numPartitions=16).select(join_key.alias("key"))
    names = {7: "crowded", 4: "rare", None: "null", -1: "unused"}
    lookup_df = create_constant_table(spark, names.items(), "key bigint, name string")
    salted_df = joins.lookup_join(df, lookup_df, ["key"])
    assert_tables_equal(salted_df, joins.broadcast_join(df, lookup_df, ["key"]))
    assignments = to_tuples(salted_df.select("name", spark_partition_id()))
    assert (
        len({partition_id for name, partition_id in assignments if name == "crowded"})
        > 3
    )
    assert (
        len({partition_id for name, partition_id in assignments if name == "null"}) > 3
    )


def test_salted_join_splits_any_number_of_skewed_keys(spark, as_if_large):
    df = spark.range(0, 12_000 * 40, numPartitions=8).select(
        (col("id") % 12_000).alias("key")
    )
    joined_df = joins.salted_join(
        df, spark.range(12_000).select(col("id").alias("key"), "id"), ["key"]
    )
    partition_counts_df = (
        joined_df.select("id", spark_partition_id().alias("task"))
        .groupBy("id")
        .agg(count_distinct("task"))
    )
    assert min(count for _, count in to_tuples(partition_counts_df)) > 1


def test_salted_join_splits_single_skewed_partition_by_column(spark, as_if_large):
    df = spark.range(0, 5, numPartitions=1).withColumn("key", lit(7))
    lookup_df = create_constant_table(spark, [(7, "large")], "key int, name string")
    joined_df = joins.salted_join(
        df, lookup_df, ["key"], df.withColumn("count", lit(100)), spread_by=["id"]
    )
    ids, names, partition_ids = zip(
        *to_tuples(joined_df.select("id", "name", spark_partition_id()))
    )
    assert (
        sorted(ids) == [0, 1, 2, 3, 4]
        and set(names) == {"large"}
        and len(set(partition_ids)) > 1
    )


def test_broadcast_size_check_accounts_for_string_length(spark, settings):
    settings({BROADCAST_BYTES: "1000"})
    assert joins.fits_broadcast(
        create_constant_table(spark, [("short",)], "name string")
    )
    assert not joins.fits_broadcast(
        create_constant_table(spark, [("x" * 1000,)], "name string")
    )


def test_running_totals_accumulate_across_partitions(spark, as_if_large):
    rng = random.Random(4)
    rows = [
        (rng.choice(["hot", "hot", "a", None]), row_id, rng.randint(-3, 3))
        for row_id in range(600)
    ]
    df = create_constant_table(spark, rows, "team string, id int, value int")
    ranked_df = with_running_totals(
        df, ["team"], [desc("value"), "id"], {"rows": lit(1), "value": col("value")}
    )

    expected = set()
    for team in ("hot", "a", None):
        team_rows = sorted(
            (row for row in rows if row[0] == team), key=lambda row: (-row[2], row[1])
        )
        running_sums = list(accumulate(value for *_, value in team_rows))
        expected |= {
            (row[1], i + 1, len(team_rows), running_sums[i], running_sums[-1])
            for i, row in enumerate(team_rows)
        }
    assert (
        set(
            to_tuples(
                ranked_df.select(
                    "id", "running_rows", "total_rows", "running_value", "total_value"
                )
            )
        )
        == expected
    )


def test_exact_quantiles_use_lower_median_for_even_counts(spark, as_if_large):
    rows = [
        *(("even", value) for value in (4, 1, 3, 2)),
        *((None, value) for value in (5, 5, 9)),
        ("one", 8),
    ]
    quantiles_df = exact_quantiles(
        create_constant_table(spark, rows, "team string, value int"),
        ["team"],
        "value",
        [50, 99],
    )
    assert set(to_tuples(quantiles_df)) == {
        *[("even", 50, 2), (None, 50, 5), ("one", 50, 8)],
        *[("even", 99, 4), (None, 99, 9), ("one", 99, 8)],
    }


@pytest.mark.parametrize("merge_small_partitions", ["true", "false"])
def test_connected_components_handle_long_chains_and_large_stars(
    spark, settings, merge_small_partitions
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": merge_small_partitions})
    nodes = random.Random(5).sample(range(-(10**12), 10**12), 40_003)
    chain = nodes[:30_000]
    star = nodes[30_000:40_000]
    pair = nodes[-3:-1]
    isolated = nodes[-1]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        pair,
        pair[::-1],
        (isolated, isolated),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_constant_table(spark, edges, "a bigint, b bigint")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(pair),
        set(star),
        set(chain),
    ]
    assert all(
        component in members for component, members in nodes_by_component.items()
    )
