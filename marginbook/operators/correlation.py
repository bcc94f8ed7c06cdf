"""Pairwise Pearson correlations between measures, computed with one matrix product per batch of observations."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from marginbook.sources.chart import EACH_ROW
from marginbook.sources.constants import create_constant_table
from marginbook.sources.workspace import checkpoint


def compute_correlations(sums: DataFrame, key: str, min_non_zero: int) -> DataFrame:
    """Return ``(measure_a, measure_b, correlation, shared)`` over the observations identified by ``key``.

    ``sums`` has one long-format row per observation and populated measure, including ``EACH_ROW``; missing values are
    treated as 0. A measure is included if it is not constant and has at least ``min_non_zero`` non-zero values.
    ``shared`` is the number of observations in which both measures are non-zero.
    """
    amount = col("amount")
    non_zero_df = checkpoint(sums.where(amount != 0))

    # Safe to collect: one row per measure column.
    stats = (
        non_zero_df.groupBy("measure")
        .agg(F.count("*"), F.sum(amount), F.min(amount) < F.max(amount))
        .collect()
    )
    num_observations = next(
        (count for measure, count, *_ in stats if measure == EACH_ROW), 0
    )
    means = {
        measure: float(amount_sum / num_observations)
        for measure, count, amount_sum, varies in sorted(stats)
        if measure != EACH_ROW
        and count >= min_non_zero
        and (varies or count < num_observations)
    }
    measure_index = broadcast(
        create_constant_table(
            sums.sparkSession, enumerate(means), "slot int, measure string"
        )
    )
    entry = when(
        col("slot").isNotNull(), struct("slot", amount.cast("double").alias("value"))
    )
    vectors = (
        non_zero_df.join(measure_index, "measure", "left")
        .groupBy(key)
        .agg(collect_list(entry).alias("entries"))
    )

    moments = checkpoint(
        _compute_co_moments(vectors.select("entries"), list(means.values()))
        .groupBy("a", "b")
        .agg(F.sum("product").alias("product"), F.sum("shared").alias("shared"))
    )
    diagonal = moments.where(col("a") == col("b")).join(
        measure_index, col("a") == col("slot")
    )
    norms = diagonal.select("slot", "measure", sqrt("product"))
    pairs = moments.where(col("a") < col("b"))
    for side in "ab":
        pairs = pairs.join(norms.toDF(side, f"measure_{side}", f"spread_{side}"), side)
    correlation = try_divide("product", col("spread_a") * col("spread_b"))
    clipped = when(F.abs(correlation) > 1, signum(correlation)).otherwise(correlation)
    return pairs.select(
        "measure_a", "measure_b", clipped.alias("correlation"), "shared"
    )


def _compute_co_moments(observations: DataFrame, means: Sequence[float]) -> DataFrame:
    """Compute per-partition sums of centred products and non-zero co-occurrence counts for indices ``a <= b``."""
    mean_vector = np.array(means)
    num_measures = len(means)

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((num_measures, num_measures))
        co_counts = np.zeros((num_measures, num_measures))
        for batch in batches:
            entries = batch.column("entries")
            indices, values = (
                field.to_numpy() for field in entries.flatten().flatten()
            )
            dense = np.zeros((batch.num_rows, num_measures))
            dense[entries.value_parent_indices().to_numpy(), indices] = values
            non_zero = (dense != 0).astype(np.float64)
            centred = dense - mean_vector
            products += centred.T @ centred
            co_counts += non_zero.T @ non_zero
        a, b = np.triu_indices(num_measures)
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "product": products[a, b],
                "shared": co_counts[a, b].astype(np.int64),
            }
        )

    return observations.mapInArrow(
        accumulate, "a bigint, b bigint, product double, shared bigint"
    )
