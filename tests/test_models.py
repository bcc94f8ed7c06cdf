"""Tests that the ML jobs are accurate on held-out data and free of data leakage."""

import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from marginbook.functions.periods import add_months
from marginbook.models.anomalies import measure_anomaly_scores
from marginbook.models.fees import scheme_fee_model
from marginbook.models.outlook import merchant_churn_scores, volume_forecast
from marginbook.models.segmentation import (
    COST_SHARES,
    cost_profile_clusters,
    segment_classifier,
)
from marginbook.sources.layout import DETAIL, SEGMENTS
from tests.agreement import (
    assert_tables_equal,
    query_with_shared_definitions,
    to_tuples,
)
from tests.builders import add_file


def write_sample_up_to(sample_dir, cutoff_period, output_dir):
    detail = pq.read_table(sample_dir / f"{DETAIL}.parquet")
    add_file(output_dir, DETAIL, detail.filter(pc.field("period") <= cutoff_period))
    return str(output_dir)


def get_monthly_totals(data_dir, measure):
    """Return the measure's totals, keyed by merchant and then by period."""
    totals = defaultdict(dict)
    sql = f"SELECT merchant, period, sum({measure}) AS total FROM detail WHERE merchant IS NOT NULL GROUP BY ALL"
    for merchant, period, total in query_with_shared_definitions(data_dir, sql):
        totals[merchant][period] = total
    return totals


def test_churn_scores_rank_churned_merchants_above_retained(spark, samples):
    data_dir = str(samples / "sf0.1")
    scored = merchant_churn_scores(spark, data_dir).toPandas()
    assert dict(zip(scored.merchant, scored.churned, strict=True)) == {
        merchant: all(txns.get(period, 0) <= 0 for period in (202606, 202607, 202608))
        for merchant, txns in get_monthly_totals(data_dir, "txns").items()
        if txns.get(202605, 0) > 0
    }
    assert scored.score.between(0, 1).all()
    churned_scores = scored.score[scored.churned].to_numpy()
    retained_scores = scored.score[~scored.churned].to_numpy()
    assert np.greater.outer(churned_scores, retained_scores).mean() > 0.85


def test_forecast_beats_naive_last_month_baseline(spark, samples):
    forecasts = (
        volume_forecast(spark, str(samples / "sf0.1"))
        .toPandas()
        .astype(float)
        .query("actual_volume > 0")
    )
    errors = np.abs(
        np.log(
            forecasts[["forecast", "last_volume"]].div(forecasts.actual_volume, axis=0)
        )
    ).mean()
    assert len(forecasts) > 500
    assert errors.forecast < 0.9 * errors.last_volume


def test_forecast_covers_established_merchants_regardless_of_actual_volume(
    spark, tables
):
    periods = [add_months(202607, -months_ago) for months_ago in range(6)]
    detail = [
        {"merchant_code": code, "period": period, "volume": 10}
        for code in "123"
        for period in periods
    ]
    detail += [
        {"merchant_code": "1", "volume": -4},
        {"merchant_code": "3", "period": 202604, "volume": -10},
    ]
    result = sorted(to_tuples(volume_forecast(spark, tables(detail=detail))))
    assert result == [(1, 10, -4, pytest.approx(10)), (2, 10, 0, pytest.approx(10))]


@pytest.mark.parametrize(
    ("job", "last_known", "prediction"),
    [(merchant_churn_scores, 202605, "score"), (volume_forecast, 202607, "forecast")],
)
def test_predictions_do_not_leak_future_data(
    spark, samples, tmp_path, job, last_known, prediction
):
    sample_dir = samples / "sf0.01"
    full_df, truncated_df = (
        job(spark, data_dir)
        for data_dir in (
            str(sample_dir),
            write_sample_up_to(sample_dir, last_known, tmp_path),
        )
    )
    assert_tables_equal(
        full_df.select("merchant", prediction),
        truncated_df.select("merchant", prediction),
    )


def test_segment_classifier_uses_only_training_labels(spark, samples, tmp_path):
    sample_dir = samples / "sf0.01"
    predictions_df = segment_classifier(spark, str(sample_dir))
    merchants = predictions_df.toPandas()
    training = merchants.query("role == 'TRAIN'")
    held_out = merchants.query("role == 'TEST'")
    majority_class_accuracy = (
        held_out.known_segment == training.known_segment.mode()[0]
    ).mean()
    assert (
        held_out.known_segment == held_out.predicted_segment
    ).mean() > majority_class_accuracy + 0.3
    assert set(merchants.predicted_segment) <= set(training.known_segment)
    labels = query_with_shared_definitions(
        sample_dir,
        "SELECT DISTINCT merchant, code_segment FROM detail WHERE merchant IS NOT NULL",
    )
    assert set(to_tuples(predictions_df.select("merchant", "known_segment"))) == set(
        labels
    )

    dimension = pq.read_table(sample_dir / f"{SEGMENTS}.parquet")
    relabelled = [
        {"merchant_code": str(code), "source_flag": "N", "segment": "Z"}
        for code in held_out.merchant
    ]
    add_file(
        tmp_path,
        SEGMENTS,
        pa.concat_tables(
            [dimension, pa.Table.from_pylist(relabelled, dimension.schema)]
        ),
    )
    add_file(tmp_path, DETAIL, pq.read_table(sample_dir / f"{DETAIL}.parquet"))
    assert_tables_equal(
        segment_classifier(spark, str(tmp_path)).drop("known_segment"),
        predictions_df.drop("known_segment"),
    )


@pytest.mark.parametrize(("listed", "suggestion"), [("1", "A"), ("5", None)])
def test_segment_classifier_handles_single_class_or_empty_training_set(
    spark, tables, listed, suggestion
):
    detail = [
        {"merchant_code": code, "volume_foreign": None, "screenings_pre": None}
        for code in "15"
    ]
    data_dir = tables(
        detail=detail, segments=[{"merchant_code": listed, "segment": "A"}]
    )
    assert (
        to_tuples(segment_classifier(spark, data_dir).select("predicted_segment"))
        == [(suggestion,)] * 2
    )


def test_segment_classifier_predicts_every_merchant_with_high_cardinality_labels(
    spark, tables, caplog
):
    codes = [str(code) for code in range(1300)]
    detail = [
        {
            "merchant_code": code,
            "mcc": int(code),
            "volume_foreign": 0,
            "screenings_pre": 0,
        }
        for code in codes
    ]
    data_dir = tables(
        detail=detail,
        segments=[{"merchant_code": code, "segment": code} for code in codes],
    )
    assert segment_classifier(
        spark, data_dir, max_iterations=1
    ).dropna().count() == len(codes)
    assert "not converged after 1 iterations" in caplog.text


def test_forecast_trains_on_full_history(spark, tables):
    def make_volume_rows(code, end_period, volumes):
        return [
            {"merchant_code": code, "period": add_months(end_period, -lag), "volume": v}
            for lag, v in enumerate(volumes)
        ]

    detail = make_volume_rows("1", 202607, [10] * 6) + make_volume_rows(
        "2", 201508, [20] + [10] * 6
    )
    assert to_tuples(volume_forecast(spark, tables(detail=detail))) == [
        (1, 10, 0, pytest.approx(20))
    ]


def test_cost_clusters_explain_most_of_the_variance(spark, samples):
    data_dir = str(samples / "sf0.01")
    clustered = (
        cost_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index("merchant")
        .sort_index()
    )
    cost_exprs = [
        f"abs(sum(amount * starts_with(line_code, '{line}.')::INT))::DOUBLE"
        for line in COST_SHARES.values()
    ]
    sql = f"""SELECT {", ".join(cost_exprs)} FROM postings WHERE period BETWEEN 202509 AND 202608 AND merchant IS NOT NULL
        GROUP BY merchant ORDER BY merchant"""
    expected = np.array(
        [row for row in query_with_shared_definitions(data_dir, sql) if sum(row) > 0]
    )
    features = clustered[list(COST_SHARES)]
    np.testing.assert_allclose(features, expected / expected.sum(axis=1, keepdims=True))

    within_cluster_sse = (
        ((features - features.groupby(clustered.cluster_id).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(clustered.cluster_id) == set(range(6))
    assert (
        within_cluster_sse < 0.35 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_unit_costs_solve_the_normal_equations(spark, samples):
    data_dir = str(samples / "sf0.01")
    observations = defaultdict(list)
    for segment, *totals in query_with_shared_definitions(
        data_dir,
        """SELECT segment, sum(volume) FILTER (line_code = '') AS traded, sum(txns) FILTER (line_code = ''), sum(fees)
        FROM postings WHERE period BETWEEN 202401 AND 202608 AND source <> 'SUB' AND merchant IS NOT NULL
        GROUP BY segment, period, merchant HAVING traded > 0""",
    ):
        observations[segment].append([Fraction(total) for total in totals])

    fitted = {
        segment: fit for segment, *fit in to_tuples(scheme_fee_model(spark, data_dir))
    }
    assert set(fitted) == set(observations)
    for segment, rows in observations.items():
        (vv, vt, vf), (_, tt, tf), _ = np.array(rows).T @ np.array(rows)
        determinant = vv * tt - vt * vt
        expected = [
            float(numerator / determinant) if determinant else None
            for numerator in (vf * tt - tf * vt, tf * vv - vf * vt)
        ]
        assert fitted[segment] == pytest.approx([len(rows), *expected], rel=1e-9)


def test_unit_costs_are_stable_for_extreme_volumes_and_null_for_collinear_features(
    spark, tables
):
    def make_fee_row(code, period, volume, txns):
        fees = volume / 4 + 2 * txns
        return {
            "merchant_code": code,
            "period": period,
            "volume": volume,
            "txns": txns,
            "fee_fine_1": fees,
        }

    detail = [
        make_fee_row("1", 202606, 10**11, 10**9),
        make_fee_row("1", 202607, 100, 3),
        make_fee_row("1", 202608, 200, 1),
    ]
    detail += [make_fee_row("2", 202607, 3, 1), make_fee_row("2", 202608, 21, 7)]
    data_dir = tables(detail=detail, segments=[{"merchant_code": "1", "segment": "A"}])
    fitted = {
        segment: costs
        for segment, _, *costs in to_tuples(scheme_fee_model(spark, data_dir))
    }
    assert fitted == {"A": pytest.approx([0.25, 2]), None: [None, None]}


def test_injected_anomalies_rank_highest_with_correct_top_measure(spark, tables):
    rng, detail = random.Random(6), {}
    for merchant in range(40):
        base_volume = 10 ** rng.uniform(3, 6)
        for period in (add_months(202608, -months_ago) for months_ago in range(18)):
            volume = round(base_volume * rng.lognormvariate(0, 0.5))
            commission = round(volume * rng.gauss(0.03, 0.001), 2)
            detail[period, merchant] = {
                "volume": volume,
                "net_commission": commission,
                "rev_rental_1": 50,
            }
    detail[202603, 7]["rev_rental_1"] = 5000
    detail[202511, 21]["net_commission"] = round(
        detail[202511, 21]["net_commission"] / 20, 2
    )
    detail[202601, 30]["net_commission"] *= -1
    detail[202602, 11]["net_commission"] = 0
    detail[202604, 12]["rev_rental_1"] = None
    detail[202606, 13] = dict.fromkeys(detail[202606, 13], 0)
    detail[202608, 99] = {"volume": 0}
    peak_month = detail[202605, 3]
    peak_month |= {
        "volume": peak_month["volume"] * 2,
        "net_commission": peak_month["net_commission"] * 2,
    }
    rows = [
        {"period": period, "merchant_code": str(code), **amounts}
        for (period, code), amounts in detail.items()
    ]

    scores_df = measure_anomaly_scores(spark, tables(detail=rows))
    ranked = sorted(
        to_tuples(scores_df.select("place", "period", "merchant", "top_measure"))
    )
    assert [rank for rank, *_ in ranked] == list(range(1, len(detail) + 1))
    assert {row[1:] for row in ranked[:6]} == {
        (202602, 11, "net_commission"),
        (202604, 12, "rev_rental_1"),
        (202606, 13, "net_commission"),
        (202603, 7, "rev_rental_1"),
        (202511, 21, "net_commission"),
        (202601, 30, "net_commission"),
    }


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (merchant_churn_scores, "score"),
        (volume_forecast, "forecast"),
        (segment_classifier, "predicted_segment"),
        (cost_profile_clusters, "cluster_id"),
        (measure_anomaly_scores, "score"),
    ],
)
def test_predictions_are_non_null_and_finite_on_dirty_data(spark, rough, job, column):
    predictions = job(spark, rough).toPandas()[column]
    assert len(predictions) > 0
    assert predictions.notna().all()
    assert not predictions.isin([np.inf, -np.inf]).any()
