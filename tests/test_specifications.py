"""Every job with a SQL specification returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marginbook.jobs import discover_jobs
from marginbook.specifications import get_specification
from tests.agreement import assert_tables_equal, run_sql
from tests.builders import emptied

JOBS = discover_jobs()
JOBS_WITH_SPECS = [name for name, job in JOBS.items() if get_specification(job)]

# Jobs that take a different code path when a lookup is too large to broadcast or a group spans many blocks.
SIZE_DEPENDENT_JOBS = [
    "audit_sample",
    "commission_rate_outliers",
    "enriched_detail",
    "fee_tariff_audit",
    "group_loss_makers",
    "idle_terminals",
    "line_breakdown",
    "merchant_families",
    "merchant_lifetime_value",
    "overhead_reallocation",
    "pnl_split_by_lookup",
    "profit_concentration",
    "reconcile_break_clusters",
    "relink_terminals",
    "repricing_impact",
    "scheme_fee_summary",
    "segment_match_coverage",
    "stream_drop_replays",
    "stream_segment_margins",
    "terminal_profitability",
]

# Jobs that build their query plan from values in the data, and so could fail on empty input.
DATA_DEPENDENT_JOBS = [
    "approx_heavy_tax_ids",
    "approx_measure_quantiles",
    "cost_profile_clusters",
    "measure_correlations",
    "merchant_churn_scores",
    "merchant_families",
    "pnl_incremental_refresh",
    "profile_history_export",
    "segment_classifier",
    "stream_chargeback_alerts",
    "stream_drop_replays",
    "volume_forecast",
]


def check(spark, name, data_dir):
    assert_tables_equal(
        JOBS[name](spark, data_dir), run_sql(data_dir, get_specification(JOBS[name]))
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, samples, rough):
    """Return a future per selected comparison. They run concurrently because query planning dominates small jobs."""
    data_dirs = {"sample": str(samples / "sf0.01"), "rough": rough}
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        item.callspec.params for item in module_items if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (case["name"], case["data"]): pool.submit(
                check, spark, case["name"], data_dirs[case["data"]]
            )
            for case in cases
        }


@pytest.mark.parametrize("data", ["sample", "rough"])
@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_job_matches_sql_specification(outcomes, name, data):
    outcomes[name, data].result()


def test_large_data_code_paths_match_sql_specification(spark, rough, as_if_large):
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda name: check(spark, name, rough), SIZE_DEPENDENT_JOBS))


def test_empty_tables_produce_empty_results(spark, samples, tmp_path):
    data_dir = emptied(samples / "sf0.001", tmp_path)
    with ThreadPoolExecutor(6) as pool:
        row_counts = pool.map(
            lambda name: len(JOBS[name](spark, data_dir).collect()), DATA_DEPENDENT_JOBS
        )
    assert dict(zip(DATA_DEPENDENT_JOBS, row_counts, strict=True)) == dict.fromkeys(
        DATA_DEPENDENT_JOBS, 0
    )
