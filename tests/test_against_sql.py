"""Compare every job that has an exact result with an independent DuckDB SQL reference query.

Each job runs on the sample tables, and on edge-case tables in a session that shuffles and
partitions data as it would at scale.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tallystar.jobs import JOBS
from tallystar.plans import steps
from tests.comparison import assert_matches_sql

# These jobs have no single correct result, so their accuracy is tested separately.
INEXACT_JOB_NAMES = {
    "approx_distinct_customers",
    "approx_heavy_keys",
    "approx_revenue_percentiles",
    "bi_sample_extract",
    "churn_scores",
    "customer_behaviour_clusters",
    "demand_forecast",
    "missing_segment_prediction",
    "product_recommendations",
    "revenue_change_drivers",
}
STEP_VIEWS = {
    name: view
    for name, view in vars(steps).items()
    if getattr(view, "__module__", None) == steps.__name__ and not name.startswith("_")
}
EXACT_JOBS = {
    name: job for name, job in JOBS.items() if name not in INEXACT_JOB_NAMES
} | STEP_VIEWS
CASES = [(name, "awkward") for name in EXACT_JOBS]
CASES += [(name, "sample") for name in EXACT_JOBS if name not in STEP_VIEWS]


def get_reference_sql(job_name: str) -> str:
    """Return the ``<JOB_NAME>_SQL`` constant from the ``sql`` module of the job's package."""
    package = EXACT_JOBS[job_name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.sql"), f"{job_name.upper()}_SQL")


@pytest.fixture(scope="module")
def comparisons(request, spark, spread_spark, sample_dir, awkward_dir):
    """Run the selected cases in a thread pool, since a single case leaves most cores idle."""
    setups = {"sample": (spark, sample_dir), "awkward": (spread_spark, awkward_dir)}

    def compare(name: str, tables: str) -> int:
        session, data_dir = setups[tables]
        return assert_matches_sql(
            EXACT_JOBS[name](session, data_dir), get_reference_sql(name), data_dir
        )

    tests = [item for item in request.session.items if item.module is request.module]
    selected_cases = [test.callspec.params for test in tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job_matches_reference_sql(comparisons, name, tables):
    assert comparisons[name, tables].result() > 0
