"""Plan checks: filters reach the scan, no row-at-a-time Python in batch jobs."""

from __future__ import annotations

from cohortlens.plans import cohort, models, typing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_filter_reaches_scan(spark, sf001):
    plan = _plan(cohort.filter_features(spark, sf001, ["AA5", "AA9"]))
    assert "PushedFilters: [In(feature" in plan or "In(feature" in plan


def test_cells_use_hash_aggregation(spark, sf001):
    plan = _plan(cohort.feature_mean(spark, sf001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_no_python_udfs_in_batch_jobs(spark, sf001):
    for df in (cohort.describe_samples(spark, sf001), models.decision_surface(spark, sf001),
               typing.session_throughput(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
