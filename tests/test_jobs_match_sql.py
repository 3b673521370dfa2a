"""Check that each job with a DuckDB reference query returns the same columns, types and rows as that query."""

import importlib
import importlib.util
import re

import pytest

from meterlake.cli import all_jobs
from meterlake.session import session_settings
from tests.builders import get_physical_plan
from tests.comparison import assert_matches_sql, run_sql

JOBS = all_jobs()


def _get_reference_sql(job_name: str) -> str | None:
    module = f"{JOBS[job_name].__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), job_name.upper(), None
    )


@pytest.mark.parametrize("name", [name for name in JOBS if _get_reference_sql(name)])
def test_job_matches_reference_sql(spark, awkward_dir, name):
    result_df = JOBS[name](spark, awkward_dir)
    assert_matches_sql(result_df, _get_reference_sql(name), awkward_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python", get_physical_plan(result_df)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        tips_plan, cost_plan = (
            get_physical_plan(JOBS[name](spark, small_dir))
            for name in ("tip_by_payment_type", "monthly_cost_report")
        )
    assert (
        "struct<tpep_pickup_datetime:timestamp_ntz,payment_type:bigint,tip_amount:double>"
        in tips_plan
    )
    assert (
        "GreaterThanOrEqual(usage_date,2024-01-01), LessThan(usage_date,2024-05-01)"
        in cost_plan
    )


@pytest.mark.parametrize("name", ["tip_by_payment_type", "daily_revenue"])
def test_report_sort_order_matches_reference_sql(spark, awkward_dir, name):
    expected = run_sql(_get_reference_sql(name), awkward_dir).fetchall()
    assert [row[0] for row in JOBS[name](spark, awkward_dir).collect()] == [
        row[0] for row in expected
    ]
