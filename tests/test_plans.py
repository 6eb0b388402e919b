"""Physical-plan properties: filters reach the scans, columns are pruned, no Python in the core
jobs, and no query pairs rows without a key."""

from __future__ import annotations

import contextlib
import io

import pytest

from granary.plans import download_plan as dp
from granary.plans import ledger_queries as lq
from granary.plans import reports as rp
from granary.sources.tables import read_table


def _planned_products(spark, sf_dir):
    return dp.planned_products(read_table(spark, sf_dir, "products"), read_table(spark, sf_dir, "granule"))


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_day_lookup_pushes_a_range_to_the_scan(spark, sf_dir):
    plan = _plan(lq.logs_on_date_job(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(logged_at), GreaterThanOrEqual(logged_at" in plan
    assert "LessThan(logged_at" in plan


def test_key_lookup_pushes_in_filter(spark, sf_dir):
    assert "PushedFilters: [In(id" in _plan(lq.get_by_key_job(spark, sf_dir))


def test_plan_reads_only_needed_ledger_columns(spark, sf_dir):
    plan = _plan(_planned_products(spark, sf_dir))
    assert "ReadSchema: struct<uuid:string,download_status:string>" in plan


@pytest.mark.parametrize("job", [_planned_products, dp.download_plan_job, dp.cap_downloads_job, rp.catalog_coverage_job,
                                 rp.job_summary_job, rp.transfer_attempts_job, rp.feed_completeness_job,
                                 lq.order_rows_job])
def test_core_jobs_run_without_python_or_pairing(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan
