"""Bucketed listing and ledger tables give the same plan without shuffling either table by uuid."""

from __future__ import annotations

import contextlib
import io
import uuid

from granary.plans import download_plan as dp
from granary.sources.layout import bucketed_tables, save_bucketed
from granary.sources.tables import read_table


def _physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_bucketed_plan_matches_and_skips_uuid_shuffles(spark, sf_dir):
    suffix = uuid.uuid4().hex[:8]
    products, granule = read_table(spark, sf_dir, "products"), read_table(spark, sf_dir, "granule")
    save_bucketed(products, f"products_{suffix}", buckets=8)
    save_bucketed(granule, f"granule_{suffix}", buckets=8)
    b_products, b_granule = bucketed_tables(spark, f"products_{suffix}", f"granule_{suffix}")
    plan = dp.download_plan(b_products, b_granule)
    assert sorted(plan.collect()) == sorted(dp.download_plan(products, granule).collect())
    physical = _physical_plan(dp.planned_products(b_products, b_granule))
    assert "Bucketed: true" in physical
    assert "Exchange hashpartitioning(uuid" not in physical
    unbucketed = _physical_plan(dp.planned_products(products, granule))
    assert "Exchange hashpartitioning(uuid" in unbucketed
