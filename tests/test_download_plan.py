"""The download plan, its cap and its run-day pairing, against SQL and hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from granary.functions.calendar import run_days
from granary.plans import download_plan as dp
from granary.schemas import GRANULE, PRODUCTS
from tests.conftest import assert_same_rows


def test_plan_matches_sql(spark, sf_dir, duck):
    plan = dp.download_plan_job(spark, sf_dir)
    assert plan.columns == dp.PLAN_COLUMNS
    assert_same_rows(plan, duck.execute(dp.DOWNLOAD_PLAN_SQL))


def test_cap_matches_sql(spark, sf_dir, duck):
    assert_same_rows(dp.cap_downloads_job(spark, sf_dir), duck.execute(dp.CAP_DOWNLOADS_SQL))


def test_assign_to_days_matches_sql(spark, sf_dir, duck):
    assert_same_rows(dp.assign_to_days_job(spark, sf_dir), duck.execute(dp.ASSIGN_TO_DAYS_SQL))


def test_calendar_order():
    days = run_days("2024-01-30", 3, 15)
    assert days[0] == (dt.date(2024, 1, 27), 0)
    assert [d for d, _ in days[1:]] == [dt.date(2024, 1, 12) + dt.timedelta(days=i) for i in range(15)]
    assert run_days("2024-01-30", 3, 0) == [(dt.date(2024, 1, 27), 0)]


def _products(spark, rows):
    return spark.createDataFrame(rows, PRODUCTS)


def _ts(text):
    return dt.datetime.fromisoformat(text)


def test_midnight_goes_to_lower_run_order_and_duplicates_count_once(spark):
    listed = _ts("2024-02-01 00:00:00")
    rows = [
        # exactly midnight: in the windows of the 26th (run_order 15) and 27th (run_order 0)
        ("m", "S2_T32TQM", "S2_T32TQM.SAFE", "Sentinel-2", "Level-1C", _ts("2024-01-27 00:00:00"), listed),
        ("d", "S2_T32TQM", "S2_T32TQM.SAFE", "Sentinel-2", "Level-1C", _ts("2024-01-20 10:00:00"), listed),
        ("d", "S2_T32TQM", "S2_T32TQM.SAFE", "Sentinel-2", "Level-1C", _ts("2024-01-20 10:00:00"), listed),
    ]
    granule = spark.createDataFrame([], GRANULE)
    plan = dp.download_plan(_products(spark, rows), granule, today="2024-01-30").collect()
    by_uuid = {r.uuid: r for r in plan}
    assert len(plan) == 2
    assert by_uuid["m"].date_handled == dt.date(2024, 1, 27) and by_uuid["m"].run_order == 0
    pairs = dp.selection.assign_to_days(_products(spark, rows[:1]), run_days("2024-01-30")).collect()
    assert sorted(r.date_handled.day for r in pairs) == [26, 27]


def test_cap_per_day_then_zero(spark):
    listed = _ts("2024-02-01 00:00:00")
    rows = []
    for day in (20, 21):
        for i in range(5):
            rows.append((f"u{day}{i}", "S2_T32TQM", "S2_T32TQM.SAFE", "Sentinel-2", "Level-1C",
                         _ts(f"2024-01-{day} 0{i + 1}:00:00"), listed))
    granule = spark.createDataFrame([], GRANULE)
    capped = dp.download_plan(_products(spark, rows), granule, "2024-01-30", max_downloads=2).collect()
    assert sorted(r.uuid for r in capped) == ["u200", "u201", "u210", "u211"]
    assert dp.download_plan(_products(spark, rows), granule, "2024-01-30", max_downloads=0).count() == 0


def test_positions_split_a_busy_day_correctly(spark):
    # Many products in one day, several per minute, with ties in time broken by uuid.
    listed = _ts("2024-02-01 00:00:00")
    rows = [(f"u{i:04d}", "S2_T32TQM", "S2_T32TQM.SAFE", "Sentinel-2", "Level-1C",
             _ts("2024-01-20 00:00:01") + dt.timedelta(seconds=7 * (i // 3)), listed) for i in range(600)]
    granule = spark.createDataFrame([], GRANULE)
    plan = dp.download_plan(_products(spark, rows), granule, "2024-01-30").orderBy("position").collect()
    assert [r.position for r in plan] == list(range(1, 601))
    assert [r.uuid for r in plan] == [f"u{i:04d}" for i in range(600)]


def test_reasons(spark):
    listed = _ts("2024-02-01 00:00:00")
    statuses = ["NOT_STARTED", "DOWNLOADING", "SUCCESS", "ERROR", "INVALID", "ARCHIVED"]
    rows = [(s, "S2_T32TQM", "S2_T32TQM.SAFE", "Sentinel-2", "Level-1C", _ts("2024-01-20 10:00:00"), listed)
            for s in statuses + ["unknown"]]
    granule = spark.createDataFrame(
        [(s, "t", None, None, None, False, 1, None, s) for s in statuses], GRANULE)
    products = _products(spark, rows)

    def reasons(**kw):
        plan = dp.download_plan(products, granule, "2024-01-30", **kw)
        return dict(plan.select("uuid", "reason").collect())

    assert reasons() == {"unknown": "new", "ERROR": "retry", "INVALID": "retry"}
    assert reasons(retry_statuses=()) == {"unknown": "new"}
    assert len(reasons(allow_repeat=True)) == 7


def test_plan_keeps_its_rows_without_the_cache(spark, sf_dir):
    plan = dp.download_plan_job(spark, sf_dir)
    before = sorted(plan.collect())
    spark.catalog.clearCache()
    assert before and sorted(plan.collect()) == before


def test_catch_up_runs_matches_sql(spark, sf_dir, duck):
    from granary.plans import catch_up as cu
    assert_same_rows(cu.catch_up_runs_job(spark, sf_dir), duck.execute(cu.CATCH_UP_RUNS_SQL))


@pytest.mark.parametrize("allow_repeat", [False, True])
def test_catch_up_closed_form_equals_run_by_run(spark, small_dir, allow_repeat):
    from granary.plans import catch_up as cu
    from granary.sources.tables import read_table
    products, granule = read_table(spark, small_dir, "products"), read_table(spark, small_dir, "granule")
    closed = cu.catch_up_closed_form(products, granule, "2025-03-10", "2025-03-20", allow_repeat=allow_repeat)
    looped = cu.catch_up_sequential(spark, products, granule, "2025-03-10", "2025-03-20",
                                    allow_repeat=allow_repeat)
    assert sorted(closed.collect()) == sorted(looped.select(*cu.OUTPUT).collect())
    capped = cu.catch_up_runs(spark, products, granule, "2025-03-10", "2025-03-12", max_downloads=2).collect()
    assert capped and max(r.position for r in capped) <= 2


def test_smoke_and_repeat_scenarios(spark, sf_dir):
    from granary.sources.tables import read_table
    products, granule = read_table(spark, sf_dir, "products"), read_table(spark, sf_dir, "granule")
    smoke = dp.download_plan(products, granule, "2025-03-24", days_gap=10, lookback_days=0,
                             max_downloads=100).collect()
    assert smoke and len(smoke) <= 100
    assert {(r.date_handled, r.run_order) for r in smoke} == {(dt.date(2025, 3, 14), 0)}
    assert sorted(r.position for r in smoke) == list(range(1, len(smoke) + 1))
    repeat = dp.download_plan(products, granule, "2025-03-24", days_gap=10, lookback_days=0,
                              allow_repeat=True, max_downloads=1000).collect()
    reasons = {r.reason for r in repeat}
    assert "repeat" in reasons and len(repeat) <= 1000 and len(repeat) >= len(smoke)
    uncapped = dp.download_plan(products, granule, "2025-03-24", days_gap=10, lookback_days=0).count()
    assert len(smoke) == min(100, uncapped)


def test_calendar_columns_equal_run_days(spark):
    from granary.functions.calendar import calendars_of
    runs = spark.createDataFrame([(dt.date(2024, 1, 30),), (dt.date(2025, 5, 4),)], "today date")
    for lookback in (15, 0):
        got = sorted((r.today, r.date_handled, r.run_order) for r in calendars_of(runs, lookback_days=lookback).collect())
        expected = sorted((t, d, o) for t in (dt.date(2024, 1, 30), dt.date(2025, 5, 4))
                          for d, o in run_days(t, 3, lookback))
        assert got == expected


def test_backfill_calendar_matches_sql(spark, sf_dir, duck):
    from granary.plans import reports as rp
    assert_same_rows(rp.backfill_calendar_job(spark, sf_dir), duck.execute(rp.BACKFILL_CALENDAR_SQL))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_backfill_gaps_matches_sql(spark, request, folder):
    from granary.plans import reports as rp
    from tests.conftest import duck_for
    tables_dir = request.getfixturevalue(folder)
    got = rp.backfill_gaps_job(spark, tables_dir)
    assert_same_rows(got, duck_for(tables_dir).execute(rp.BACKFILL_GAPS_SQL))
    assert got.count() > 0


def test_plan_drift_matches_sql(spark, sf_dir, duck):
    from granary.plans import catch_up as cu
    got = cu.plan_drift_job(spark, sf_dir)
    assert_same_rows(got, duck.execute(cu.PLAN_DRIFT_SQL))
    changes = {r.change for r in got.collect()}
    assert changes <= {"entered", "left"}


def test_the_latest_listing_decides(spark):
    early, late = _ts("2024-02-01 00:00:00"), _ts("2024-02-02 00:00:00")
    rows = [
        # qualifies when first listed, relisted later as another processing level: left out
        ("a", "S2_T32TQM", "S2_T32TQM.SAFE", "Sentinel-2", "Level-1C", _ts("2024-01-20 10:00:00"), early),
        ("a", "S2_T32TQM", "S2_T32TQM.SAFE", "Sentinel-2", "Level-2A", _ts("2024-01-20 10:00:00"), late),
        # first listed on an Antarctic tile name, relisted with a qualifying one: planned
        ("b", "S2_T01AQM", "S2_T01AQM.SAFE", "Sentinel-2", "Level-1C", _ts("2024-01-21 10:00:00"), early),
        ("b", "S2_T32TQM", "S2_T32TQM.SAFE", "Sentinel-2", "Level-1C", _ts("2024-01-21 10:00:00"), late),
        # relisted with an ingestion time outside the run's days: left out
        ("c", "S2_T32TQM", "S2_T32TQM.SAFE", "Sentinel-2", "Level-1C", _ts("2024-01-22 10:00:00"), early),
        ("c", "S2_T32TQM", "S2_T32TQM.SAFE", "Sentinel-2", "Level-1C", _ts("2023-12-01 10:00:00"), late),
    ]
    granule = spark.createDataFrame([], GRANULE)
    plan = dp.download_plan(_products(spark, rows), granule, "2024-01-30").collect()
    assert [(r.uuid, r.title) for r in plan] == [("b", "S2_T32TQM")]


def test_plan_and_catch_up_match_sql_on_odd_rows(spark, odd_dir):
    from granary.plans import catch_up as cu
    from tests.conftest import duck_for
    duck = duck_for(odd_dir)
    assert_same_rows(dp.download_plan_job(spark, odd_dir), duck.execute(dp.DOWNLOAD_PLAN_SQL))
    assert_same_rows(dp.assign_to_days_job(spark, odd_dir), duck.execute(dp.ASSIGN_TO_DAYS_SQL))
    assert_same_rows(cu.catch_up_runs_job(spark, odd_dir), duck.execute(cu.CATCH_UP_RUNS_SQL))
