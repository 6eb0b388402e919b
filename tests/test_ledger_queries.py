"""Catalogue filters, ledger filters, sorts and lookups: against SQL and hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from granary.functions import ledger_filters as lf
from granary.plans import ledger_queries as lq
from granary.schemas import GRANULE, JOB
from tests.conftest import assert_same_rows

CASES = [
    (lq.product_type_filter_job, lq.PRODUCT_TYPE_FILTER_SQL),
    (lq.ingestion_window_job, lq.INGESTION_WINDOW_SQL),
    (lq.tile_filter_job, lq.TILE_FILTER_SQL),
    (lq.antarctica_filter_job, lq.ANTARCTICA_FILTER_SQL),
    (lq.new_granules_job, lq.NEW_GRANULES_SQL),
    (lq.download_candidates_job, lq.DOWNLOAD_CANDIDATES_SQL),
    (lq.product_links_job, lq.PRODUCT_LINKS_SQL),
    (lq.filter_equals_job, lq.FILTER_EQUALS_SQL),
    (lq.filter_boolean_job, lq.FILTER_BOOLEAN_SQL),
    (lq.filter_range_job, lq.FILTER_RANGE_SQL),
    (lq.filter_all_job, lq.FILTER_ALL_SQL),
    (lq.select_fields_job, lq.SELECT_FIELDS_SQL),
    (lq.get_by_key_job, lq.GET_BY_KEY_SQL),
    (lq.any_match_job, lq.ANY_MATCH_SQL),
    (lq.order_rows_job, lq.ORDER_ROWS_SQL),
    (lq.first_row_job, lq.FIRST_ROW_SQL),
    (lq.logs_on_date_job, lq.LOGS_ON_DATE_SQL),
    (lq.jobs_for_date_job, lq.JOBS_FOR_DATE_SQL),
    (lq.granules_on_date_job, lq.GRANULES_ON_DATE_SQL),
    (lq.logs_for_job_job, lq.LOGS_FOR_JOB_SQL),
    (lq.granules_for_job_job, lq.GRANULES_FOR_JOB_SQL),
    (lq.logs_for_granule_job, lq.LOGS_FOR_GRANULE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.execute(sql))


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    from tests.conftest import duck_for
    assert_same_rows(job(spark, odd_dir), duck_for(odd_dir).execute(sql))


def test_range_suffixes(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")

    def ids(clauses):
        return sorted(r.id for r in lf.filter_rows(df, clauses).collect())

    assert ids({"id.ge": 2}) == [3]
    assert ids({"id.gte": 2}) == [2, 3]
    assert ids({"id.le": 2}) == [1]
    assert ids({"id.lte": 2}) == [1, 2]
    assert ids({}) == [1, 2, 3]
    with pytest.raises(ValueError):
        lf.filter_rows(df, {"id.gt": 2})
    bools = spark.createDataFrame([(True,), (False,), (None,)], "v boolean")
    with pytest.raises(ValueError):
        lf.filter_rows(bools, {"v.ge": True})
    assert lf.filter_rows(bools, {"v": True}).count() == 1
    assert lf.filter_rows(bools, {"v": False}).count() == 1
    assert lf.filter_rows(bools, {"v": None}).count() == 1


def test_sort_nulls_and_enum_order(spark):
    df = spark.createDataFrame([(1, "ERROR"), (None, "SUCCESS"), (2, "error")], "v int, download_status string")
    assert [r.v for r in df.orderBy(*lf.sort_columns("v")).collect()] == [1, 2, None]
    assert [r.v for r in df.orderBy(*lf.sort_columns([("v", "desc")])).collect()] == [None, 2, 1]
    statuses = [r.download_status for r in
                df.orderBy(*lf.sort_columns(["download_status"], "granule")).collect()]
    assert statuses == ["SUCCESS", "ERROR", "error"]


def test_any_match_false_is_a_row(spark):
    df = spark.createDataFrame([(1,), (2,)], "id bigint")
    assert lf.any_match(df, {"id": 5}).collect()[0].matched is False
    assert lf.any_match(df, {}).collect()[0].matched is True


def test_select_fields_order(spark, sf_dir):
    rows = lq.select_fields_job(spark, sf_dir).collect()
    full = lq.read_table(spark, sf_dir, "job_log").filter(F.col("log_level") == "ERROR").collect()
    by_id = {r.id: r for r in full}
    keys = [(by_id[r.id].logged_at is not None, by_id[r.id].logged_at, r.id) for r in rows]
    # nulls first, then newest first, ties by id
    for a, b in zip(keys, keys[1:]):
        assert (a[0], ) <= (b[0], )
        if a[0] and b[0]:
            assert a[1] > b[1] or (a[1] == b[1] and a[2] < b[2])


def test_order_rows_ordinals_are_dense(spark, sf_dir):
    rows = lq.order_rows_job(spark, sf_dir).collect()
    assert sorted(r.ordinal for r in rows) == list(range(1, len(rows) + 1))


def test_get_by_key_on_granule_returns_both_copies(spark):
    g = spark.createDataFrame([("a", "t", None, None, None, False, 1, None, "SUCCESS"),
                               ("a", "t", None, None, None, False, 1, None, "ERROR"),
                               ("b", "t", None, None, None, False, 1, None, "ERROR")], GRANULE)
    assert lf.get_by_key(g, "uuid", ["a", "a", "zz"]).count() == 2


def test_user_sql_with_double_equals(spark, sf_dir):
    lq.ledger_views(spark, sf_dir)
    user = spark.sql(lq.LOGS_ON_DATE_USER_SQL.format(day="2025-03-14"))
    assert sorted(user.collect()) == sorted(lq.logs_on_date_job(spark, sf_dir).collect())
    user = spark.sql(lq.GRANULES_FOR_JOB_USER_SQL.format(job_id=1))
    assert sorted(user.collect(), key=repr) == sorted(lq.granules_for_job_job(spark, sf_dir).collect(), key=repr)


def test_first_row_none_when_nothing_passes(spark):
    job = spark.createDataFrame([(1, "n", dt.datetime(2025, 1, 1), None, None, True, 0, "SUCCESS", None)], JOB)
    assert lf.first_row(job, {"status": "FAILED"}, [("start_time", "desc")], "job").count() == 0
