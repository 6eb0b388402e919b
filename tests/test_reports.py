"""Reports against SQL, approximate reports against their error bounds, and feed parsing edges."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from granary.operators import reports as r
from granary.plans import reports as rp
from granary.schemas import FEED_PAGES, PAYLOAD
from tests.conftest import assert_same_rows, duck_for

CASES = [
    (rp.job_progress_job, rp.JOB_PROGRESS_SQL),
    (rp.error_code_counts_job, rp.ERROR_CODE_COUNTS_SQL),
    (rp.late_arrivals_job, rp.LATE_ARRIVALS_SQL),
    (rp.transfer_attempts_job, rp.TRANSFER_ATTEMPTS_SQL),
    (rp.daily_transfer_volume_job, rp.DAILY_TRANSFER_VOLUME_SQL),
    (rp.retry_backlog_job, rp.RETRY_BACKLOG_SQL),
    (rp.ledger_status_by_day_job, rp.LEDGER_STATUS_BY_DAY_SQL),
    (rp.ledger_changes_job, rp.LEDGER_CHANGES_SQL),
    (rp.job_error_digest_job, rp.JOB_ERROR_DIGEST_SQL),
    (rp.job_summary_job, rp.JOB_SUMMARY_SQL),
    (rp.stranded_granules_job, rp.STRANDED_GRANULES_SQL),
    (rp.orphan_rows_job, rp.ORPHAN_ROWS_SQL),
    (rp.catalog_coverage_job, rp.CATALOG_COVERAGE_SQL),
    (rp.duplicate_listings_job, rp.DUPLICATE_LISTINGS_SQL),
    (rp.tile_listing_counts_job, rp.TILE_LISTING_COUNTS_SQL),
    (rp.missed_by_backfill_job, rp.MISSED_BY_BACKFILL_SQL),
    (rp.payload_checksum_job, rp.PAYLOAD_CHECKSUM_SQL),
    (rp.validate_checksums_job, rp.VALIDATE_CHECKSUMS_SQL),
    (rp.object_location_job, rp.OBJECT_LOCATION_SQL),
    (rp.checksum_feed_job, rp.CHECKSUM_FEED_SQL),
    (rp.checksum_audit_job, rp.CHECKSUM_AUDIT_SQL),
    (rp.transfer_retry_plan_job, rp.TRANSFER_RETRY_PLAN_SQL),
    (rp.listings_as_of_job, rp.LISTINGS_AS_OF_SQL),
    (rp.exception_hotspots_job, rp.EXCEPTION_HOTSPOTS_SQL),
    (rp.tile_archive_gaps_job, rp.TILE_ARCHIVE_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.execute(sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_for(odd_dir).execute(sql))


def _rank_ok(values, v, q, tol=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= (q + tol) * n and at_or_below >= (q - tol) * n


def test_delay_quantiles_within_rank_error(spark, sf_dir, duck):
    got = {row.day: row for row in rp.download_delay_quantiles_job(spark, sf_dir).collect()}
    rows = duck.execute(
        "SELECT CAST(copernicus_ingestion_date AS DATE), "
        "(epoch_us(downloaded_at) - epoch_us(copernicus_ingestion_date)) / 3.6e9 FROM granule "
        "WHERE copernicus_ingestion_date IS NOT NULL AND downloaded_at IS NOT NULL").fetchall()
    groups: dict = {}
    for day, delay in rows:
        groups.setdefault(day, []).append(delay)
    assert set(got) == set(groups)
    for day, values in groups.items():
        row = got[day]
        assert row.n == len(values)
        values = [round(x, 9) for x in values]
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, round(v, 9), q), (day, q)


def test_duration_quantiles_within_rank_error(spark, sf_dir, duck):
    got = {row.job_id: row for row in rp.transfer_duration_quantiles_job(spark, sf_dir).collect()}
    rows = duck.execute(
        "SELECT job_id, (epoch_us(min(event_time) FILTER (WHERE seq = 2)) "
        "- epoch_us(min(event_time) FILTER (WHERE seq = 1))) / 1e6 FROM transfer_event "
        "GROUP BY job_id, uuid HAVING count(*) FILTER (WHERE seq = 1) > 0 AND count(*) FILTER (WHERE seq = 2) > 0"
    ).fetchall()
    groups: dict = {}
    for job, d in rows:
        groups.setdefault(job, []).append(d)
    assert set(got) == set(groups)
    for job, values in groups.items():
        assert got[job].n == len(values)
        assert _rank_ok(values, got[job].p50, 0.5) and _rank_ok(values, got[job].p90, 0.9)


def test_distinct_products_estimate_within_bounds(spark, sf_dir, duck):
    got = {row.day: row for row in rp.distinct_products_approx_job(spark, sf_dir).collect()}
    exact = duck.execute("SELECT CAST(ingestion_date AS DATE), count(*), count(DISTINCT uuid) FROM products "
                         "WHERE ingestion_date IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for day, listings, distinct in exact:
        assert got[day].listings == listings
        allowed = 2 if distinct < 40 else 0.05 * distinct
        assert abs(got[day].approx_products - distinct) <= allowed


def test_md5_edges(spark):
    df = spark.createDataFrame([("a", "p/a", None, b"abc", None), ("b", "p/b", None, b"", None),
                                ("c", "p/c", None, None, None)], PAYLOAD)
    got = dict(r.payload_checksum(df).collect())
    assert got == {"a": "900150983CD24FB0D6963F7D28E17F72", "b": "D41D8CD98F00B204E9800998ECF8427E", "c": None}


def _page(body, status=200, page_start=0, fetched="2025-02-01 00:00:00"):
    t = dt.datetime.fromisoformat(fetched)
    return ("s", "Sentinel-2", "Level-1C", t, t, page_start, 30, t, status, body)


def _brute_force_pages(tables_dir):
    import pyarrow.parquet as pq
    pages = pq.read_table(f"{tables_dir}/feed_pages.parquet").to_pylist()
    parsed = []
    for p in pages:
        try:
            doc = json.loads(p["body"]) if p["body"] else None
        except ValueError:
            doc = None
        feed_obj = doc.get("feed") if isinstance(doc, dict) else None
        if not isinstance(feed_obj, dict):
            feed_obj = None
        parsed.append((p, feed_obj))
    return parsed


def _entries(feed_obj):
    e = feed_obj.get("entry")
    if e is None:
        return []
    return e if isinstance(e, list) else [e]


def _first_named(items, name):
    for it in items or []:
        if it.get("name") == name:
            return it.get("content")
    return None


def _ts_of(text):
    if text is None:
        return None
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).replace(tzinfo=None)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_feed_flatten_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    expected = []
    for p, f in _brute_force_pages(tables_dir):
        if f is None or f.get("opensearch:totalResults") is None or f.get("entry") is None:
            continue
        for i, e in enumerate(_entries(f)):
            expected.append((p["search_id"], p["page_start"], p["fetched_at"], i, e.get("id"), e.get("title"),
                             _ts_of(_first_named(e.get("date"), "ingestiondate"))))
    got = [tuple(r) for r in rp.feed_flatten_job(spark, tables_dir).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_catalog_from_pages_and_completeness_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    best: dict = {}
    stats: dict = {}
    for p, f in _brute_force_pages(tables_dir):
        s = stats.setdefault(p["search_id"], {"total": None, "pages": set(), "ids": set(), "bodies": {}})
        if p["http_status"] != 200 or f is None:
            continue
        total = f.get("opensearch:totalResults")
        if total is not None:
            s["total"] = max(s["total"] or 0, int(total))
        s["pages"].add(p["page_start"])
        s["bodies"][(p["page_start"], p["body"])] = len(_entries(f))
        for i, e in enumerate(_entries(f)):
            s["ids"].add(e.get("id"))
            if total is None or e.get("id") is None:
                continue
            key = (p["search_id"], e["id"])
            rank = (p["page_start"], p["fetched_at"], i)
            if key not in best or rank < best[key][0]:
                best[key] = (rank, (p["search_id"], e["id"], e.get("title"), _first_named(e.get("str"), "filename"),
                                    p["platform_name"], p["processing_level"],
                                    _ts_of(_first_named(e.get("date"), "ingestiondate"))))
    got = [tuple(r) for r in rp.catalog_from_feed_pages_job(spark, tables_dir).collect()]
    assert sorted(got, key=repr) == sorted((v for _, v in best.values()), key=repr)
    comp = {r.search_id: r for r in rp.feed_completeness_job(spark, tables_dir).collect()}
    assert set(comp) == set(stats)
    for sid, s in stats.items():
        ids = {i for i in s["ids"] if i is not None}
        row = comp[sid]
        assert row.reported_total == s["total"]
        assert row.pages_received == len(s["pages"])
        assert row.distinct_entries == len(ids)
        assert row.entry_occurrences == sum(s["bodies"].values())
        assert row.complete == (s["total"] is not None and len(ids) >= s["total"])


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_feed_quarantine_matches_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(rp.feed_quarantine_job(spark, tables_dir), duck_for(tables_dir).execute(rp.FEED_QUARANTINE_SQL))


def test_reports_do_not_depend_on_session_time_zone(spark, sf_dir, duck):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(rp.job_summary_job(spark, sf_dir), duck.execute(rp.JOB_SUMMARY_SQL))
        assert_same_rows(rp.late_arrivals_job(spark, sf_dir), duck.execute(rp.LATE_ARRIVALS_SQL))
        from granary.plans import download_plan as dp
        assert_same_rows(dp.download_plan_job(spark, sf_dir), duck.execute(dp.DOWNLOAD_PLAN_SQL))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_listing_lag_quantiles_within_rank_error(spark, sf_dir, duck):
    got = {row.day: row for row in rp.listing_lag_quantiles_job(spark, sf_dir).collect()}
    rows = duck.execute("""
        WITH l AS (SELECT uuid, arg_max(ingestion_date, listed_at) ing FROM products
                   WHERE ingestion_date IS NOT NULL GROUP BY uuid),
             f AS (SELECT uuid, min(listed_at) first FROM products GROUP BY uuid)
        SELECT CAST(ing AS DATE), (epoch_us(first) - epoch_us(ing)) / 8.64e10 FROM l JOIN f USING (uuid)
    """).fetchall()
    groups: dict = {}
    for day, lag in rows:
        groups.setdefault(day, []).append(round(lag, 9))
    assert set(got) == set(groups)
    for day, values in groups.items():
        row = got[day]
        assert row.products == len(values) and round(row.max_days, 9) == max(values)
        for q, v in ((0.5, row.p50_days), (0.9, row.p90_days), (0.99, row.p99_days)):
            assert _rank_ok(values, round(v, 9), q), (day, q)
