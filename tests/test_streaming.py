"""Streams equal their batch counterparts, across several micro-batches and after a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from granary.operators import reports
from granary.sources.tables import read_table
from granary.streaming import intake, transfers
from granary.streaming.runner import table_stream


def _split_table(tables_dir: str, name: str, order: str, parts: int) -> tuple[str, list[str]]:
    """Copy a stored table into ``parts`` files in arrival order, in a fresh folder."""
    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).sort_by(order)
    folder = tempfile.mkdtemp(prefix=f"granary-{name}-")
    files = []
    step = -(-table.num_rows // parts)
    for i in range(parts):
        chunk = table.slice(i * step, step)
        path = os.path.join(folder, f"{name}-{i:03d}.parquet.staged")
        pq.write_table(chunk, path)
        files.append(path)
    return folder, files


def _release(files, upto):
    for path in files[:upto]:
        if path.endswith(".staged"):
            final = path[: -len(".staged")]
            if not os.path.exists(final):
                os.rename(path, final)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_new_granules_stream_equals_batch_across_restart(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    landing, files = _split_table(tables_dir, "products", "listed_at", 4)
    granule = read_table(spark, tables_dir, "granule")
    work = tempfile.mkdtemp(prefix="granary-stream-")
    sink, checkpoint = f"{work}/sink", f"{work}/checkpoint"
    _release(files, 2)
    intake.new_granules_stream(spark, table_stream(spark, landing, "products", 1), granule, sink, checkpoint)
    _release(files, 4)
    intake.new_granules_stream(spark, table_stream(spark, landing, "products", 1), granule, sink, checkpoint)
    got = intake.read_new_granules(spark, sink)
    assert got.count() == got.select("uuid").distinct().count()
    expected = intake.earliest_new_listings(read_table(spark, tables_dir, "products"), granule)
    assert _rows(got) == _rows(expected)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_transfer_status_stream_equals_batch(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    landing, files = _split_table(tables_dir, "transfer_event", "received_at", 3)
    root = tempfile.mkdtemp(prefix="granary-status-")
    _release(files, 1)
    transfers.transfer_status_stream(spark, table_stream(spark, landing, "transfer_event", 1),
                                     f"{root}/u", f"{root}/cp")
    _release(files, 3)
    transfers.transfer_status_stream(spark, table_stream(spark, landing, "transfer_event", 1),
                                     f"{root}/u", f"{root}/cp")
    got = transfers.read_transfer_status(spark, f"{root}/u")
    expected = transfers.status_aggregation(read_table(spark, tables_dir, "transfer_event"))
    assert _rows(got.select(*expected.columns)) == _rows(expected)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_job_progress_stream_equals_batch_across_restart(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    landing, files = _split_table(tables_dir, "transfer_event", "received_at", 4)
    root = tempfile.mkdtemp(prefix="granary-progress-")
    _release(files, 2)
    transfers.job_progress_stream(spark, table_stream(spark, landing, "transfer_event", 1), root)
    _release(files, 4)
    transfers.job_progress_stream(spark, table_stream(spark, landing, "transfer_event", 1), root)
    got = transfers.read_job_progress(spark, root)
    expected = reports.job_progress(read_table(spark, tables_dir, "transfer_event"))
    assert _rows(got.select(*expected.columns)) == _rows(expected)


def test_job_progress_adds_up_outcomes_that_arrive_in_different_batches(spark):
    folder = tempfile.mkdtemp(prefix="granary-outcomes-")
    root = tempfile.mkdtemp(prefix="granary-progress-")
    batches = [  # events made up for this test
        [("a", 1, "DOWNLOADING"), ("b", 1, "ERROR"), ("c", None, "DOWNLOADING"), (None, 2, "ERROR")],
        [("a", 1, "DOWNLOADING"), ("b", 1, "SUCCESS"), ("c", None, "ERROR"), ("d", None, "SUCCESS")],
        [("a", 1, "ERROR"), ("b", 1, "ERROR"), ("b", 1, "SUCCESS"), ("c", None, "ERROR"), ("e", 3, None)],
    ]
    for i, events in enumerate(batches):
        columns = {name: [event[k] for event in events] for k, name in enumerate(["uuid", "job_id", "status"])}
        pq.write_table(pa.table(columns, pa.schema([("uuid", pa.string()), ("job_id", pa.int64()), ("status", pa.string())])),
                       f"{folder}/transfer_event-{i}.parquet")
        transfers.job_progress_stream(spark, table_stream(spark, folder, "transfer_event"), root)
    got = transfers.read_job_progress(spark, root).select("job_id", "started", "completed", "failed")
    assert _rows(got) == sorted([(1, 2, 1, 1), (2, 1, 0, 1), (3, 1, 0, 0), (None, 2, 1, 1)], key=repr)


def test_job_progress_state_is_kept_without_python(spark, small_dir, monkeypatch):
    """A Python call per transfer would take hours for millions of them."""
    plans = []
    monkeypatch.setattr(transfers, "run_until_caught_up", lambda stream, *_, **__: plans.append(stream._jdf.queryExecution().logical().toString()))
    transfers.job_progress_stream(spark, table_stream(spark, small_dir, "transfer_event"), "unused")
    assert "Aggregate" in plans[0] and "Pandas" not in plans[0]


def test_registered_stream_jobs_run_on_stored_tables(spark, small_dir):
    assert transfers.stream_job_progress_job(spark, small_dir).count() == \
        reports.job_progress(read_table(spark, small_dir, "transfer_event")).count()
    assert intake.stream_new_granules_job(spark, small_dir).count() >= 0


def test_stream_jobs_match_sql(spark, sf_dir, duck):
    from tests.conftest import assert_same_rows
    assert_same_rows(intake.stream_new_granules_job(spark, sf_dir), duck.execute(intake.STREAM_NEW_GRANULES_SQL))
    assert_same_rows(transfers.stream_transfer_status_job(spark, sf_dir),
                     duck.execute(transfers.STREAM_TRANSFER_STATUS_SQL))
    assert_same_rows(transfers.stream_job_progress_job(spark, sf_dir), duck.execute(reports_sql()))


def reports_sql():
    from granary.plans.reports import JOB_PROGRESS_SQL
    return JOB_PROGRESS_SQL


def test_only_touched_parts_of_the_ledger_are_rewritten(spark, small_dir):
    landing, root = tempfile.mkdtemp(prefix="granary-one-"), tempfile.mkdtemp(prefix="granary-ledger-")
    one = read_table(spark, small_dir, "transfer_event").limit(1)
    one.coalesce(1).write.parquet(f"{landing}/transfer_event.parquet")
    transfers.transfer_status_stream(spark, table_stream(spark, landing, "transfer_event"), f"{root}/u", f"{root}/cp",
                                     ledger=read_table(spark, small_dir, "granule"), ledger_root=f"{root}/ledger")
    first, second = sorted(n for n in os.listdir(f"{root}/ledger") if n.startswith("batch_id="))
    assert len(os.listdir(f"{root}/ledger/{first}")) > 20 and len(os.listdir(f"{root}/ledger/{second}")) <= 1


def test_latest_listings_stream_feeds_the_plan(spark, sf_dir):
    from granary.operators.selection import latest_listing
    from granary.plans import download_plan as dp
    landing, files = _split_table(sf_dir, "products", "listed_at", 3)
    root = tempfile.mkdtemp(prefix="granary-latest-")
    _release(files, 1)
    intake.latest_listings_stream(spark, table_stream(spark, landing, "products", 1), f"{root}/u", f"{root}/cp")
    _release(files, 3)
    intake.latest_listings_stream(spark, table_stream(spark, landing, "products", 1), f"{root}/u", f"{root}/cp")
    got = intake.read_latest_listings(spark, f"{root}/u")
    products = read_table(spark, sf_dir, "products")
    expected = latest_listing(products)
    assert _rows(got.select(*expected.columns)) == _rows(expected)
    granule = read_table(spark, sf_dir, "granule")
    assert _rows(dp.download_plan(got, granule, deduplicated=True)) == _rows(dp.download_plan(products, granule))
