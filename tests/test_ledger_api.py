"""The row-level ledger API over a stored job table."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from granary.plans.ledger_api import LedgerTable
from granary.sources.tables import table_path


def test_row_api_round_trip(spark, small_dir):
    jobs = LedgerTable(spark, table_path(small_dir, "job"), "job")
    total = jobs.frame().count()
    assert jobs.get(1, 999999).count() == 1
    assert jobs.exists({"status": "FAILED"}) == (jobs.frame().filter(F.col("status") == "FAILED").count() > 0)
    assert not jobs.exists({"id": -1})
    latest = jobs.first({"status": "SUCCESS"}, [("start_time", "desc"), "id"]).collect()[0]
    assert latest.status == "SUCCESS"
    assert jobs.get_all({"id.lte": 3}, "id", ["id"]).collect() == [(1,), (2,), (3,)]
    folder = tempfile.mkdtemp(prefix="granary-ledger-api-")
    changed = jobs.commit(jobs.put(1, {"status": "FAILED", "end_time": None}), f"{folder}/v1")
    row = changed.get(1).collect()[0]
    assert row.status == "FAILED" and row.end_time is None
    added = spark.createDataFrame([("manual", "2025-05-04 10:00:00")], "job_name string, start_time string") \
        .withColumn("start_time", F.col("start_time").cast("timestamp_ntz"))
    grown = changed.commit(changed.post(added), f"{folder}/v2")
    assert grown.frame().count() == total + 1
    new_row = grown.get_all({"job_name": "manual"}).collect()[0]
    assert (new_row.status, new_row.needs_review, new_row.review_number) == ("STARTED", True, 0)
    granule = LedgerTable(spark, table_path(small_dir, "granule"), "granule").frame()
    named = [(granule, "downloader_job_id")]
    in_use = granule.filter("downloader_job_id IS NOT NULL").first().downloader_job_id
    with pytest.raises(ValueError):
        grown.delete(in_use, referrers=named)
    with pytest.raises(ValueError):
        grown.delete(new_row.id)
    shrunk = grown.commit(grown.delete(new_row.id, referrers=named), f"{folder}/v3")
    assert shrunk.frame().count() == total
