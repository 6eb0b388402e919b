"""Properties of whole jobs: a finished run leaves nothing to plan, an upsert applied twice equals
one, and results do not depend on how the input is partitioned."""

from __future__ import annotations

import tempfile

import pyarrow.fs as pafs
from pyspark.sql import functions as F

from granary import schemas
from granary.operators import tables as tb
from granary.plans import download_plan as dp
from granary.plans.daily_ingest import daily_ingest
from granary.session import as_uri
from granary.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _serve(plan_rows, root):
    """Write made-up payload bytes for each planned product under a folder served as file://."""
    fs, base = pafs.FileSystem.from_uri(root)
    for r in plan_rows:
        path = f"{base}/Products('{r.uuid}')/$value"
        fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with fs.open_output_stream(path) as out:
            out.write(f"made-up payload {r.uuid}".encode())


def test_a_finished_run_leaves_only_nothing_to_plan(spark, small_dir):
    products = read_table(spark, small_dir, "products")
    granule = read_table(spark, small_dir, "granule")
    plan = dp.download_plan(products, granule, "2025-04-01").collect()
    assert plan
    remote = as_uri(tempfile.mkdtemp(prefix="granary-remote-"))
    _serve(plan, remote)
    out = as_uri(tempfile.mkdtemp(prefix="granary-run-")) + "/run"
    report = daily_ingest(spark, products, granule, read_table(spark, small_dir, "job"),
                          read_table(spark, small_dir, "job_log"), "2025-04-01", out,
                          as_uri(tempfile.mkdtemp(prefix="granary-archive-")), base_url=remote,
                          finished_at="2025-04-01 06:00:00", partitions=4).collect()
    assert sum(r.succeeded for r in report) == len(plan) and sum(r.failed for r in report) == 0
    next_granule = spark.read.schema(schemas.GRANULE).parquet(f"{out}/granule")
    assert dp.download_plan(products, next_granule, "2025-04-01").count() == 0
    jobs = spark.read.schema(schemas.JOB).parquet(f"{out}/job")
    first_new = read_table(spark, small_dir, "job").agg(F.max("id")).first()[0] + 1
    opened = jobs.filter(F.col("id") >= first_new)
    assert opened.count() == 16 and {r.status for r in opened.collect()} == {"SUCCESS"}
    before = read_table(spark, small_dir, "job")
    assert _rows(jobs.filter(F.col("id") < first_new)) == _rows(before)
    done = next_granule.join(spark.createDataFrame([(r.uuid,) for r in plan], "uuid string"), "uuid")
    assert {r.download_status for r in done.collect()} == {"SUCCESS"}
    assert all(r.checksum and r.s3_location for r in done.collect())


def test_upsert_twice_equals_once(spark, sf_dir):
    granule = read_table(spark, sf_dir, "granule")
    files = read_table(spark, sf_dir, "upsert_files")
    once, _ = tb.csv_upsert(granule, files, "granule")
    twice, _ = tb.csv_upsert(once, files, "granule")
    assert _rows(once) == _rows(twice)


def test_plan_does_not_depend_on_partitioning(spark, sf_dir):
    products = read_table(spark, sf_dir, "products")
    granule = read_table(spark, sf_dir, "granule")
    base = _rows(dp.download_plan(products, granule))
    shuffled = _rows(dp.download_plan(products.repartition(7, "title"), granule.repartition(3)))
    single = _rows(dp.download_plan(products.coalesce(1), granule.coalesce(1)))
    assert base == shuffled == single
