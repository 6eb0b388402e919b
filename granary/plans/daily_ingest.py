"""A whole daily run: open jobs, plan, register, fetch, hash, publish, record outcomes, close
jobs and log, as one Spark application.

Every step is a DataFrame operation except the transfers, whose outcomes are noted as they happen and
read back, so nothing downstream can repeat a download. The next versions of the ledger tables are
written under ``output_root``; the inputs are never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.calendar import DAYS_GAP, LOOKBACK_DAYS
from granary.functions.links import DEFAULT_BASE_URL
from granary.operators import lifecycle as lc
from granary.operators.transfer import write_manifest
from granary.plans.download_plan import plan_rows
from granary.plans.runs import carry_out


def daily_ingest(spark: SparkSession, products: DataFrame, granule: DataFrame, job: DataFrame,
                 job_log: DataFrame, today, output_root: str, destination: str | None,
                 base_url: str = DEFAULT_BASE_URL, days_gap: int = DAYS_GAP,
                 lookback_days: int = LOOKBACK_DAYS, max_downloads: int | None = None,
                 allow_repeat: bool = False, run_start=None, finished_at=None,
                 published_checksums: DataFrame | None = None, partitions: int | None = None,
                 **fetch_options) -> DataFrame:
    """Run one day with backfill; returns a per-job report and writes the next ledger tables.

    ``output_root`` receives the ``plan`` and what ``granary.plans.runs`` describes: the ledger as it was before
    the first transfer, the outcomes, and the next ``granule`` and ``job`` tables. ``job_log`` holds only the run's new
    log rows, partitioned by the day they were logged, ready to append to the log. With ``published_checksums``
    (``uuid``, ``published_checksum``, as from ``checksum_feed``), fetched payloads are validated:
    a match sets ``validated``, a mismatch sets INVALID, a missing checksum changes nothing.
    """
    run_start = run_start or f"{today} 00:15:00"
    first_id = lc.next_id(job)
    new_jobs = lc.open_jobs(spark, job, today, days_gap, lookback_days, run_start)
    rows = plan_rows(products, granule, today, days_gap=days_gap, lookback_days=lookback_days,
                     max_downloads=max_downloads, allow_repeat=allow_repeat, base_url=base_url)
    plan = write_manifest(rows.withColumn("job_id", (F.lit(first_id) + F.col("run_order")).cast("bigint")),
                          f"{output_root}/plan")
    events = carry_out(plan, new_jobs, granule, job, job_log, output_root, destination, finished_at,
                       published_checksums=published_checksums, partitions=partitions, **fetch_options)
    return run_report(plan, events)


def run_report(plan: DataFrame, events: DataFrame) -> DataFrame:
    """Per job of a run: its day, products planned by reason, and transfers done or failed."""
    outcome = events.filter(F.col("seq") == 2).select("uuid", "job_id", F.col("status").alias("outcome"))
    j = plan.join(outcome, ["uuid", "job_id"], "left")
    return j.groupBy("job_id", "date_handled").agg(
        F.count(F.lit(1)).alias("planned"),
        F.count(F.when(F.col("reason") == "new", 1)).alias("new"),
        F.count(F.when(F.col("reason") == "retry", 1)).alias("retried"),
        F.count(F.when(F.col("reason") == "repeat", 1)).alias("repeated"),
        F.count(F.when(F.col("outcome") == "SUCCESS", 1)).alias("succeeded"),
        F.count(F.when(F.col("outcome") == "ERROR", 1)).alias("failed"))
