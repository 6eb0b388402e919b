"""Catch-up runs: the daily runs of a range of run dates after an outage, each seeing the
registrations of the runs before it.

Each run registers its 'new' products as NOT_STARTED, which is neither new nor a retry for the
runs after it; nothing is transferred in between, so a 'retry' product is planned again by every
later run whose days include it.

Without a cap the result has a closed form, computed as one query: every product is paired with
each run whose calendar holds its ingestion day (at most lookback_days + 2 runs per product),
a product the ledger does not know is 'new' in the first such run only ('repeat' after that
under allow_repeat), and positions are counted per (run, day). With a cap, a new product beyond
the cap stays unregistered and may be new again the next run, so the runs are planned one after
another, each a distributed query over the checkpointed registrations of the runs before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.functions.calendar import DAYS_GAP, LOOKBACK_DAYS, as_date
from granary.functions.ranking import time_position
from granary.functions.tiles import DEFAULT_TILE_RULE
from granary.operators import selection
from granary.plans.download_plan import plan_rows
from granary.session import shared_root
from granary.sources.tables import read_table

OUTPUT = ["today", "uuid", "date_handled", "run_order", "position", "reason"]


def _order_in_run(day, today, days_gap: int, lookback_days: int):
    """run_order of ``day`` in the run on ``today``, null when the run does not handle it."""
    target = F.date_sub(today, days_gap)
    back = F.datediff(target, day)
    return (F.when(back == 0, F.lit(0))
            .when((back >= 1) & (back <= lookback_days), F.lit(lookback_days + 1) - back))


def catch_up_closed_form(products: DataFrame, granule: DataFrame, first_today, last_today,
                         days_gap: int = DAYS_GAP, lookback_days: int = LOOKBACK_DAYS,
                         allow_repeat: bool = False, retry_statuses=selection.RETRY_STATUSES,
                         platform: str = selection.PLATFORM,
                         processing_level: str = selection.PROCESSING_LEVEL,
                         rule: list[str] | None = DEFAULT_TILE_RULE) -> DataFrame:
    """All runs of the range without a cap, as one query."""
    lo, hi = as_date(first_today), as_date(last_today)
    eligible = selection.latest_if(
        products, selection.qualifies(platform, processing_level, rule) & F.col("ingestion_date").isNotNull(),
        ["title", "ingestion_date"])
    day, previous = selection.candidate_days(F.col("ingestion_date"))
    first_run = F.greatest(F.date_add(F.coalesce(previous, day), days_gap), F.lit(lo))
    last_run = F.least(F.date_add(day, days_gap + lookback_days), F.lit(hi))
    runs = (eligible.withColumn("_day", day).withColumn("_prev", previous)
            .filter(first_run <= last_run)
            .withColumn("today", F.explode(F.sequence(first_run, last_run))))
    own = _order_in_run(F.col("_day"), F.col("today"), days_gap, lookback_days)
    prev = _order_in_run(F.col("_prev"), F.col("today"), days_gap, lookback_days)
    run_order = F.least(own, prev)
    placed = (runs.withColumn("run_order", run_order).filter(F.col("run_order").isNotNull())
              .withColumn("date_handled", F.when(own.isNotNull() & (own == F.col("run_order")), F.col("_day"))
                          .otherwise(F.col("_prev"))))
    flags = selection.ledger_flags(granule, retry_statuses)
    first_seen = F.min("today").over(Window.partitionBy("uuid"))
    reason = (F.when(F.col("_retry").isNull() & (F.col("today") == first_seen), "new")
              .when(F.col("_retry").isNull(), F.when(F.lit(allow_repeat), "repeat"))
              .when(F.col("_retry"), "retry")
              .when(F.lit(allow_repeat), "repeat"))
    reasoned = (placed.join(flags, "uuid", "left").withColumn("reason", reason)
                .filter(F.col("reason").isNotNull()))
    positioned = time_position(reasoned, ["today", "date_handled"], "ingestion_date", "uuid")
    return positioned.select("today", "uuid", "date_handled", F.col("run_order").cast("int").alias("run_order"),
                             "position", "reason")


def catch_up_sequential(spark: SparkSession, products: DataFrame, granule: DataFrame, first_today,
                        last_today, max_downloads: int | None = None, **options) -> DataFrame:
    """The runs one after another, each against the ledger plus earlier registrations."""
    shared_root(spark)
    latest = selection.latest_listing(
        products, ["title", "filename", "platform", "processing_level", "ingestion_date"]).checkpoint()
    ledger = granule.select("uuid", "download_status")
    registered = None
    plans = []
    day = as_date(first_today)
    while day <= as_date(last_today):
        current = ledger if registered is None else ledger.unionByName(registered)
        rows = plan_rows(latest, current, day, max_downloads=max_downloads, deduplicated=True, **options)
        rows = rows.withColumn("today", F.lit(day)).checkpoint()
        plans.append(rows.select(*OUTPUT))
        new = rows.filter(F.col("reason") == "new").select(
            "uuid", F.lit("NOT_STARTED").alias("download_status"))
        registered = new if registered is None else registered.unionByName(new).checkpoint()
        day += dt.timedelta(days=1)
    out = plans[0]
    for p in plans[1:]:
        out = out.unionByName(p)
    return out


def catch_up_runs(spark: SparkSession, products: DataFrame, granule: DataFrame,
                  first_today="2025-04-20", last_today="2025-05-04", max_downloads: int | None = None,
                  **options) -> DataFrame:
    """Plan rows ``(today, uuid, date_handled, run_order, position, reason)`` of every run."""
    if max_downloads is None:
        return catch_up_closed_form(products, granule, first_today, last_today, **options)
    return catch_up_sequential(spark, products, granule, first_today, last_today, max_downloads, **options)


def catch_up_runs_job(spark: SparkSession, tables_dir: str, first_today="2025-04-20",
                      last_today="2025-05-04", **options) -> DataFrame:
    """Catch-up runs over the stored catalogue and ledger."""
    return catch_up_runs(spark, read_table(spark, tables_dir, "products"),
                         read_table(spark, tables_dir, "granule"), first_today, last_today, **options)


def plan_drift(runs: DataFrame) -> DataFrame:
    """Between each run and the run of the next day: products that entered or left the plan of a
    day both runs handle, with their reasons before and after.

    ``runs`` holds plan rows of consecutive run dates (``today``, ``uuid``, ``date_handled``,
    ``reason``). Across catch-up runs only registrations change in between, so products leave
    once registered as 'new'; plans computed from inputs that changed between runs (new listings,
    ledger updates) also show products entering.
    """
    days = runs.select("today", "date_handled").distinct()
    before = (runs.select(F.date_add("today", 1).alias("today"), "date_handled", "uuid",
                          F.col("reason").alias("reason_before"))
              .join(days, ["today", "date_handled"], "left_semi"))
    handled_the_day_before = days.select(F.date_add("today", 1).alias("today"), "date_handled")
    after = (runs.select("today", "date_handled", "uuid", F.col("reason").alias("reason_after"))
             .join(handled_the_day_before, ["today", "date_handled"], "left_semi"))
    joined = before.join(after, ["today", "date_handled", "uuid"], "full_outer")
    change = (F.when(F.col("reason_before").isNull(), "entered")
              .when(F.col("reason_after").isNull(), "left"))
    return (joined.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("today", "date_handled", "uuid", "change", "reason_before", "reason_after"))


def plan_drift_job(spark: SparkSession, tables_dir: str, first_today="2025-04-20",
                   last_today="2025-05-04", **options) -> DataFrame:
    """Plan drift between consecutive catch-up runs over the stored catalogue and ledger."""
    return plan_drift(catch_up_runs_job(spark, tables_dir, first_today, last_today, **options))


# Expected result in SQL for the default range without a cap.
CATCH_UP_RUNS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY listed_at DESC) rn FROM products) WHERE rn = 1
), eligible AS (
  SELECT * FROM latest
  WHERE platform = 'Sentinel-2' AND processing_level = 'Level-1C' AND ingestion_date IS NOT NULL
    AND filename NOT LIKE '%T__A%' AND filename NOT LIKE '%T__B%' AND filename NOT LIKE '%T__C%'
    AND NOT (filename LIKE '%T__E%' AND filename NOT LIKE '%T23E%' AND filename NOT LIKE '%T26E%')
), runs AS (
  SELECT CAST(t AS DATE) today FROM generate_series(TIMESTAMP '2025-04-20', TIMESTAMP '2025-05-04', INTERVAL 1 DAY) s(t)
), cal AS (
  SELECT today, CAST(today - 3 AS DATE) d, 0 run_order FROM runs
  UNION ALL
  SELECT today, CAST(today - CAST(19 - i AS INTEGER) AS DATE), CAST(i AS INTEGER) FROM runs, range(1, 16) r(i)
), placed AS (
  SELECT c.today, e.uuid, e.ingestion_date, min(c.run_order) run_order
  FROM eligible e JOIN cal c
    ON e.ingestion_date >= CAST(c.d AS TIMESTAMP) AND e.ingestion_date <= CAST(c.d AS TIMESTAMP) + INTERVAL 1 DAY
  GROUP BY 1, 2, 3
), g AS (
  SELECT uuid, bool_or(download_status IN ('ERROR', 'INVALID')) retry FROM granule GROUP BY uuid
), reasoned AS (
  SELECT p.*, c.d date_handled,
         CASE WHEN g.uuid IS NULL AND p.today = min(p.today) OVER (PARTITION BY p.uuid) THEN 'new'
              WHEN g.retry THEN 'retry' END reason
  FROM placed p JOIN cal c ON c.today = p.today AND c.run_order = p.run_order
  LEFT JOIN g ON g.uuid = p.uuid
)
SELECT today, uuid, date_handled, run_order,
       CAST(row_number() OVER (PARTITION BY today, date_handled ORDER BY ingestion_date, uuid) AS INTEGER) position,
       reason
FROM reasoned WHERE reason IS NOT NULL
"""

# Plan drift between consecutive runs, in SQL, over the catch-up rows above.
PLAN_DRIFT_SQL = """
WITH runs AS (""" + CATCH_UP_RUNS_SQL + """),
days AS (SELECT DISTINCT today, date_handled FROM runs),
b AS (SELECT CAST(r.today + 1 AS DATE) today, r.date_handled, r.uuid, r.reason reason_before FROM runs r
      WHERE EXISTS (SELECT 1 FROM days d WHERE d.today = CAST(r.today + 1 AS DATE) AND d.date_handled = r.date_handled)),
a AS (SELECT r.today, r.date_handled, r.uuid, r.reason reason_after FROM runs r
      WHERE EXISTS (SELECT 1 FROM days d WHERE d.today = CAST(r.today - 1 AS DATE) AND d.date_handled = r.date_handled))
SELECT coalesce(a.today, b.today) today, coalesce(a.date_handled, b.date_handled) date_handled,
       coalesce(a.uuid, b.uuid) uuid,
       CASE WHEN b.reason_before IS NULL THEN 'entered' ELSE 'left' END change, b.reason_before, a.reason_after
FROM b FULL OUTER JOIN a ON a.today = b.today AND a.date_handled = b.date_handled AND a.uuid = b.uuid
WHERE b.reason_before IS NULL OR a.reason_after IS NULL
"""
