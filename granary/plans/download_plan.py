"""The download plan: which catalogue products a daily run with backfill downloads, for which
handled day, why, and in what order.

A run on ``today`` handles D = today - days_gap and the ``lookback_days`` days before it. Each
product counts once, as its latest listing. It qualifies when its platform and processing level
match exactly, its file name passes the tile rule and its ingestion time lies in the closed
window of a run day; a product in two windows (ingested exactly at midnight) belongs to the day
with the lower run_order. It is planned as 'new' when the ledger has never recorded it, 'retry'
when a ledger row of it failed, and 'repeat' for everything else under ``allow_repeat``.
Positions count from 1 per day by ingestion time, then uuid; a cap keeps the first N per day.

The whole plan is one lazy query: nothing runs until it is written or collected, and the same
``today`` and inputs always give the same plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.calendar import DAYS_GAP, LOOKBACK_DAYS, run_days
from granary.functions.links import DEFAULT_BASE_URL, download_url
from granary.functions.ranking import time_position
from granary.functions.tiles import DEFAULT_TILE_RULE
from granary.operators import selection
from granary.sources.tables import read_table

DEFAULT_TODAY = "2025-05-04"

PLAN_COLUMNS = ["date_handled", "run_order", "position", "uuid", "title", "reason", "download_url"]


def planned_products(products: DataFrame, granule: DataFrame, today=DEFAULT_TODAY,
                     days_gap: int = DAYS_GAP, lookback_days: int = LOOKBACK_DAYS, allow_repeat: bool = False,
                     retry_statuses=selection.RETRY_STATUSES, platform: str = selection.PLATFORM,
                     processing_level: str = selection.PROCESSING_LEVEL,
                     rule: list[str] | None = DEFAULT_TILE_RULE, deduplicated: bool = False) -> DataFrame:
    """The products a run downloads, each with its handled day and reason, before they are put in order.

    ``deduplicated`` says ``products`` already holds one latest listing per uuid.
    """
    days = run_days(today, days_gap, lookback_days)
    first = min(d for d, _ in days)
    last = max(d for d, _ in days) + dt.timedelta(days=1)
    row_ok = (selection.qualifies(platform, processing_level, rule)
              & F.col("ingestion_date").between(selection.ts_lit(first), selection.ts_lit(last)))
    if deduplicated:
        eligible = products.filter(row_ok)
    else:
        eligible = selection.latest_if(products, row_ok, ["title", "ingestion_date"])
    placed = selection.claim_day(eligible, days)
    return selection.with_reason(placed, granule, retry_statuses, allow_repeat)


def plan_rows(products: DataFrame, granule: DataFrame, today=DEFAULT_TODAY, max_downloads: int | None = None,
              base_url: str = DEFAULT_BASE_URL, **options) -> DataFrame:
    """The plan rows with the ingestion time of each product's latest listing.

    ``options`` are those of ``planned_products``.
    """
    if max_downloads is not None and max_downloads < 0:
        raise ValueError("max_downloads must not be negative")
    positioned = time_position(planned_products(products, granule, today, **options), ["date_handled"], "ingestion_date", "uuid",
                               limit=max_downloads)
    return positioned.select(
        "date_handled", F.col("run_order").cast("int").alias("run_order"), "position", "uuid",
        "title", "reason", download_url("uuid", base_url).alias("download_url"), "ingestion_date")


def download_plan(products: DataFrame, granule: DataFrame, today=DEFAULT_TODAY, **options) -> DataFrame:
    """The plan rows ``(date_handled, run_order, position, uuid, title, reason, download_url)``.

    ``options`` are those of ``plan_rows``.
    """
    return plan_rows(products, granule, today, **options).select(*PLAN_COLUMNS)


def cap_downloads(plan: DataFrame, max_downloads: int | None) -> DataFrame:
    """Keep the first ``max_downloads`` rows of each handled day of an uncapped plan."""
    if max_downloads is None:
        return plan
    return plan.filter(F.col("position") <= max_downloads)


def download_plan_job(spark: SparkSession, tables_dir: str, today=DEFAULT_TODAY,
                      **options) -> DataFrame:
    """The download plan over the ``products`` and ``granule`` tables under ``tables_dir``."""
    return download_plan(read_table(spark, tables_dir, "products"),
                         read_table(spark, tables_dir, "granule"), today, **options)


def cap_downloads_job(spark: SparkSession, tables_dir: str, max_downloads: int | None = 100,
                      **options) -> DataFrame:
    """The plan capped per day (default 100, the smoke-run size): date_handled, position, uuid."""
    plan = download_plan_job(spark, tables_dir, max_downloads=max_downloads, **options)
    return plan.select("date_handled", "position", "uuid")


def assign_to_days_job(spark: SparkSession, tables_dir: str, today=DEFAULT_TODAY,
                       days_gap: int = DAYS_GAP, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Every (product, run day) pair whose closed day window holds the product's ingestion time."""
    latest = selection.latest_listing(read_table(spark, tables_dir, "products"), ["ingestion_date"])
    days = run_days(today, days_gap, lookback_days)
    return (selection.assign_to_days(latest, days)
            .select("uuid", "date_handled", F.col("run_order").cast("int").alias("run_order")))


# The same plan in SQL, for the default parameters (today 2025-05-04, no cap).
DOWNLOAD_PLAN_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY listed_at DESC) AS rn FROM products
  ) WHERE rn = 1
), cal AS (
  SELECT DATE '2025-05-01' AS d, 0 AS run_order
  UNION ALL
  SELECT CAST(DATE '2025-05-01' - CAST(16 - i AS INTEGER) AS DATE), CAST(i AS INTEGER) FROM range(1, 16) t(i)
), eligible AS (
  SELECT * FROM latest
  WHERE platform = 'Sentinel-2' AND processing_level = 'Level-1C'
    AND filename NOT LIKE '%T__A%' AND filename NOT LIKE '%T__B%' AND filename NOT LIKE '%T__C%'
    AND NOT (filename LIKE '%T__E%' AND filename NOT LIKE '%T23E%' AND filename NOT LIKE '%T26E%')
), placed AS (
  SELECT e.uuid, e.title, e.ingestion_date, min(c.run_order) AS run_order
  FROM eligible e JOIN cal c
    ON e.ingestion_date >= CAST(c.d AS TIMESTAMP) AND e.ingestion_date <= CAST(c.d AS TIMESTAMP) + INTERVAL 1 DAY
  GROUP BY 1, 2, 3
), reasoned AS (
  SELECT p.*, c.d AS date_handled,
         CASE WHEN g.uuid IS NULL THEN 'new' WHEN g.retry THEN 'retry' END AS reason
  FROM placed p JOIN cal c ON c.run_order = p.run_order
  LEFT JOIN (SELECT uuid, bool_or(download_status IN ('ERROR', 'INVALID')) AS retry
             FROM granule GROUP BY uuid) g ON g.uuid = p.uuid
)
SELECT date_handled, run_order,
       CAST(row_number() OVER (PARTITION BY date_handled ORDER BY ingestion_date, uuid) AS INTEGER) AS position,
       uuid, title, reason,
       'https://catalogue.invalid/odata/v1/Products(''' || uuid || ''')/$value' AS download_url
FROM reasoned WHERE reason IS NOT NULL
"""

# Capped plan in SQL, for the default cap of 100 per day.
CAP_DOWNLOADS_SQL = (
    "SELECT date_handled, position, uuid FROM (" + DOWNLOAD_PLAN_SQL + ") WHERE position <= 100")

# Run-day pairs in SQL, for the default calendar.
ASSIGN_TO_DAYS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY listed_at DESC) AS rn FROM products
  ) WHERE rn = 1
), cal AS (
  SELECT DATE '2025-05-01' AS d, 0 AS run_order
  UNION ALL
  SELECT CAST(DATE '2025-05-01' - CAST(16 - i AS INTEGER) AS DATE), CAST(i AS INTEGER) FROM range(1, 16) t(i)
)
SELECT l.uuid, c.d AS date_handled, c.run_order
FROM latest l JOIN cal c
  ON l.ingestion_date >= CAST(c.d AS TIMESTAMP) AND l.ingestion_date <= CAST(c.d AS TIMESTAMP) + INTERVAL 1 DAY
"""
