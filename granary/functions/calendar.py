"""The run calendar of a daily run with backfill.

A run on ``today`` handles D = today - days_gap first (run_order 0), then the ``lookback_days``
days before it in date order: D - lookback_days (run_order 1) ... D - 1 (run_order lookback_days).
The calendar depends only on these parameters, so it is built as literals and is at most a few
dozen rows: it is safe to inline into expressions or broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DAYS_GAP = 3
LOOKBACK_DAYS = 15


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def run_days(today: str | dt.date, days_gap: int = DAYS_GAP,
             lookback_days: int = LOOKBACK_DAYS) -> list[tuple[dt.date, int]]:
    """``(date_handled, run_order)`` pairs of one run, in run order."""
    if days_gap < 0 or lookback_days < 0:
        raise ValueError("days_gap and lookback_days must not be negative")
    target = as_date(today) - dt.timedelta(days=days_gap)
    days = [(target, 0)]
    days += [(target - dt.timedelta(days=lookback_days - i + 1), i) for i in range(1, lookback_days + 1)]
    return days


def backfill_calendar(spark: SparkSession, today: str | dt.date, days_gap: int = DAYS_GAP,
                      lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The run calendar as a DataFrame ``(date_handled date, run_order int)``."""
    return spark.createDataFrame(run_days(today, days_gap, lookback_days),
                                 "date_handled date, run_order int")


def run_order_of(day: Column, days: list[tuple[dt.date, int]]) -> Column:
    """run_order of ``day`` in the calendar, null for a day outside it (a literal map lookup)."""
    pairs = []
    for date_handled, order in days:
        pairs += [F.lit(date_handled), F.lit(order)]
    return F.try_element_at(F.create_map(*pairs), day) if pairs else F.lit(None).cast("int")


def calendars_of(runs: DataFrame, today_column: str = "today", days_gap: int = DAYS_GAP,
                 lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The run calendar of every row of ``runs``: ``(today, date_handled, run_order)``.

    The column form of ``run_days``: D = today - days_gap is run_order 0, then
    D - lookback_days ... D - 1 are run_order 1 ... lookback_days.
    """
    today = F.col(today_column)
    target = F.date_sub(today, days_gap)
    back = F.sequence(F.date_sub(target, lookback_days), F.date_sub(target, 1)) if lookback_days else \
        F.array().cast("array<date>")
    days = F.concat(F.array(target), back)
    return (runs.select(today.alias("today"), F.posexplode(days).alias("run_order", "date_handled"))
            .select("today", "date_handled", F.col("run_order").cast("int").alias("run_order")))
