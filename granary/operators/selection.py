"""Catalogue selection: product type, ingestion window, tile rule, ledger comparison and run days.

Catalogue listings (``products``) may list a product several times; every operator that speaks
of "products" first reduces the listings to each uuid's latest listing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.functions.calendar import as_date, run_order_of
from granary.functions.tiles import DEFAULT_TILE_RULE, tile_rule

PLATFORM = "Sentinel-2"
PROCESSING_LEVEL = "Level-1C"
RETRY_STATUSES = ("ERROR", "INVALID")

LISTING_COLUMNS = ["uuid", "title", "filename", "platform", "processing_level", "ingestion_date",
                   "listed_at"]


def ts_lit(value: str | dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal; a bare date means 00:00:00."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
        if len(text) == 10:
            text += " 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def product_type_filter(products: DataFrame, platform: str = PLATFORM,
                        processing_level: str = PROCESSING_LEVEL) -> DataFrame:
    """Listings of exactly one platform and processing level (case and spaces count)."""
    return products.filter((F.col("platform") == platform)
                           & (F.col("processing_level") == processing_level))


def ingestion_window(products: DataFrame, start, end, column: str = "ingestion_date") -> DataFrame:
    """Listings with ``start <= ingestion time <= end``; both ends are included."""
    return products.filter(F.col(column).between(ts_lit(start), ts_lit(end)))


def day_window(day) -> tuple[dt.date, dt.date]:
    """A job's closed search window for ``day``: from its midnight to the next one."""
    d = as_date(day)
    return d, d + dt.timedelta(days=1)


def apply_tile_rule(products: DataFrame, rule: list[str] | None = None,
                    column: str = "filename") -> DataFrame:
    """Listings whose file name passes ``rule`` (see ``granary.functions.tiles``)."""
    return products.filter(tile_rule(rule, column))


def antarctica_filter(products: DataFrame, column: str = "filename") -> DataFrame:
    """Listings passing the default rule, which leaves out Antarctic tiles."""
    return products.filter(tile_rule(DEFAULT_TILE_RULE, column))


def qualifies(platform: str = PLATFORM, processing_level: str = PROCESSING_LEVEL,
              rule: list[str] | None = DEFAULT_TILE_RULE) -> Column:
    """Row predicate of a download search: product type and tile rule."""
    return ((F.col("platform") == platform) & (F.col("processing_level") == processing_level)
            & tile_rule(rule))


def latest_listing(products: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per uuid: its listing with the greatest ``listed_at``.

    Listings equal in (uuid, listed_at) are copies, so taking the greatest struct led by
    ``listed_at`` is exact. This is one aggregation by uuid, combined map-side first, so a uuid
    listed very often costs one partial row per task before the shuffle.
    """
    columns = columns or [c for c in LISTING_COLUMNS if c not in ("uuid", "listed_at")]
    best = F.max(F.struct("listed_at", *columns)).alias("_latest")
    return (products.groupBy("uuid").agg(best)
            .select("uuid", *[F.col(f"_latest.{c}").alias(c) for c in columns],
                    F.col("_latest.listed_at").alias("listed_at")))


def latest_if(products: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """One row per uuid whose latest listing meets ``condition``, with ``columns`` of it.

    Exact and cheaper than filtering ``latest_listing``: a listing that fails the row condition
    carries only its time and a false flag into the shuffle, because if it is the latest the
    product is left out whatever its other fields hold.
    """
    ok = F.coalesce(condition, F.lit(False))
    best = F.max(F.struct(F.col("listed_at"), ok.alias("_ok"),
                          *[F.when(ok, F.col(c)).alias(c) for c in columns])).alias("_latest")
    return (products.groupBy("uuid").agg(best).filter(F.col("_latest._ok"))
            .select("uuid", *[F.col(f"_latest.{c}").alias(c) for c in columns],
                    F.col("_latest.listed_at").alias("listed_at")))


def new_granules(products: DataFrame, granule: DataFrame) -> DataFrame:
    """Products no ledger row has recorded, each once, as its latest listing."""
    latest = latest_listing(products, ["title", "ingestion_date"])
    return (latest.join(granule.select("uuid"), "uuid", "left_anti")
            .select("uuid", "title", "ingestion_date"))


def ledger_flags(granule: DataFrame, retry_statuses=RETRY_STATUSES) -> DataFrame:
    """Per ledger uuid: whether any of its rows has a status in ``retry_statuses``."""
    retry = (F.col("download_status").isin(list(retry_statuses)) if retry_statuses
             else F.lit(False))
    return granule.groupBy("uuid").agg(F.bool_or(F.coalesce(retry, F.lit(False))).alias("_retry"))


def with_reason(products: DataFrame, granule: DataFrame, retry_statuses=RETRY_STATUSES,
                allow_repeat: bool = False) -> DataFrame:
    """Add ``reason`` ('new', 'retry' or 'repeat') to one-row-per-uuid products; drop the rest."""
    flags = ledger_flags(granule, retry_statuses)
    reason = (F.when(F.col("_retry").isNull(), "new")
              .when(F.col("_retry"), "retry")
              .when(F.lit(allow_repeat), "repeat"))
    return (products.join(flags, "uuid", "left").withColumn("reason", reason)
            .filter(F.col("reason").isNotNull()).drop("_retry"))


def download_candidates(products: DataFrame, granule: DataFrame, retry_statuses=RETRY_STATUSES,
                        allow_repeat: bool = False) -> DataFrame:
    """Each listed product that is new, failed in the ledger, or any under ``allow_repeat``.

    The reason depends on the ledger alone, so only the distinct uuids of the listings are used.
    """
    listed = products.select("uuid").distinct()
    return with_reason(listed, granule, retry_statuses, allow_repeat).select("uuid", "reason")


def candidate_days(ts: Column) -> tuple[Column, Column]:
    """The day whose closed window holds ``ts``, and the previous day when ``ts`` is midnight."""
    day = F.to_date(ts)
    midnight = ts == day.cast("timestamp_ntz")
    return day, F.when(midnight, F.date_sub(day, 1))


def assign_to_days(products: DataFrame, days: list[tuple[dt.date, int]],
                   ts_column: str = "ingestion_date") -> DataFrame:
    """Pair each row with every run day whose closed one-day window holds its ingestion time.

    The calendar is a literal lookup, so this is a projection with no join or shuffle.
    """
    day, previous = candidate_days(F.col(ts_column))
    return (products.withColumn("date_handled", F.explode(F.array(day, previous)))
            .filter(F.col("date_handled").isNotNull())
            .withColumn("run_order", run_order_of(F.col("date_handled"), days))
            .filter(F.col("run_order").isNotNull()))


def claim_day(products: DataFrame, days: list[tuple[dt.date, int]],
              ts_column: str = "ingestion_date") -> DataFrame:
    """Give each row the one run day that claims it: the lower run_order of its windows."""
    day, previous = candidate_days(F.col(ts_column))
    own, prev = run_order_of(day, days), run_order_of(previous, days)
    run_order = F.least(own, prev)
    date_handled = F.when(own.isNotNull() & (own == run_order), day).otherwise(previous)
    return (products.withColumn("run_order", run_order)
            .filter(F.col("run_order").isNotNull())
            .withColumn("date_handled", date_handled))
