"""Reports over the catalogue, the ledger and the transfer events.

Every report is one or two aggregations. Aggregations are combined map-side before their
shuffle, so a hot key (a busy job, tile or day) costs one partial row per task; distinct counts
inside a hot group are spread over (group, value) pairs first. Transfer events may be delivered
twice: rows equal in (uuid, job_id, seq) are copies, so reports that count events once drop
duplicates on that key rather than on whole rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.links import md5_upper, object_key, object_location
from granary.operators import selection
from granary.schemas import DOWNLOAD_STATUSES

EVENT_KEY = ["uuid", "job_id", "seq"]


def distinct_events(transfer_event: DataFrame) -> DataFrame:
    """Transfer events with identical repeated deliveries counted once."""
    return transfer_event.dropDuplicates(EVENT_KEY)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``, wall-clock times without a zone (no DST shifts)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def hours_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / 3.6e9


def seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / 1e6


# --- transfers ----------------------------------------------------------------------------------


def transfer_outcomes(transfer_event: DataFrame) -> DataFrame:
    """Per transfer (uuid, job_id): whether it has a SUCCESS and whether it has an ERROR event."""
    return transfer_event.groupBy("job_id", "uuid").agg(
        F.bool_or(F.col("status") == "SUCCESS").alias("succeeded"),
        F.bool_or(F.col("status") == "ERROR").alias("errored"))


def job_progress(transfer_event: DataFrame) -> DataFrame:
    """Per job: transfers started, completed, failed, settled, in flight, and two flags."""
    per = transfer_outcomes(transfer_event)
    counts = per.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("started"),
        _count_if(F.col("succeeded")).alias("completed"),
        _count_if(F.col("errored") & ~F.col("succeeded")).alias("failed"))
    return progress_columns(counts)


def progress_columns(counts: DataFrame) -> DataFrame:
    """Derive settled, in_flight, any_failed and all_settled from started, completed, failed."""
    settled = F.col("completed") + F.col("failed")
    return counts.select(
        "job_id", F.col("started").cast("bigint").alias("started"),
        F.col("completed").cast("bigint").alias("completed"),
        F.col("failed").cast("bigint").alias("failed"), settled.cast("bigint").alias("settled"),
        (F.col("started") - settled).cast("bigint").alias("in_flight"),
        (F.col("failed") > 0).alias("any_failed"), (F.col("started") == settled).alias("all_settled"))


def error_code_counts(transfer_event: DataFrame) -> DataFrame:
    """Per error code (null its own group): failures, products, jobs, first and last seen."""
    errors = distinct_events(transfer_event.filter(F.col("status") == "ERROR"))
    return errors.groupBy("error_code").agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("uuid").alias("distinct_uuids"),
        F.countDistinct("job_id").alias("distinct_jobs"),
        F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at"))


def late_arrivals(transfer_event: DataFrame, threshold: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per arrival day: events, late events, greatest lag, and outcomes that beat their start.

    Identical deliveries are first collapsed with a count (map-side), so the per-transfer window
    that finds each transfer's first outcome only sees distinct arrivals.
    """
    arrivals = transfer_event.groupBy("uuid", "job_id", "seq", "event_time", "received_at").agg(
        F.count(F.lit(1)).alias("_n"))
    lag = seconds_between(F.col("event_time"), F.col("received_at"))
    transfer = Window.partitionBy("uuid", "job_id")
    first_outcome = F.min(F.when(F.col("seq") == 2, F.col("received_at"))).over(transfer)
    flagged = arrivals.select(
        F.to_date("received_at").alias("day"), lag.alias("_lag"), "_n",
        ((F.col("seq") == 1) & (first_outcome < F.col("received_at"))).alias("_ooo"))
    return flagged.groupBy("day").agg(
        F.sum("_n").cast("bigint").alias("events"),
        F.coalesce(F.sum(F.when(F.col("_lag") > threshold.total_seconds(), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("late_events"),
        F.floor(F.max("_lag")).cast("bigint").alias("max_lag_seconds"),
        F.coalesce(F.sum(F.when(F.coalesce(F.col("_ooo"), F.lit(False)), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("out_of_order"))


def transfer_durations(transfer_event: DataFrame) -> DataFrame:
    """Per transfer with a start and an outcome: seconds from its seq 1 to its seq 2 event."""
    per = transfer_event.groupBy("job_id", "uuid").agg(
        F.min(F.when(F.col("seq") == 1, F.col("event_time"))).alias("_start"),
        F.min(F.when(F.col("seq") == 2, F.col("event_time"))).alias("_end"))
    return (per.filter(F.col("_start").isNotNull() & F.col("_end").isNotNull())
            .select("job_id", "uuid", seconds_between(F.col("_start"), F.col("_end")).alias("duration")))


def transfer_duration_quantiles(transfer_event: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per job: transfers with both events, and approximate 50th and 90th percentile seconds."""
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    return (transfer_durations(transfer_event).groupBy("job_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("job_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def transfer_attempts(transfer_event: DataFrame) -> DataFrame:
    """Per product: attempts, failed attempts, first event and success, last status, error codes.

    Two plain aggregations, per (uuid, job) and then per uuid, instead of several distinct
    aggregates (which would copy every row once per distinct column).
    """
    per_attempt = transfer_event.groupBy("uuid", "job_id").agg(
        F.bool_or(F.col("status") == "ERROR").alias("_failed"),
        F.min("event_time").alias("_first"),
        F.min(F.when(F.col("status") == "SUCCESS", F.col("event_time"))).alias("_first_ok"),
        F.max(F.struct("seq", "status")).alias("_last"),
        F.collect_set("error_code").alias("_codes"))
    last = F.max(F.struct(F.col("job_id"), F.col("_last.seq").alias("seq"), F.col("_last.status").alias("status")))
    return per_attempt.groupBy("uuid").agg(
        F.count(F.lit(1)).alias("attempts"),
        _count_if(F.col("_failed")).alias("failed_attempts"),
        F.min("_first").alias("first_event_at"),
        F.min("_first_ok").alias("first_success_at"),
        last.status.alias("last_status"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_codes")))).alias("error_codes"))


def daily_transfer_volume(transfer_event: DataFrame) -> DataFrame:
    """Per calendar day of event time: settled successes and failures, products and jobs."""
    settled = distinct_events(transfer_event.filter(F.col("status").isin("SUCCESS", "ERROR")))
    return settled.groupBy(F.to_date("event_time").alias("day")).agg(
        _count_if(F.col("status") == "SUCCESS").alias("successes"),
        _count_if(F.col("status") == "ERROR").alias("failures"),
        F.countDistinct("uuid").alias("distinct_uuids"),
        F.countDistinct("job_id").alias("distinct_jobs"))


def transfer_retry_plan(transfer_event: DataFrame, granule: DataFrame) -> DataFrame:
    """Products whose last transfer event (greatest job_id, seq) is an ERROR: the input of a
    targeted retry run, with the last error, how often they were tried, and their ledger rows."""
    per = transfer_event.groupBy("uuid").agg(
        F.max(F.struct("job_id", "seq", "status", "error_code", "error_message")).alias("_last"),
        F.countDistinct("job_id").alias("attempts"))
    failed = per.filter(F.col("_last.status") == "ERROR")
    ledger = granule.groupBy("uuid").agg(F.array_sort(F.collect_set("download_status")).alias("ledger_statuses"))
    return failed.join(ledger, "uuid", "left").select(
        "uuid", F.col("_last.job_id").alias("last_job_id"), F.col("_last.error_code").alias("last_error_code"),
        F.col("_last.error_message").alias("last_error_message"), "attempts",
        F.coalesce(F.col("ledger_statuses"), F.array().cast("array<string>")).alias("ledger_statuses"))


# --- ledger -------------------------------------------------------------------------------------


def retry_backlog(granule: DataFrame, transfer_event: DataFrame) -> DataFrame:
    """Ledger rows in ERROR or INVALID with their attempts and their last error."""
    backlog = granule.filter(F.col("download_status").isin("ERROR", "INVALID"))
    events = transfer_event.join(backlog.select("uuid").distinct(), "uuid", "left_semi")
    last_error = F.max(F.when(F.col("status") == "ERROR",
                              F.struct("job_id", "seq", "error_code", "event_time")))
    history = events.groupBy("uuid").agg(F.countDistinct("job_id").alias("attempts"),
                                         last_error.alias("_err"))
    return backlog.join(history, "uuid", "left").select(
        "uuid", "download_status", "downloader_job_id",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        F.col("_err.error_code").alias("last_error_code"),
        F.col("_err.event_time").alias("last_error_at"))


def ledger_status_by_day(granule: DataFrame) -> DataFrame:
    """Ledger rows and distinct products per ingestion day and stored status."""
    return granule.groupBy(F.to_date("copernicus_ingestion_date").alias("ingestion_day"),
                           "download_status").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("uuid").alias("distinct_uuids"))


def download_delay_quantiles(granule: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per ingestion day: downloaded rows and approximate 50th, 90th and 99th percentile hours."""
    timed = granule.filter(F.col("copernicus_ingestion_date").isNotNull()
                           & F.col("downloaded_at").isNotNull())
    delay = hours_between(F.col("copernicus_ingestion_date"), F.col("downloaded_at"))
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    return (timed.groupBy(F.to_date("copernicus_ingestion_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def normalize_status(status: Column) -> Column:
    """A member's lower-case form becomes the member name; anything else is kept."""
    return F.when(F.lower(status).isin(*[m.lower() for m in DOWNLOAD_STATUSES])
                  & (status == F.lower(status)), F.upper(status)).otherwise(status)


def ledger_changes(granule_legacy: DataFrame, granule: DataFrame) -> DataFrame:
    """Per older-export row: its status then, the statuses now, and removed/changed/unchanged."""
    now = granule.groupBy("uuid").agg(F.array_sort(F.collect_set("download_status")).alias("_now"))
    old = granule_legacy.select("uuid", normalize_status(F.col("download_status")).alias("old_status"))
    joined = old.join(now, "uuid", "left").withColumn(
        "new_statuses", F.coalesce(F.col("_now"), F.array().cast("array<string>")))
    change = (F.when(F.size("new_statuses") == 0, "removed")
              .when((F.size("new_statuses") == 1) & (F.col("new_statuses")[0] == F.col("old_status")),
                    "unchanged")
              .otherwise("changed"))
    return joined.select("uuid", "old_status", "new_statuses", change.alias("change"))


def job_error_digest(job_log: DataFrame, job: DataFrame) -> DataFrame:
    """Per job with ERROR log rows: how many, the first one, and the job's status."""
    errors = job_log.filter((F.col("log_level") == "ERROR") & F.col("job_id").isNotNull())
    first = F.min(F.struct(F.col("logged_at").isNull().alias("_late"), "logged_at", "id", "summary"))
    digest = errors.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("errors"), F.min("logged_at").alias("first_error_at"),
        first.summary.alias("first_error_summary"))
    return digest.join(job.select(F.col("id").alias("job_id"), F.col("status").alias("job_status")),
                       "job_id", "left")


def job_summary(job: DataFrame, granule: DataFrame, transfer_event: DataFrame,
                job_log: DataFrame) -> DataFrame:
    """Per job: status, duration, granules registered, transfers and outcomes, errors logged."""
    registered = (granule.filter(F.col("downloader_job_id").isNotNull())
                  .groupBy(F.col("downloader_job_id").alias("id")).agg(F.count(F.lit(1)).alias("registered")))
    per = transfer_outcomes(transfer_event)
    transfers = per.groupBy(F.col("job_id").alias("id")).agg(
        F.count(F.lit(1)).alias("transfers"), _count_if(F.col("succeeded")).alias("succeeded"),
        _count_if(F.col("errored") & ~F.col("succeeded")).alias("failed"))
    errors = (job_log.filter((F.col("log_level") == "ERROR") & F.col("job_id").isNotNull())
              .groupBy(F.col("job_id").alias("id")).agg(F.count(F.lit(1)).alias("errors_logged")))
    duration = micros_between(F.col("start_time"), F.col("end_time")) / 6e7
    out = (job.select("id", "date_handled", "status", duration.alias("duration_minutes"))
           .join(registered, "id", "left").join(transfers, "id", "left").join(errors, "id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select("id", "date_handled", "status", "duration_minutes",
                      *[F.coalesce(F.col(c), zero).cast("bigint").alias(c)
                        for c in ("registered", "transfers", "succeeded", "failed", "errors_logged")])


def stranded_granules(granule: DataFrame, job: DataFrame,
                      as_of: str | dt.datetime = "2025-05-04 00:00:00") -> DataFrame:
    """Ledger rows left NOT_STARTED or DOWNLOADING by jobs that are no longer running."""
    cutoff = selection.ts_lit(as_of) - F.expr("INTERVAL 24 HOURS")
    gone = job.filter(F.col("status").isin("FAILED", "SUCCESS")
                      | ((F.col("status") == "STARTED") & (F.col("start_time") < cutoff)))
    waiting = granule.filter(F.col("download_status").isin("NOT_STARTED", "DOWNLOADING"))
    return waiting.join(
        gone.select(F.col("id").alias("downloader_job_id"), F.col("status").alias("job_status"),
                    "date_handled"), "downloader_job_id", "inner"
    ).select("uuid", "download_status", "downloader_job_id", "job_status", "date_handled")


def orphan_rows(granule: DataFrame, job_log: DataFrame, job: DataFrame) -> DataFrame:
    """Granule and log rows whose non-null job id names no job."""
    ids = job.select(F.col("id").alias("job_id")).distinct()
    g = (granule.filter(F.col("downloader_job_id").isNotNull())
         .select(F.lit("granule").alias("source_table"), F.col("uuid").alias("row_key"),
                 F.col("downloader_job_id").alias("job_id"))
         .join(ids, "job_id", "left_anti"))
    lg = (job_log.filter(F.col("job_id").isNotNull())
          .select(F.lit("job_log").alias("source_table"), F.col("id").cast("string").alias("row_key"),
                  "job_id")
          .join(ids, "job_id", "left_anti"))
    return g.unionByName(lg).select("source_table", "row_key", "job_id")


# --- catalogue ----------------------------------------------------------------------------------


def catalog_coverage(products: DataFrame, granule: DataFrame) -> DataFrame:
    """Per ingestion day: products listed, qualifying, registered in the ledger, and done."""
    # Only the ingestion time and the qualifying flag of each listing travel to the aggregation.
    listings = products.select("uuid", "listed_at", "ingestion_date",
                               F.coalesce(selection.qualifies(), F.lit(False)).alias("_q"))
    latest = selection.latest_listing(listings, ["ingestion_date", "_q"])
    flags = granule.groupBy("uuid").agg(
        F.bool_or(F.col("download_status").isin("SUCCESS", "ARCHIVED")).alias("_done"))
    joined = (latest.filter(F.col("ingestion_date").isNotNull())
              .join(flags, "uuid", "left"))
    return joined.groupBy(F.to_date("ingestion_date").alias("day")).agg(
        F.count(F.lit(1)).alias("listed"),
        _count_if(F.col("_q")).alias("qualifying"),
        _count_if(F.col("_q") & F.col("_done").isNotNull()).alias("registered"),
        _count_if(F.col("_q") & F.coalesce(F.col("_done"), F.lit(False))).alias("done"))


def distinct_products_approx(products: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per ingestion day: listings, and a HyperLogLog++ estimate of distinct products."""
    return (products.filter(F.col("ingestion_date").isNotNull())
            .groupBy(F.to_date("ingestion_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.approx_count_distinct("uuid", rsd).alias("approx_products")))


def duplicate_listings(products: DataFrame) -> DataFrame:
    """Products listed more than once: copies, relistings, and listings that disagree."""
    described = F.struct("title", "filename", "platform", "processing_level", "ingestion_date")
    rows = products.groupBy(*products.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per = rows.groupBy("uuid").agg(
        F.sum("_copies").alias("listings"), F.count(F.lit(1)).alias("_distinct_rows"),
        F.countDistinct("listed_at").alias("distinct_listings"),
        F.countDistinct(described).alias("_descriptions"))
    return per.filter(F.col("listings") > 1).select(
        "uuid", F.col("listings").cast("bigint").alias("listings"),
        F.col("distinct_listings").cast("bigint").alias("distinct_listings"),
        (F.col("listings") - F.col("_distinct_rows")).cast("bigint").alias("exact_copies"),
        (F.col("_descriptions") > 1).alias("conflicting"))


TILE_PATTERN = r"_T(\d{2}[A-Z]{3})_"


def tile_of(title: Column) -> Column:
    """The five-character tile code in a Sentinel-2 title, null when there is none."""
    return F.nullif(F.regexp_extract(title, TILE_PATTERN, 1), F.lit(""))


def tile_listing_counts(products: DataFrame) -> DataFrame:
    """Listings and distinct products per map tile, null tile included."""
    return products.groupBy(tile_of(F.col("title")).alias("tile")).agg(
        F.count(F.lit(1)).alias("listings"), F.countDistinct("uuid").alias("distinct_products"))


def missed_by_backfill(products: DataFrame, granule: DataFrame, days_gap: int = 3,
                       lookback_days: int = 15) -> DataFrame:
    """Qualifying products first listed after the last scheduled run that covers their day."""
    # The latest listing with an ingestion time decides; only its time and flag are carried.
    q = F.coalesce(selection.qualifies(), F.lit(False))
    latest = F.max(F.when(F.col("ingestion_date").isNotNull(),
                          F.struct("listed_at", q.alias("_q"), "ingestion_date")))
    per = products.groupBy("uuid").agg(latest.alias("_l"), F.min("listed_at").alias("first_listed_at"))
    flat = per.filter(F.col("_l._q")).select("uuid", "first_listed_at", F.col("_l.ingestion_date").alias("ingestion_date"))
    day = F.to_date("ingestion_date")
    late = F.datediff(F.to_date("first_listed_at"), day)
    missed = flat.filter(late > days_gap + lookback_days)
    known = granule.select("uuid").distinct().withColumn("registered", F.lit(True))
    return missed.join(known, "uuid", "left").select(
        "uuid", "ingestion_date", "first_listed_at", late.cast("int").alias("days_late"),
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"))


def listing_lag_quantiles(products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per ingestion day: products, and approximate quantiles of days from ingestion to first
    listing, to choose a lookback that lets backfill runs see late listings.

    A product's day is that of its latest listing with an ingestion time; its lag runs from that
    time to its earliest listing. ``max_days`` is exact.
    """
    latest = F.max(F.when(F.col("ingestion_date").isNotNull(), F.struct("listed_at", "ingestion_date")))
    per = (products.groupBy("uuid").agg(latest.alias("_l"), F.min("listed_at").alias("_first"))
           .filter(F.col("_l").isNotNull())
           .select(F.to_date("_l.ingestion_date").alias("day"),
                   (micros_between(F.col("_l.ingestion_date"), F.col("_first")) / 8.64e10).alias("lag")))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (per.groupBy("day").agg(F.count(F.lit(1)).alias("products"), q.alias("_q"), F.max("lag").alias("max_days"))
            .select("day", "products", F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"),
                    F.col("_q")[2].alias("p99_days"), "max_days"))


# --- payloads -----------------------------------------------------------------------------------


def payload_checksum(payload: DataFrame) -> DataFrame:
    """Upper-case hex MD5 of each payload's bytes."""
    return payload.select("uuid", md5_upper("content").alias("checksum"))


def _equal_ignoring_case(a: Column, b: Column) -> Column:
    return F.upper(a) == F.upper(b)


def validate_checksums(payload: DataFrame) -> DataFrame:
    """Per payload: computed and published MD5, and 'validated', 'invalid' or 'unchecked'."""
    computed = md5_upper("content")
    published = F.col("expected_checksum")
    outcome = (F.when(computed.isNull() | published.isNull(), "unchecked")
               .when(_equal_ignoring_case(computed, published), "validated").otherwise("invalid"))
    return payload.select("uuid", computed.alias("computed"), published.alias("published"),
                          outcome.alias("outcome"))


def apply_validation(granule: DataFrame, validation: DataFrame) -> DataFrame:
    """Ledger effect of a validation: 'validated' sets validated, 'invalid' sets INVALID."""
    effect = validation.groupBy("uuid").agg(
        F.bool_or(F.col("outcome") == "validated").alias("_ok"),
        F.bool_or(F.col("outcome") == "invalid").alias("_bad"))
    j = granule.join(effect, "uuid", "left")
    return j.select(
        *[F.when(F.coalesce(F.col("_ok"), F.lit(False)), F.lit(True)).otherwise(F.col(c)).alias(c)
          if c == "validated" else
          F.when(F.coalesce(F.col("_bad"), F.lit(False)), F.lit("INVALID")).otherwise(F.col(c)).alias(c)
          if c == "download_status" else F.col(c) for c in granule.columns])


def object_locations(payload: DataFrame, bucket: str | None = "granule-archive-eu1") -> DataFrame:
    """The archive key and location of each staged file."""
    key = object_key("object_key", "staged_path")
    return payload.select("uuid", key.alias("key"), object_location(key, bucket).alias("location"))


def checksum_audit(payload: DataFrame, published: DataFrame, granule: DataFrame) -> DataFrame:
    """Per payload: its MD5 against the expected, the published and the ledger checksum."""
    computed = payload.select("uuid", md5_upper("content").alias("computed"), "expected_checksum")
    ledger = (granule.filter(F.col("checksum").isNotNull())
              .join(payload.select("uuid"), "uuid", "left_semi")
              .select("uuid", F.upper("checksum").alias("_ledger")))
    with_pub = computed.join(published.select("uuid", F.col("published_checksum").alias("published")),
                             "uuid", "left")
    ledger_ok = (with_pub.join(ledger, "uuid", "left")
                 .groupBy("uuid").agg(F.bool_or(F.col("_ledger").eqNullSafe(F.col("computed"))).alias("_same"),
                                     F.count("_ledger").alias("_known"))
                 .select("uuid", F.when(F.col("_known") > 0, F.col("_same")).alias("ledger_ok")))
    return with_pub.join(ledger_ok, "uuid", "left").select(
        "uuid", "computed", "published",
        _equal_ignoring_case(F.col("computed"), F.col("expected_checksum")).alias("expected_ok"),
        _equal_ignoring_case(F.col("computed"), F.col("published")).alias("published_ok"),
        "ledger_ok")


# --- replays, logged exceptions and archive gaps ------------------------------------------------------


def listings_as_of(products: DataFrame, run_date: dt.date) -> DataFrame:
    """Each product's latest listing among those made by the end of ``run_date``.

    A run lists the catalogue while it works, so it sees that whole day. The result has the columns of
    ``products`` and can stand in for it when an earlier run is planned again.
    """
    seen = products.filter(F.col("listed_at") < F.lit(run_date + dt.timedelta(days=1)).cast("timestamp_ntz"))
    others = [c for c in products.columns if c not in ("uuid", "listed_at")]
    latest = seen.groupBy("uuid").agg(F.max(F.struct("listed_at", *others)).alias("_latest"))
    return latest.select("uuid", "_latest.*").select(products.columns)


def exception_hotspots(job_log: DataFrame, job: DataFrame) -> DataFrame:
    """Logged exceptions per type and raising file: traces, jobs, failed jobs, first and last time.

    The file is the one in a trace's last frame, and the type is what stands before the first colon of the
    first unindented line after it. A part that a trace lacks is null. Counts are first made per job, so a
    frequent exception is spread over its jobs.
    """
    mark = "Traceback (most recent call last):"
    lines = F.split("details", r"\r?\n")
    traces = (job_log.filter(F.col("details").contains(mark)).select("job_id", "logged_at", lines.alias("lines"))
              .filter(F.array_contains("lines", mark))
              .withColumn("at", F.array_max(F.transform("lines", lambda line, i: F.when(line.rlike(r'^\s*File "'), i)))))
    frame = F.get("lines", F.col("at"))
    after = F.filter("lines", lambda line, i: (i > F.col("at")) & line.rlike(r"^\S"))
    per_job = (traces.select("job_id", "logged_at", F.substring_index(F.get(after, F.lit(0)), ":", 1).alias("exception"),
                             F.when(frame.rlike('".*"'), F.regexp_extract(frame, '"([^"]*)"', 1)).alias("raised_in"))
               .groupBy("exception", "raised_in", "job_id")
               .agg(F.count("*").alias("n"), F.min("logged_at").alias("first"), F.max("logged_at").alias("last")))
    failed = job.filter(F.col("status") == "FAILED").select(F.col("id").alias("job_id"), F.lit(1).alias("failed")).distinct()
    return per_job.join(failed, "job_id", "left").groupBy("exception", "raised_in").agg(
        F.sum("n").alias("traces"), F.count("job_id").alias("jobs"), F.count("failed").alias("failed_jobs"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))


def _tile_and_day(df: DataFrame) -> DataFrame:
    """(uuid, tile, day) from titles that name a map tile and a sensing day; other rows are left out."""
    start = F.instr("title", "_MSIL1C_")
    digits = F.when(start > 0, F.substring(F.col("title"), start + 8, F.lit(8)))
    day = F.when(digits.rlike("^[0-9]{8}$"), F.regexp_replace(digits, "^(....)(..)(..)$", "$1-$2-$3")).try_cast("date")
    tile = F.nullif(F.regexp_extract("title", "_T([0-9]{2}[A-Z]{3})_", 1), F.lit(""))
    return df.select("uuid", tile.alias("tile"), day.alias("day")).filter("tile IS NOT NULL AND day IS NOT NULL")


def tile_archive_gaps(granule: DataFrame, products: DataFrame, min_days: int = 5) -> DataFrame:
    """Per map tile: spans of over ``min_days`` days between archived images, and the products that could fill them.

    Listed products meet the gaps on tile and day, one row per day of a gap, so a busy tile's products
    are not compared with each of its gaps.
    """
    archived = granule.filter(F.col("download_status").isin("SUCCESS", "ARCHIVED"))
    series = Window.partitionBy("tile").orderBy("gap_start")
    gaps = (_tile_and_day(archived).select("tile", F.col("day").alias("gap_start")).distinct()
            .withColumn("gap_end", F.lead("gap_start").over(series))
            .withColumn("days", F.date_diff("gap_end", "gap_start")).filter(F.col("days") > min_days))
    inside = gaps.filter("days > 1").select("tile", "gap_start", F.explode(
        F.sequence(F.date_add("gap_start", 1), F.date_sub("gap_end", 1))).alias("day"))
    listed = _tile_and_day(products).distinct().join(archived.select("uuid"), "uuid", "left_anti")
    fillable = listed.join(inside, ["tile", "day"]).groupBy("tile", "gap_start").agg(F.countDistinct("uuid").alias("fillable"))
    return gaps.join(fillable, ["tile", "gap_start"], "left").select(
        "tile", "gap_start", "gap_end", "days", F.coalesce("fillable", F.lit(0)).cast("bigint").alias("fillable"))
