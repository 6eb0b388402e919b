"""Report jobs over the stored tables, and their expected results in SQL.

Each ``*_job`` reads the tables under a folder and runs one report from
``granary.operators.reports`` or ``granary.sources.feed`` with its usual parameters. The SQL
constants state the same results over tables registered as views under their own names; reports
whose values are approximate (quantiles, distinct estimates) have none and are tested by their
error bounds instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.calendar import calendars_of
from granary.operators import reports as r
from granary.sources import feed
from granary.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def job_progress_job(spark, tables_dir):
    """Per job: transfers started, completed, failed, settled, in flight."""
    return r.job_progress(*_t(spark, tables_dir, "transfer_event"))


def error_code_counts_job(spark, tables_dir):
    """Transfer failures per error code."""
    return r.error_code_counts(*_t(spark, tables_dir, "transfer_event"))


def late_arrivals_job(spark, tables_dir):
    """Per arrival day: how late and out of order transfer events arrive."""
    return r.late_arrivals(*_t(spark, tables_dir, "transfer_event"))


def transfer_duration_quantiles_job(spark, tables_dir):
    """Per job: approximate median and 90th percentile transfer seconds."""
    return r.transfer_duration_quantiles(*_t(spark, tables_dir, "transfer_event"))


def transfer_attempts_job(spark, tables_dir):
    """Per product: its transfer history."""
    return r.transfer_attempts(*_t(spark, tables_dir, "transfer_event"))


def daily_transfer_volume_job(spark, tables_dir):
    """Settled transfers per calendar day."""
    return r.daily_transfer_volume(*_t(spark, tables_dir, "transfer_event"))


def transfer_retry_plan_job(spark, tables_dir):
    """Products whose last transfer failed, with the last error and their ledger statuses."""
    return r.transfer_retry_plan(*_t(spark, tables_dir, "transfer_event", "granule"))


def retry_backlog_job(spark, tables_dir):
    """Failed or invalid ledger rows awaiting retry."""
    return r.retry_backlog(*_t(spark, tables_dir, "granule", "transfer_event"))


def ledger_status_by_day_job(spark, tables_dir):
    """Ledger rows per ingestion day and status."""
    return r.ledger_status_by_day(*_t(spark, tables_dir, "granule"))


def download_delay_quantiles_job(spark, tables_dir):
    """Per ingestion day: approximate download delay percentiles in hours."""
    return r.download_delay_quantiles(*_t(spark, tables_dir, "granule"))


def ledger_changes_job(spark, tables_dir):
    """An older ledger export compared with the current ledger."""
    return r.ledger_changes(*_t(spark, tables_dir, "granule_legacy", "granule"))


def job_error_digest_job(spark, tables_dir):
    """Per job: ERROR log rows, the first one, and the job's status."""
    return r.job_error_digest(*_t(spark, tables_dir, "job_log", "job"))


def job_summary_job(spark, tables_dir):
    """Per job: status, duration, registrations, transfers and logged errors."""
    return r.job_summary(*_t(spark, tables_dir, "job", "granule", "transfer_event", "job_log"))


def stranded_granules_job(spark, tables_dir, as_of="2025-05-04 00:00:00"):
    """Ledger rows left waiting by jobs that are no longer running."""
    return r.stranded_granules(*_t(spark, tables_dir, "granule", "job"), as_of=as_of)


def orphan_rows_job(spark, tables_dir):
    """Granule and log rows naming a job that does not exist."""
    return r.orphan_rows(*_t(spark, tables_dir, "granule", "job_log", "job"))


def catalog_coverage_job(spark, tables_dir):
    """Per ingestion day: listed, qualifying, registered and done products."""
    return r.catalog_coverage(*_t(spark, tables_dir, "products", "granule"))


def distinct_products_approx_job(spark, tables_dir):
    """Per ingestion day: listings and an estimate of distinct products."""
    return r.distinct_products_approx(*_t(spark, tables_dir, "products"))


def duplicate_listings_job(spark, tables_dir):
    """Products listed more than once."""
    return r.duplicate_listings(*_t(spark, tables_dir, "products"))


def tile_listing_counts_job(spark, tables_dir):
    """Listings and distinct products per map tile."""
    return r.tile_listing_counts(*_t(spark, tables_dir, "products"))


def missed_by_backfill_job(spark, tables_dir):
    """Qualifying products listed too late for any scheduled run of their day."""
    return r.missed_by_backfill(*_t(spark, tables_dir, "products", "granule"))


def payload_checksum_job(spark, tables_dir):
    """Upper-case hex MD5 of each staged payload."""
    return r.payload_checksum(*_t(spark, tables_dir, "payload"))


def validate_checksums_job(spark, tables_dir):
    """Computed against published checksum per payload."""
    return r.validate_checksums(*_t(spark, tables_dir, "payload"))


def object_location_job(spark, tables_dir, bucket="granule-archive-eu1"):
    """The archive key and location of each staged file."""
    return r.object_locations(*_t(spark, tables_dir, "payload"), bucket=bucket)


def checksum_feed_job(spark, tables_dir):
    """Each product's published checksum from the saved responses."""
    return feed.checksum_feed(*_t(spark, tables_dir, "checksum_response"))


def checksum_audit_job(spark, tables_dir):
    """Per payload: its MD5 against the expected, published and ledger checksums."""
    payload, responses, granule = _t(spark, tables_dir, "payload", "checksum_response", "granule")
    return r.checksum_audit(payload, feed.checksum_feed(responses), granule)


def feed_flatten_job(spark, tables_dir):
    """One row per entry occurrence of the saved catalogue pages."""
    return feed.feed_flatten(*_t(spark, tables_dir, "feed_pages"))


def ingestion_date_pick_job(spark, tables_dir):
    """Per entry occurrence: its ingestion date and how many it lists."""
    return feed.ingestion_date_pick(*_t(spark, tables_dir, "feed_pages"))


def catalog_from_feed_pages_job(spark, tables_dir):
    """Catalogue rows per search and product from the good saved pages."""
    return feed.catalog_from_feed_pages(*_t(spark, tables_dir, "feed_pages"))


def feed_completeness_job(spark, tables_dir):
    """Per search: entries received against the reported total."""
    return feed.feed_completeness(*_t(spark, tables_dir, "feed_pages"))


_DISTINCT_EVENTS = ("(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid, job_id, seq) AS rn"
                    " FROM transfer_event) WHERE rn = 1)")
_TILE_DEFAULT = (
    "filename NOT LIKE '%T__A%' AND filename NOT LIKE '%T__B%' AND filename NOT LIKE '%T__C%'"
    " AND NOT (filename LIKE '%T__E%' AND filename NOT LIKE '%T23E%' AND filename NOT LIKE '%T26E%')")

# Expected results in SQL.
JOB_PROGRESS_SQL = """
WITH t AS (SELECT job_id, uuid, bool_or(status = 'SUCCESS') s, bool_or(status = 'ERROR') e
           FROM transfer_event GROUP BY 1, 2),
c AS (SELECT job_id, count(*) started, count(*) FILTER (WHERE s) completed,
             count(*) FILTER (WHERE e AND NOT s) failed FROM t GROUP BY 1)
SELECT job_id, started, completed, failed, completed + failed AS settled,
       started - completed - failed AS in_flight, failed > 0 AS any_failed,
       started = completed + failed AS all_settled FROM c
"""
ERROR_CODE_COUNTS_SQL = f"""
SELECT error_code, count(*) failures, count(DISTINCT uuid) distinct_uuids, count(DISTINCT job_id) distinct_jobs,
       min(event_time) first_at, max(event_time) last_at
FROM {_DISTINCT_EVENTS} WHERE status = 'ERROR' GROUP BY error_code
"""
LATE_ARRIVALS_SQL = """
WITH f AS (
  SELECT *, epoch_us(received_at) - epoch_us(event_time) AS lag_us,
         min(CASE WHEN seq = 2 THEN received_at END) OVER (PARTITION BY uuid, job_id) AS first_out
  FROM transfer_event)
SELECT CAST(received_at AS DATE) AS day, count(*) events,
       count(*) FILTER (WHERE lag_us > 3600000000) late_events,
       CAST(floor(max(lag_us) / 1e6) AS BIGINT) max_lag_seconds,
       count(*) FILTER (WHERE seq = 1 AND first_out < received_at) out_of_order
FROM f GROUP BY 1
"""
TRANSFER_ATTEMPTS_SQL = """
SELECT uuid, count(DISTINCT job_id) attempts,
       count(DISTINCT CASE WHEN status = 'ERROR' THEN job_id END) failed_attempts,
       min(event_time) first_event_at,
       min(CASE WHEN status = 'SUCCESS' THEN event_time END) first_success_at,
       arg_max_null(status, job_id * 100000 + seq) last_status,
       coalesce(list_sort(list_distinct(list(error_code) FILTER (WHERE error_code IS NOT NULL))), []) error_codes
FROM transfer_event GROUP BY uuid
"""
DAILY_TRANSFER_VOLUME_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, count(*) FILTER (WHERE status = 'SUCCESS') successes,
       count(*) FILTER (WHERE status = 'ERROR') failures, count(DISTINCT uuid) distinct_uuids,
       count(DISTINCT job_id) distinct_jobs
FROM {_DISTINCT_EVENTS} WHERE status IN ('SUCCESS', 'ERROR') GROUP BY 1
"""
RETRY_BACKLOG_SQL = f"""
WITH h AS (
  SELECT uuid, count(DISTINCT job_id) attempts,
         arg_max_null(error_code, job_id * 100000 + seq) FILTER (WHERE status = 'ERROR') last_error_code,
         arg_max_null(event_time, job_id * 100000 + seq) FILTER (WHERE status = 'ERROR') last_error_at
  FROM {_DISTINCT_EVENTS} GROUP BY uuid)
SELECT g.uuid, g.download_status, g.downloader_job_id, coalesce(h.attempts, 0) attempts,
       h.last_error_code, h.last_error_at
FROM granule g LEFT JOIN h ON h.uuid = g.uuid
WHERE g.download_status IN ('ERROR', 'INVALID')
"""
LEDGER_STATUS_BY_DAY_SQL = """
SELECT CAST(copernicus_ingestion_date AS DATE) ingestion_day, download_status, count(*) "rows",
       count(DISTINCT uuid) distinct_uuids
FROM granule GROUP BY 1, 2
"""
LEDGER_CHANGES_SQL = """
WITH n AS (SELECT uuid, list_sort(list_distinct(list(download_status))) s FROM granule GROUP BY uuid),
o AS (SELECT uuid, CASE WHEN download_status IN ('not_started','downloading','success','error','invalid','archived')
                        THEN upper(download_status) ELSE download_status END old_status FROM granule_legacy)
SELECT o.uuid, o.old_status, coalesce(n.s, []) new_statuses,
       CASE WHEN n.s IS NULL THEN 'removed' WHEN n.s = [o.old_status] THEN 'unchanged' ELSE 'changed' END change
FROM o LEFT JOIN n ON n.uuid = o.uuid
"""
JOB_ERROR_DIGEST_SQL = """
WITH e AS (SELECT * FROM job_log WHERE log_level = 'ERROR' AND job_id IS NOT NULL),
d AS (SELECT job_id, count(*) errors, min(logged_at) first_error_at,
             arg_min_null(summary, (logged_at IS NULL, logged_at, id)) first_error_summary
      FROM e GROUP BY job_id)
SELECT d.*, j.status job_status FROM d LEFT JOIN job j ON j.id = d.job_id
"""
JOB_SUMMARY_SQL = """
WITH t AS (SELECT job_id, uuid, bool_or(status = 'SUCCESS') s, bool_or(status = 'ERROR') e
           FROM transfer_event GROUP BY 1, 2),
tj AS (SELECT job_id, count(*) transfers, count(*) FILTER (WHERE s) succeeded,
              count(*) FILTER (WHERE e AND NOT s) failed FROM t GROUP BY 1),
g AS (SELECT downloader_job_id id, count(*) registered FROM granule GROUP BY 1),
l AS (SELECT job_id id, count(*) errors_logged FROM job_log WHERE log_level = 'ERROR' GROUP BY 1)
SELECT j.id, j.date_handled, j.status,
       (epoch_us(j.end_time) - epoch_us(j.start_time)) / 6e7 duration_minutes,
       coalesce(g.registered, 0) registered, coalesce(tj.transfers, 0) transfers,
       coalesce(tj.succeeded, 0) succeeded, coalesce(tj.failed, 0) failed,
       coalesce(l.errors_logged, 0) errors_logged
FROM job j LEFT JOIN g ON g.id = j.id LEFT JOIN tj ON tj.job_id = j.id LEFT JOIN l ON l.id = j.id
"""
STRANDED_GRANULES_SQL = """
SELECT g.uuid, g.download_status, g.downloader_job_id, j.status job_status, j.date_handled
FROM granule g JOIN job j ON j.id = g.downloader_job_id
WHERE g.download_status IN ('NOT_STARTED', 'DOWNLOADING')
  AND (j.status IN ('FAILED', 'SUCCESS')
       OR (j.status = 'STARTED' AND j.start_time < TIMESTAMP '2025-05-04 00:00:00' - INTERVAL 24 HOUR))
"""
ORPHAN_ROWS_SQL = """
SELECT 'granule' source_table, uuid row_key, downloader_job_id job_id FROM granule
WHERE downloader_job_id IS NOT NULL AND downloader_job_id NOT IN (SELECT id FROM job)
UNION ALL
SELECT 'job_log', CAST(id AS VARCHAR), job_id FROM job_log
WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM job)
"""
CATALOG_COVERAGE_SQL = f"""
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY listed_at DESC) rn
                          FROM products) WHERE rn = 1),
g AS (SELECT uuid, bool_or(download_status IN ('SUCCESS', 'ARCHIVED')) done FROM granule GROUP BY uuid),
q AS (SELECT l.*, coalesce(platform = 'Sentinel-2' AND processing_level = 'Level-1C' AND {_TILE_DEFAULT}, false) ok,
             g.uuid IS NOT NULL reg, coalesce(g.done, false) done
      FROM l LEFT JOIN g ON g.uuid = l.uuid WHERE l.ingestion_date IS NOT NULL)
SELECT CAST(ingestion_date AS DATE) AS day, count(*) listed, count(*) FILTER (WHERE ok) qualifying,
       count(*) FILTER (WHERE ok AND reg) registered, count(*) FILTER (WHERE ok AND done) done
FROM q GROUP BY 1
"""
DUPLICATE_LISTINGS_SQL = """
WITH d AS (SELECT uuid, title, filename, platform, processing_level, ingestion_date, listed_at, count(*) c
           FROM products GROUP BY ALL)
SELECT uuid, sum(c) listings, count(DISTINCT listed_at) distinct_listings, sum(c) - count(*) exact_copies,
       count(DISTINCT (title, filename, platform, processing_level, ingestion_date)) > 1 conflicting
FROM d GROUP BY uuid HAVING sum(c) > 1
"""
TILE_LISTING_COUNTS_SQL = """
SELECT nullif(regexp_extract(title, '_T([0-9]{2}[A-Z]{3})_', 1), '') tile, count(*) listings,
       count(DISTINCT uuid) distinct_products
FROM products GROUP BY 1
"""
MISSED_BY_BACKFILL_SQL = f"""
WITH f AS (SELECT uuid, min(listed_at) first_listed_at FROM products GROUP BY uuid),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY listed_at DESC) rn
                     FROM products WHERE ingestion_date IS NOT NULL) WHERE rn = 1)
SELECT l.uuid, l.ingestion_date, f.first_listed_at,
       CAST(CAST(f.first_listed_at AS DATE) - CAST(l.ingestion_date AS DATE) AS INTEGER) days_late,
       EXISTS (SELECT 1 FROM granule g WHERE g.uuid = l.uuid) registered
FROM l JOIN f ON f.uuid = l.uuid
WHERE platform = 'Sentinel-2' AND processing_level = 'Level-1C' AND {_TILE_DEFAULT}
  AND CAST(f.first_listed_at AS DATE) - CAST(l.ingestion_date AS DATE) > 18
"""
PAYLOAD_CHECKSUM_SQL = "SELECT uuid, upper(md5(content)) checksum FROM payload"
VALIDATE_CHECKSUMS_SQL = """
SELECT uuid, upper(md5(content)) computed, expected_checksum published,
       CASE WHEN content IS NULL OR expected_checksum IS NULL THEN 'unchecked'
            WHEN upper(md5(content)) = upper(expected_checksum) THEN 'validated' ELSE 'invalid' END outcome
FROM payload
"""
OBJECT_LOCATION_SQL = """
SELECT uuid, coalesce(object_key, regexp_extract(staged_path, '[^/]*$')) AS key,
       'granule-archive-eu1/' || coalesce(object_key, regexp_extract(staged_path, '[^/]*$')) AS location
FROM payload
"""
CHECKSUM_FEED_SQL = """
WITH p AS (SELECT uuid, fetched_at, http_status,
                  CASE WHEN http_status = 200 AND json_valid(body)
                       THEN json_extract_string(body, '$.d.Checksum.Value') END v
           FROM checksum_response)
SELECT uuid, upper(arg_max(v, fetched_at) FILTER (WHERE v IS NOT NULL)) published_checksum,
       max(fetched_at) FILTER (WHERE v IS NOT NULL) fetched_at, count(*) responses
FROM p GROUP BY uuid
"""
CHECKSUM_AUDIT_SQL = """
WITH p AS (SELECT uuid, fetched_at,
                  CASE WHEN http_status = 200 AND json_valid(body)
                       THEN json_extract_string(body, '$.d.Checksum.Value') END v
           FROM checksum_response),
pub AS (SELECT uuid, upper(arg_max(v, fetched_at) FILTER (WHERE v IS NOT NULL)) published FROM p GROUP BY uuid),
c AS (SELECT uuid, upper(md5(content)) computed, expected_checksum FROM payload),
led AS (SELECT c.uuid, bool_or(coalesce(upper(g.checksum) = c.computed, false)) ok
        FROM c JOIN granule g ON g.uuid = c.uuid AND g.checksum IS NOT NULL GROUP BY c.uuid)
SELECT c.uuid, c.computed, pub.published, c.computed = upper(c.expected_checksum) expected_ok,
       c.computed = pub.published published_ok, led.ok ledger_ok
FROM c LEFT JOIN pub ON pub.uuid = c.uuid LEFT JOIN led ON led.uuid = c.uuid
"""


def listing_lag_quantiles_job(spark, tables_dir):
    """Per ingestion day: how long products take to be first listed."""
    return r.listing_lag_quantiles(*_t(spark, tables_dir, "products"))


def backfill_calendar_job(spark, tables_dir, job_name="catalogue-ingest"):
    """The run calendar each recorded daily run should have covered: per run date (the day a job
    of ``job_name`` started), the handled days and their run order."""
    job = read_table(spark, tables_dir, "job")
    runs = (job.filter(F.col("job_name") == job_name)
            .select(F.to_date("start_time").alias("today")).distinct())
    return calendars_of(runs)


def backfill_gaps_job(spark, tables_dir, job_name="catalogue-ingest"):
    """Days a recorded daily run should have handled but opened no job for (a run stopped at the
    deadline, or crashed), so they can be planned again."""
    job = read_table(spark, tables_dir, "job").filter(F.col("job_name") == job_name)
    expected = backfill_calendar_job(spark, tables_dir, job_name)
    opened = job.select(F.to_date("start_time").alias("today"), "date_handled").distinct()
    return expected.join(opened, ["today", "date_handled"], "left_anti")


def feed_quarantine_job(spark, tables_dir):
    """Saved search pages that are not good (bad status, empty, no JSON feed), with the reason."""
    return feed.quarantine(*_t(spark, tables_dir, "feed_pages"))


FEED_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT search_id, page_start, fetched_at,
         CASE WHEN http_status <> 200 THEN 'http status ' || CAST(http_status AS VARCHAR)
              WHEN body IS NULL OR trim(body) = '' THEN 'empty body'
              WHEN NOT json_valid(body) OR coalesce(json_type(body, '$.feed') <> 'OBJECT', true) THEN 'not a JSON feed'
         END reason
  FROM feed_pages) WHERE reason IS NOT NULL
"""
BACKFILL_CALENDAR_SQL = """
WITH runs AS (SELECT DISTINCT CAST(start_time AS DATE) today FROM job WHERE job_name = 'catalogue-ingest')
SELECT today, CAST(today - 3 AS DATE) date_handled, 0 run_order FROM runs
UNION ALL
SELECT today, CAST(today - CAST(19 - i AS INTEGER) AS DATE), CAST(i AS INTEGER) FROM runs, range(1, 16) r(i)
"""
BACKFILL_GAPS_SQL = """
WITH runs AS (SELECT DISTINCT CAST(start_time AS DATE) today FROM job WHERE job_name = 'catalogue-ingest'),
cal AS (
  SELECT today, CAST(today - 3 AS DATE) date_handled, 0 run_order FROM runs
  UNION ALL
  SELECT today, CAST(today - CAST(19 - i AS INTEGER) AS DATE), CAST(i AS INTEGER) FROM runs, range(1, 16) r(i))
SELECT * FROM cal c WHERE NOT EXISTS (
  SELECT 1 FROM job j WHERE j.job_name = 'catalogue-ingest' AND CAST(j.start_time AS DATE) = c.today
    AND j.date_handled = c.date_handled)
"""
TRANSFER_RETRY_PLAN_SQL = """
WITH last AS (
  SELECT uuid, arg_max(status, job_id * 100000 + seq) status, arg_max(job_id, job_id * 100000 + seq) last_job_id,
         arg_max_null(error_code, job_id * 100000 + seq) last_error_code,
         arg_max_null(error_message, job_id * 100000 + seq) last_error_message, count(DISTINCT job_id) attempts
  FROM transfer_event GROUP BY uuid),
led AS (SELECT uuid, list_sort(list_distinct(list(download_status))) s FROM granule GROUP BY uuid)
SELECT l.uuid, l.last_job_id, l.last_error_code, l.last_error_message, l.attempts, coalesce(led.s, []) ledger_statuses
FROM last l LEFT JOIN led ON led.uuid = l.uuid WHERE l.status = 'ERROR'
"""


def listings_as_of_job(spark, tables_dir, run_date="2025-04-20"):
    """The catalogue as a run on ``run_date`` saw it."""
    return r.listings_as_of(*_t(spark, tables_dir, "products"), run_date=dt.date.fromisoformat(run_date))


LISTINGS_AS_OF_SQL = """
SELECT * FROM products WHERE listed_at < TIMESTAMP '2025-04-21'
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY listed_at DESC) = 1
"""


def exception_hotspots_job(spark, tables_dir):
    """Logged exceptions per type and raising file."""
    return r.exception_hotspots(*_t(spark, tables_dir, "job_log", "job"))


EXCEPTION_HOTSPOTS_SQL = r"""
WITH numbered AS (SELECT row_number() OVER () AS trace, job_id, logged_at, string_split_regex(details, '\r?\n') AS lines
                  FROM job_log),
traces AS (SELECT * FROM numbered WHERE list_contains(lines, 'Traceback (most recent call last):')),
line AS (SELECT trace, unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM traces),
frame AS (SELECT trace, max(n) AS n, arg_max(line, n) AS line FROM line
          WHERE regexp_matches(line, '^\s*File "') GROUP BY trace),
raised AS (SELECT line.trace, arg_min(line.line, line.n) AS line FROM line JOIN frame USING (trace)
           WHERE line.n > frame.n AND regexp_matches(line.line, '^\S') GROUP BY line.trace)
SELECT split_part(raised.line, ':', 1) AS exception,
       CASE WHEN len(string_split(frame.line, '"')) > 2 THEN split_part(frame.line, '"', 2) END AS raised_in,
       count(*) AS traces, count(DISTINCT job_id) AS jobs,
       count(DISTINCT job_id) FILTER (WHERE job_id IN (SELECT id FROM job WHERE status = 'FAILED')) AS failed_jobs,
       min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM traces LEFT JOIN frame USING (trace) LEFT JOIN raised USING (trace) GROUP BY ALL
"""


def tile_archive_gaps_job(spark, tables_dir, min_days=5):
    """Gaps in each map tile's archived images, and how many listed products could fill them."""
    return r.tile_archive_gaps(*_t(spark, tables_dir, "granule", "products"), min_days=min_days)


TILE_ARCHIVE_GAPS_SQL = r"""
WITH image AS (
  SELECT uuid, archived, nullif(regexp_extract(title, '_T(\d\d[A-Z]{3})_', 1), '') AS tile,
         TRY_CAST(try_strptime(substr(title, strpos(title, '_MSIL1C_') + 8, 8), '%Y%m%d') AS DATE) AS day
  FROM (SELECT uuid, title, true AS archived FROM granule WHERE download_status IN ('SUCCESS', 'ARCHIVED')
        UNION ALL SELECT uuid, title, false FROM products)
  WHERE strpos(title, '_MSIL1C_') > 0),
series AS (SELECT tile, day AS gap_start, lead(day) OVER (PARTITION BY tile ORDER BY day) AS gap_end
           FROM (SELECT DISTINCT tile, day FROM image WHERE archived AND tile IS NOT NULL AND day IS NOT NULL)),
listed AS (SELECT * FROM image WHERE NOT archived AND NOT EXISTS (
             SELECT 1 FROM granule g WHERE g.uuid = image.uuid AND g.download_status IN ('SUCCESS', 'ARCHIVED')))
SELECT s.tile, gap_start, gap_end, gap_end - gap_start AS days, count(DISTINCT uuid) AS fillable
FROM series s LEFT JOIN listed l ON l.tile = s.tile AND l.day > gap_start AND l.day < gap_end
WHERE gap_end - gap_start > 5 GROUP BY ALL
"""
