"""Table-change and lifecycle jobs over the stored tables, and their expected results in SQL.

Each job returns the changed table, or the new rows, as a DataFrame. Given ``output``, it first writes the
next version of the table there, never over a path it reads. A version that breaks a declared constraint where the
stored table keeps it is refused, except after CSV files, which may bring any value that casts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary import schemas
from granary.operators import lifecycle as lc
from granary.operators import tables as tb
from granary.plans import download_plan as dp
from granary.session import written_once
from granary.sources.tables import read_table


def _finish(spark: SparkSession, df: DataFrame, output: str | None, before: DataFrame | None = None, table: str | None = None) -> DataFrame:
    if output is None:
        return df
    if table:
        tb.refuse_new_violations(table, df, before)
    tb.write_table(df, output)
    return spark.read.schema(df.schema).parquet(output)


def _append(rows: DataFrame, table: DataFrame, name: str, output: str | None) -> DataFrame:
    """The new ``rows``; given ``output``, the table with them is written there first."""
    if output is None:
        return rows
    rows = written_once(rows, "appended")
    _finish(rows.sparkSession, table.unionByName(rows.select(table.columns)), output, table, name)
    return rows


def constraint_violations_job(spark, tables_dir):
    """Declared-constraint violations of granule, job and job_log."""
    return tb.constraint_violations({n: read_table(spark, tables_dir, n)
                                     for n in ("granule", "job", "job_log")})


# Default update batch: job 5 failed with its end time cleared; job 999999 does not exist.
DEFAULT_JOB_UPDATES = [(5, {"status": "FAILED", "end_time": None}), (999999, {"status": "SUCCESS"})]


def update_by_key_job(spark, tables_dir, updates=None, table="job", output=None):
    """The table with the given columns of the given keys set, null included."""
    updates = DEFAULT_JOB_UPDATES if updates is None else updates
    df = read_table(spark, tables_dir, table)
    key = schemas.KEYS[table]
    batch = tb.update_batch(spark, updates, key, schemas.TABLES[table])
    return _finish(spark, tb.update_by_key(df, batch, key), output, df, table)


def delete_by_key_job(spark, tables_dir, table="granule", keys=None, output=None):
    """``table`` without the rows of ``keys``, a list or a DataFrame of one column.

    By default these are the products with an ARCHIVED granule row. Jobs that any row still names are not deleted.
    """
    df = read_table(spark, tables_dir, table)
    key = schemas.KEYS[table]
    if keys is None:
        if table != "granule":
            raise ValueError(f"name the keys to delete from {table}")
        keys = df.filter(F.col("download_status") == "ARCHIVED").select("uuid")
    if table == "job":
        return delete_jobs_job(spark, tables_dir, keys, output)
    if not isinstance(keys, DataFrame):
        keys = spark.createDataFrame([(k,) for k in keys], f"{key} {df.schema[key].dataType.simpleString()}")
    return _finish(spark, tb.delete_by_key(df, keys, key), output, df, table)


def delete_jobs_job(spark, tables_dir, ids, output=None):
    """The job table without ``ids``; refused if any granule, log or event row names one."""
    job = read_table(spark, tables_dir, "job")
    refs = [(read_table(spark, tables_dir, "granule"), "downloader_job_id"),
            (read_table(spark, tables_dir, "job_log"), "job_id"),
            (read_table(spark, tables_dir, "transfer_event"), "job_id")]
    keys = ids if isinstance(ids, DataFrame) else spark.createDataFrame([(i,) for i in ids], "id bigint")
    return _finish(spark, tb.delete_jobs(job, keys, refs), output, job, "job")


def csv_upsert_job(spark, tables_dir, table="granule", output=None):
    """The ledger table after merging every uploaded CSV file aimed at it."""
    merged, _ = tb.csv_upsert(read_table(spark, tables_dir, table),
                              read_table(spark, tables_dir, "upsert_files"), table)
    return _finish(spark, merged, output)


def csv_upsert_report_job(spark, tables_dir, table="granule"):
    """Per uploaded file for ``table``: applied or rejected, and its data rows."""
    _, report = tb.csv_upsert(read_table(spark, tables_dir, table),
                              read_table(spark, tables_dir, "upsert_files"), table)
    return report


def schema_conform_job(spark, tables_dir):
    """The older granule export in the current granule schema."""
    return tb.schema_conform(read_table(spark, tables_dir, "granule_legacy"))


def open_jobs_job(spark, tables_dir, today=dp.DEFAULT_TODAY, days_gap=3, lookback_days=15,
                  run_start=None, job_name=lc.JOB_NAME, output=None):
    """The new STARTED job rows of a daily run."""
    job = read_table(spark, tables_dir, "job")
    return _append(lc.open_jobs(spark, job, today, days_gap, lookback_days, run_start, job_name), job, "job", output)


def register_granules_job(spark, tables_dir, today=dp.DEFAULT_TODAY, max_downloads=None, output=None, **options):
    """NOT_STARTED ledger rows for the new products of the (capped) plan."""
    granule = read_table(spark, tables_dir, "granule")
    rows = dp.plan_rows(read_table(spark, tables_dir, "products"), granule, today, max_downloads=max_downloads, **options)
    return _append(lc.register_granules(rows, lc.next_id(read_table(spark, tables_dir, "job"))), granule, "granule", output)


def close_jobs_job(spark, tables_dir, as_of="2025-05-04 00:00:00", output=None):
    """The job table with settled STARTED jobs marked SUCCESS."""
    job = read_table(spark, tables_dir, "job")
    return _finish(spark, lc.close_jobs(job, read_table(spark, tables_dir, "transfer_event"), as_of), output, job, "job")


def fail_stale_jobs_job(spark, tables_dir, as_of="2025-05-04 00:00:00", failed_ids=(), output=None):
    """The job table with raised and overdue jobs marked FAILED."""
    job = read_table(spark, tables_dir, "job")
    return _finish(spark, lc.fail_stale_jobs(job, as_of, failed_ids), output, job, "job")


def apply_transfers_job(spark, tables_dir, output=None):
    """The next granule ledger after the transfer outcome events."""
    granule = read_table(spark, tables_dir, "granule")
    return _finish(spark, lc.apply_transfers(granule, read_table(spark, tables_dir, "transfer_event")), output, granule, "granule")


def apply_transfers_report_job(spark, tables_dir):
    """How many distinct transfer events there are, and how many of them the granule ledger takes in."""
    return lc.applied_events(read_table(spark, tables_dir, "granule"), read_table(spark, tables_dir, "transfer_event"))


def append_logs_job(spark, tables_dir, output=None):
    """Log rows to append for every transfer event not logged before."""
    log = read_table(spark, tables_dir, "job_log")
    return _append(lc.append_logs(read_table(spark, tables_dir, "transfer_event"), log), log, "job_log", output)


def failure_logs_job(spark, tables_dir):
    """ERROR log rows for every failed transfer."""
    return lc.failure_logs(read_table(spark, tables_dir, "transfer_event"))


# Expected results in SQL.
APPLY_TRANSFERS_REPORT_SQL = """
SELECT count(*) AS events, count(*) FILTER (uuid IN (SELECT uuid FROM granule)) AS applied
FROM (SELECT DISTINCT uuid, job_id, seq FROM transfer_event)
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'granule' table_name, uuid row_key, 'duplicate_key' rule, 'uuid' column_name
FROM granule WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(*) > 1
UNION ALL SELECT 'job', CAST(id AS VARCHAR), 'duplicate_key', 'id' FROM job WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'job_log', CAST(id AS VARCHAR), 'duplicate_key', 'id' FROM job_log WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'granule', uuid, 'not_null', 'title' FROM granule WHERE title IS NULL
UNION ALL SELECT 'granule', uuid, 'not_null', 'validated' FROM granule WHERE validated IS NULL
UNION ALL SELECT 'granule', uuid, 'not_null', 'download_status' FROM granule WHERE download_status IS NULL
UNION ALL SELECT 'granule', uuid, 'too_long', 'uuid' FROM granule WHERE length(uuid) > 256
UNION ALL SELECT 'granule', uuid, 'too_long', 'title' FROM granule WHERE length(title) > 512
UNION ALL SELECT 'granule', uuid, 'too_long', 'checksum' FROM granule WHERE length(checksum) > 512
UNION ALL SELECT 'granule', uuid, 'too_long', 's3_location' FROM granule WHERE length(s3_location) > 1024
UNION ALL SELECT 'granule', uuid, 'enum', 'download_status' FROM granule
  WHERE download_status NOT IN ('NOT_STARTED','DOWNLOADING','SUCCESS','ERROR','INVALID','ARCHIVED')
UNION ALL SELECT 'job', CAST(id AS VARCHAR), 'not_null', 'job_name' FROM job WHERE job_name IS NULL
UNION ALL SELECT 'job', CAST(id AS VARCHAR), 'not_null', 'start_time' FROM job WHERE start_time IS NULL
UNION ALL SELECT 'job', CAST(id AS VARCHAR), 'not_null', 'needs_review' FROM job WHERE needs_review IS NULL
UNION ALL SELECT 'job', CAST(id AS VARCHAR), 'not_null', 'review_number' FROM job WHERE review_number IS NULL
UNION ALL SELECT 'job', CAST(id AS VARCHAR), 'not_null', 'status' FROM job WHERE status IS NULL
UNION ALL SELECT 'job', CAST(id AS VARCHAR), 'too_long', 'job_name' FROM job WHERE length(job_name) > 128
UNION ALL SELECT 'job', CAST(id AS VARCHAR), 'too_long', 'error_summary' FROM job WHERE length(error_summary) > 1024
UNION ALL SELECT 'job', CAST(id AS VARCHAR), 'enum', 'status' FROM job WHERE status NOT IN ('STARTED','SUCCESS','FAILED')
UNION ALL SELECT 'job_log', CAST(id AS VARCHAR), 'not_null', 'logged_at' FROM job_log WHERE logged_at IS NULL
UNION ALL SELECT 'job_log', CAST(id AS VARCHAR), 'not_null', 'log_level' FROM job_log WHERE log_level IS NULL
UNION ALL SELECT 'job_log', CAST(id AS VARCHAR), 'too_long', 'summary' FROM job_log WHERE length(summary) > 512
UNION ALL SELECT 'job_log', CAST(id AS VARCHAR), 'enum', 'log_level' FROM job_log WHERE log_level NOT IN ('INFO','WARNING','ERROR')
"""
UPDATE_BY_KEY_SQL = """
SELECT id, job_name, start_time, CASE WHEN id = 5 THEN NULL ELSE end_time END end_time, date_handled,
       needs_review, review_number, CASE WHEN id = 5 THEN 'FAILED' ELSE status END status, error_summary
FROM job
"""
DELETE_BY_KEY_SQL = """
SELECT * FROM granule WHERE uuid NOT IN (SELECT uuid FROM granule WHERE download_status = 'ARCHIVED')
"""
SCHEMA_CONFORM_SQL = """
SELECT uuid, title, copernicus_ingestion_date, downloaded_at, CAST(NULL AS VARCHAR) checksum, validated,
       downloader_job_id, s3_location,
       CASE WHEN download_status IN ('not_started','downloading','success','error','invalid','archived')
            THEN upper(download_status) ELSE download_status END download_status
FROM granule_legacy
"""
OPEN_JOBS_SQL = """
WITH cal AS (
  SELECT DATE '2025-05-01' AS d, 0 AS run_order
  UNION ALL
  SELECT CAST(DATE '2025-05-01' - CAST(16 - i AS INTEGER) AS DATE), CAST(i AS INTEGER) FROM range(1, 16) t(i))
SELECT (SELECT max(id) FROM job) + 1 + run_order id, 'catalogue-ingest' job_name,
       TIMESTAMP '2025-05-04 00:15:00' start_time, CAST(NULL AS TIMESTAMP) end_time, d date_handled,
       true needs_review, 0 review_number, 'STARTED' status, CAST(NULL AS VARCHAR) error_summary
FROM cal
"""
REGISTER_GRANULES_SQL = """
WITH plan AS (""" + dp.DOWNLOAD_PLAN_SQL + """),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY listed_at DESC) rn FROM products) WHERE rn = 1)
SELECT p.uuid, p.title, l.ingestion_date copernicus_ingestion_date, CAST(NULL AS TIMESTAMP) downloaded_at,
       CAST(NULL AS VARCHAR) checksum, false validated, (SELECT max(id) FROM job) + 1 + p.run_order downloader_job_id,
       CAST(NULL AS VARCHAR) s3_location, 'NOT_STARTED' download_status
FROM plan p JOIN l ON l.uuid = p.uuid WHERE p.reason = 'new'
"""
CLOSE_JOBS_SQL = """
WITH t AS (SELECT job_id, uuid, bool_or(status IN ('SUCCESS', 'ERROR')) settled FROM transfer_event GROUP BY 1, 2),
s AS (SELECT job_id, bool_and(settled) settled FROM t GROUP BY 1),
c AS (SELECT j.*, j.status = 'STARTED' AND coalesce(s.settled, true) closing FROM job j LEFT JOIN s ON s.job_id = j.id)
SELECT id, job_name, start_time, CASE WHEN closing THEN TIMESTAMP '2025-05-04 00:00:00' ELSE end_time END end_time,
       date_handled, needs_review, review_number, CASE WHEN closing THEN 'SUCCESS' ELSE status END status, error_summary
FROM c
"""
FAIL_STALE_JOBS_SQL = """
SELECT id, job_name, start_time, end_time, date_handled, needs_review, review_number,
       CASE WHEN status = 'STARTED' AND TIMESTAMP '2025-05-04 00:00:00' >
                 CAST(CAST(start_time AS DATE) AS TIMESTAMP) + INTERVAL 23 HOUR + INTERVAL 30 MINUTE
            THEN 'FAILED' ELSE status END status, error_summary
FROM job
"""
APPLY_TRANSFERS_SQL = """
WITH s AS (
  SELECT uuid, arg_max(status, job_id * 100000 + seq) last_status,
         arg_max_null(checksum, job_id * 100000 + seq) FILTER (WHERE status = 'SUCCESS') ok_checksum,
         arg_max_null(s3_location, job_id * 100000 + seq) FILTER (WHERE status = 'SUCCESS') ok_location,
         arg_max_null(event_time, job_id * 100000 + seq) FILTER (WHERE status = 'SUCCESS') ok_time,
         count(*) FILTER (WHERE status = 'SUCCESS') n_ok
  FROM transfer_event GROUP BY uuid)
SELECT g.uuid, g.title, g.copernicus_ingestion_date,
       CASE WHEN s.n_ok > 0 THEN s.ok_time ELSE g.downloaded_at END downloaded_at,
       CASE WHEN s.n_ok > 0 THEN s.ok_checksum ELSE g.checksum END checksum,
       CASE WHEN s.n_ok > 0 THEN false ELSE g.validated END validated,
       g.downloader_job_id,
       CASE WHEN s.n_ok > 0 THEN s.ok_location ELSE g.s3_location END s3_location,
       coalesce(s.last_status, g.download_status) download_status
FROM granule g LEFT JOIN s ON s.uuid = g.uuid
"""
FAILURE_LOGS_SQL = """
SELECT event_time logged_at, job_id, 'ERROR' log_level,
       substr(uuid || ': ' || coalesce(error_message, ''), 1, 512) summary,
       'code ' || coalesce(error_code, '') || ': ' || coalesce(error_message, '') details
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid, job_id, seq) rn FROM transfer_event) WHERE rn = 1)
WHERE status = 'ERROR'
"""
