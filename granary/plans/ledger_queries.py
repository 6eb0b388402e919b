"""Inspection queries over the ledger and the catalogue.

Each ``*_job`` function reads the stored tables under a folder and applies one query with its
usual parameters; the operators they call take DataFrames and any parameters. The SQL constants
state the same results for the default parameters, over tables registered as views under their
own names, and are used to test the DataFrame forms.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions import ledger_filters as lf
from granary.functions.calendar import as_date
from granary.functions.links import DEFAULT_BASE_URL, checksum_url, download_url, product_link
from granary.functions.ordinals import with_ordinal
from granary.operators import selection
from granary.sources.tables import read_table

# --- catalogue filters ------------------------------------------------------------------------


def product_type_filter_job(spark: SparkSession, tables_dir: str, platform: str = selection.PLATFORM,
                            processing_level: str = selection.PROCESSING_LEVEL) -> DataFrame:
    """Listings of one platform and processing level, unchanged."""
    return selection.product_type_filter(read_table(spark, tables_dir, "products"), platform,
                                         processing_level)


def ingestion_window_job(spark: SparkSession, tables_dir: str, start="2025-03-14",
                         end="2025-03-15") -> DataFrame:
    """Listings ingested in a closed window (default: the window of the job for 2025-03-14)."""
    return selection.ingestion_window(read_table(spark, tables_dir, "products"), start, end)


DEFAULT_TILE_FILTER_RULE = ["!A", "!C", "(E,!23E)"]


def tile_filter_job(spark: SparkSession, tables_dir: str,
                    rule: list[str] | None = DEFAULT_TILE_FILTER_RULE) -> DataFrame:
    """Listings whose file name passes ``rule``."""
    return selection.apply_tile_rule(read_table(spark, tables_dir, "products"), rule)


def antarctica_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings passing the default rule that leaves out Antarctic tiles."""
    return selection.antarctica_filter(read_table(spark, tables_dir, "products"))


def new_granules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products the ledger has never recorded, each once."""
    return selection.new_granules(read_table(spark, tables_dir, "products"),
                                  read_table(spark, tables_dir, "granule"))


def download_candidates_job(spark: SparkSession, tables_dir: str,
                            retry_statuses=selection.RETRY_STATUSES,
                            allow_repeat: bool = False) -> DataFrame:
    """Products to download with their reason: new, retry, or repeat under ``allow_repeat``."""
    return selection.download_candidates(read_table(spark, tables_dir, "products"),
                                         read_table(spark, tables_dir, "granule"),
                                         retry_statuses, allow_repeat)


def product_links(products: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Per distinct uuid: its record, payload and published-checksum links."""
    return products.select("uuid").distinct().select(
        "uuid", product_link("uuid", base_url).alias("link"),
        download_url("uuid", base_url).alias("download_url"),
        checksum_url("uuid", base_url).alias("checksum_url"))


def product_links_job(spark: SparkSession, tables_dir: str,
                      base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    return product_links(read_table(spark, tables_dir, "products"), base_url)


# --- ledger filters ---------------------------------------------------------------------------


def filter_equals_job(spark: SparkSession, tables_dir: str, column: str = "downloader_job_id",
                      value=None, table: str = "granule") -> DataFrame:
    """Rows whose ``column`` equals ``value``; a None value means IS NULL."""
    return lf.filter_rows(read_table(spark, tables_dir, table), {column: value})


def filter_boolean_job(spark: SparkSession, tables_dir: str, column: str = "validated",
                       value: bool = True, table: str = "granule") -> DataFrame:
    """Rows whose boolean ``column`` is ``value``; null matches neither."""
    return lf.filter_rows(read_table(spark, tables_dir, table), {column: bool(value)})


def filter_range_job(spark: SparkSession, tables_dir: str, clauses: dict | None = None,
                     table: str = "job") -> DataFrame:
    """Rows passing range clauses (default 100 < id <= 200)."""
    clauses = clauses if clauses is not None else {"id.ge": 100, "id.lte": 200}
    return lf.filter_rows(read_table(spark, tables_dir, table), clauses)


FILTER_ALL_DEFAULT = {
    "download_status": "SUCCESS",
    "validated": False,
    "downloaded_at.gte": "2025-03-14 00:00:00",
    "downloaded_at.le": "2025-03-15 00:00:00",
}


def filter_all_job(spark: SparkSession, tables_dir: str, clauses: dict | None = None,
                   table: str = "granule") -> DataFrame:
    """Rows passing every clause (default: successful, unvalidated downloads of 2025-03-14)."""
    clauses = FILTER_ALL_DEFAULT if clauses is None else clauses
    return lf.filter_rows(read_table(spark, tables_dir, table), clauses)


def select_fields_job(spark: SparkSession, tables_dir: str, clauses: dict | None = None,
                      order_by=None, fields: list[str] | None = None,
                      table: str = "job_log") -> DataFrame:
    """Filter, sort and project (default: error log rows, newest first, as id, job_id, summary)."""
    clauses = {"log_level": "ERROR"} if clauses is None else clauses
    order_by = [("logged_at", "desc"), "id"] if order_by is None else order_by
    fields = ["id", "job_id", "summary"] if fields is None else fields
    return lf.select_fields(read_table(spark, tables_dir, table), clauses, order_by, fields, table)


def get_by_key_job(spark: SparkSession, tables_dir: str, keys=(1, 500, 999999),
                   table: str = "job") -> DataFrame:
    """Rows by primary key; unknown keys give nothing."""
    key = {"granule": "uuid", "job": "id", "job_log": "id"}[table]
    return lf.get_by_key(read_table(spark, tables_dir, table), key, list(keys))


def any_match_job(spark: SparkSession, tables_dir: str, clauses: dict | None = None,
                  table: str = "granule") -> DataFrame:
    """One row: whether any row passes the clauses (default: status INVALID)."""
    clauses = {"download_status": "INVALID"} if clauses is None else clauses
    return lf.any_match(read_table(spark, tables_dir, table), clauses)


def order_rows(df: DataFrame, order_by, table: str | None, columns: list[str]) -> DataFrame:
    """Every row in the given order with ``ordinal``, its 1-based place."""
    ordered = with_ordinal(df.select(*dict.fromkeys(columns + _sort_names(order_by))),
                           lf.sort_columns(order_by, table))
    return ordered.select("ordinal", *columns)


def _sort_names(order_by) -> list[str]:
    if isinstance(order_by, str):
        return [order_by]
    return [o if isinstance(o, str) else o[0] for o in order_by]


def order_rows_job(spark: SparkSession, tables_dir: str, order_by=None,
                   table: str = "granule") -> DataFrame:
    """The granule ledger by status (declared order), newest download, uuid, with ordinals."""
    order_by = [("download_status", "asc"), ("downloaded_at", "desc"), "uuid"] \
        if order_by is None else order_by
    return order_rows(read_table(spark, tables_dir, table), order_by, table,
                      ["uuid", "download_status", "downloaded_at"])


def first_row_job(spark: SparkSession, tables_dir: str, clauses: dict | None = None,
                  order_by=None, table: str = "job") -> DataFrame:
    """The first row after filter and sort (default: the latest failed job)."""
    clauses = {"status": "FAILED"} if clauses is None else clauses
    order_by = [("start_time", "desc"), "id"] if order_by is None else order_by
    return lf.first_row(read_table(spark, tables_dir, table), clauses, order_by, table)


# --- day and job lookups ----------------------------------------------------------------------


def on_day(df: DataFrame, column: str, day) -> DataFrame:
    """Rows whose timestamp ``column`` falls on ``day`` (a half-open range, pushed to the scan)."""
    d = as_date(day)
    lo = selection.ts_lit(d)
    hi = selection.ts_lit(d + dt.timedelta(days=1))
    return df.filter((F.col(column) >= lo) & (F.col(column) < hi))


def logs_on_date_job(spark: SparkSession, tables_dir: str, day="2025-03-14") -> DataFrame:
    """Log rows written on ``day``."""
    return on_day(read_table(spark, tables_dir, "job_log"), "logged_at", day)


def jobs_for_date_job(spark: SparkSession, tables_dir: str, day="2025-03-14") -> DataFrame:
    """Jobs that handled ``day``, whatever their status or name."""
    job = read_table(spark, tables_dir, "job")
    return job.filter(F.col("date_handled") == F.lit(as_date(day)))


def granules_on_date_job(spark: SparkSession, tables_dir: str, day="2025-03-20") -> DataFrame:
    """Granules downloaded on ``day``, whatever their current status."""
    return on_day(read_table(spark, tables_dir, "granule"), "downloaded_at", day)


def logs_for_job_job(spark: SparkSession, tables_dir: str, job_id: int = 1) -> DataFrame:
    """Log rows of one job, known to the job table or not."""
    return lf.filter_rows(read_table(spark, tables_dir, "job_log"), {"job_id": job_id})


def granules_for_job_job(spark: SparkSession, tables_dir: str, job_id: int = 1) -> DataFrame:
    """Granules first registered by one job."""
    return lf.filter_rows(read_table(spark, tables_dir, "granule"), {"downloader_job_id": job_id})


def logs_mentioning(job_log: DataFrame, uuid: str) -> DataFrame:
    """Log rows whose summary or details contain ``uuid`` exactly (case-sensitive)."""
    return job_log.filter(F.coalesce(F.col("summary").contains(uuid), F.lit(False))
                          | F.coalesce(F.col("details").contains(uuid), F.lit(False)))


def logs_for_granule_job(spark: SparkSession, tables_dir: str, uuid: str | None = None) -> DataFrame:
    """Every log row that mentions one product; by default the ledger's smallest uuid."""
    if uuid is None:
        uuid = read_table(spark, tables_dir, "granule").agg(F.min("uuid")).first()[0]
    return logs_mentioning(read_table(spark, tables_dir, "job_log"), uuid)


def ledger_views(spark: SparkSession, tables_dir: str) -> None:
    """Register granule, job and job_log as temporary views for SQL users."""
    for name in ("granule", "job", "job_log"):
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


# The inspection queries as users type them in SQL; Spark accepts '==' and date().
LOGS_ON_DATE_USER_SQL = "SELECT * FROM job_log WHERE date(logged_at) == '{day}'"
JOBS_FOR_DATE_USER_SQL = "SELECT * FROM job WHERE date(date_handled) == '{day}'"
GRANULES_ON_DATE_USER_SQL = "SELECT * FROM granule WHERE date(downloaded_at) == '{day}'"
LOGS_FOR_JOB_USER_SQL = "SELECT * FROM job_log WHERE job_id == {job_id}"
GRANULES_FOR_JOB_USER_SQL = "SELECT * FROM granule WHERE downloader_job_id == {job_id}"

_TILE_DEFAULT_SQL = (
    "filename NOT LIKE '%T__A%' AND filename NOT LIKE '%T__B%' AND filename NOT LIKE '%T__C%'"
    " AND NOT (filename LIKE '%T__E%' AND filename NOT LIKE '%T23E%' AND filename NOT LIKE '%T26E%')")
_LATEST_SQL = ("(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY listed_at DESC)"
               " AS rn FROM products) WHERE rn = 1)")

# Expected results for the default parameters, in SQL.
PRODUCT_TYPE_FILTER_SQL = ("SELECT * FROM products WHERE platform = 'Sentinel-2'"
                           " AND processing_level = 'Level-1C'")
INGESTION_WINDOW_SQL = ("SELECT * FROM products WHERE ingestion_date >= TIMESTAMP '2025-03-14 00:00:00'"
                        " AND ingestion_date <= TIMESTAMP '2025-03-15 00:00:00'")
TILE_FILTER_SQL = ("SELECT * FROM products WHERE filename NOT LIKE '%T__A%' AND filename NOT LIKE '%T__C%'"
                   " AND filename LIKE '%T__E%' AND filename NOT LIKE '%T23E%'")
ANTARCTICA_FILTER_SQL = "SELECT * FROM products WHERE " + _TILE_DEFAULT_SQL
NEW_GRANULES_SQL = ("SELECT uuid, title, ingestion_date FROM " + _LATEST_SQL
                    + " l WHERE NOT EXISTS (SELECT 1 FROM granule g WHERE g.uuid = l.uuid)")
DOWNLOAD_CANDIDATES_SQL = """
SELECT uuid, reason FROM (
  SELECT l.uuid, CASE WHEN g.uuid IS NULL THEN 'new' WHEN g.retry THEN 'retry' END AS reason
  FROM (SELECT DISTINCT uuid FROM products) l
  LEFT JOIN (SELECT uuid, bool_or(download_status IN ('ERROR', 'INVALID')) AS retry
             FROM granule GROUP BY uuid) g ON g.uuid = l.uuid
) WHERE reason IS NOT NULL
"""
PRODUCT_LINKS_SQL = """
SELECT uuid, 'https://catalogue.invalid/odata/v1/Products(''' || uuid || ''')/' AS link,
       'https://catalogue.invalid/odata/v1/Products(''' || uuid || ''')/$value' AS download_url,
       'https://catalogue.invalid/odata/v1/Products(''' || uuid || ''')/?$format=json&$select=Checksum' AS checksum_url
FROM (SELECT DISTINCT uuid FROM products)
"""
FILTER_EQUALS_SQL = "SELECT * FROM granule WHERE downloader_job_id IS NULL"
FILTER_BOOLEAN_SQL = "SELECT * FROM granule WHERE validated IS TRUE"
FILTER_RANGE_SQL = "SELECT * FROM job WHERE id > 100 AND id <= 200"
FILTER_ALL_SQL = ("SELECT * FROM granule WHERE download_status = 'SUCCESS' AND validated IS FALSE"
                  " AND downloaded_at >= TIMESTAMP '2025-03-14 00:00:00'"
                  " AND downloaded_at < TIMESTAMP '2025-03-15 00:00:00'")
SELECT_FIELDS_SQL = "SELECT id, job_id, summary FROM job_log WHERE log_level = 'ERROR'"
GET_BY_KEY_SQL = "SELECT * FROM job WHERE id IN (1, 500, 999999)"
ANY_MATCH_SQL = "SELECT count(*) > 0 AS matched FROM granule WHERE download_status = 'INVALID'"
ORDER_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY
         coalesce(nullif(list_position(['NOT_STARTED','DOWNLOADING','SUCCESS','ERROR','INVALID','ARCHIVED'],
                                        download_status), 0), 7) ASC NULLS LAST,
         download_status ASC NULLS LAST, downloaded_at DESC NULLS FIRST, uuid ASC NULLS LAST) AS ordinal,
       uuid, download_status, downloaded_at
FROM granule
"""
FIRST_ROW_SQL = ("SELECT * FROM job WHERE status = 'FAILED'"
                 " ORDER BY start_time DESC NULLS FIRST, id ASC NULLS LAST LIMIT 1")
LOGS_ON_DATE_SQL = "SELECT * FROM job_log WHERE CAST(logged_at AS DATE) = DATE '2025-03-14'"
JOBS_FOR_DATE_SQL = "SELECT * FROM job WHERE date_handled = DATE '2025-03-14'"
GRANULES_ON_DATE_SQL = "SELECT * FROM granule WHERE CAST(downloaded_at AS DATE) = DATE '2025-03-20'"
LOGS_FOR_JOB_SQL = "SELECT * FROM job_log WHERE job_id = 1"
GRANULES_FOR_JOB_SQL = "SELECT * FROM granule WHERE downloader_job_id = 1"
LOGS_FOR_GRANULE_SQL = """
SELECT * FROM job_log
WHERE coalesce(contains(summary, (SELECT min(uuid) FROM granule)), false)
   OR coalesce(contains(details, (SELECT min(uuid) FROM granule)), false)
"""
LEDGER_SCAN_SQL = "SELECT * FROM granule"

