"""Declared schemas, enum domains, defaults and constraints of the ledger and its inputs.

All ledger times are UTC wall-clock values held as ``TIMESTAMP_NTZ``. Enum columns store the
upper-case member name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Download status members, in declared order (the order used when sorting by status).
DOWNLOAD_STATUSES = ("NOT_STARTED", "DOWNLOADING", "SUCCESS", "ERROR", "INVALID", "ARCHIVED")
# Job status members, in declared order.
JOB_STATUSES = ("STARTED", "SUCCESS", "FAILED")
# Log level members, in declared order.
LOG_LEVELS = ("INFO", "WARNING", "ERROR")

ENUMS = {
    ("granule", "download_status"): DOWNLOAD_STATUSES,
    ("job", "status"): JOB_STATUSES,
    ("job_log", "log_level"): LOG_LEVELS,
}


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
    "binary": T.BinaryType(),
}

GRANULE = _schema(
    "uuid string, title string, copernicus_ingestion_date timestamp_ntz, downloaded_at timestamp_ntz,"
    " checksum string, validated boolean, downloader_job_id bigint, s3_location string,"
    " download_status string"
)
GRANULE_LEGACY = _schema(
    "uuid string, title string, copernicus_ingestion_date timestamp_ntz, downloaded_at timestamp_ntz,"
    " validated boolean, downloader_job_id bigint, s3_location string, download_status string"
)
JOB = _schema(
    "id bigint, job_name string, start_time timestamp_ntz, end_time timestamp_ntz, date_handled date,"
    " needs_review boolean, review_number int, status string, error_summary string"
)
JOB_LOG = _schema(
    "id bigint, logged_at timestamp_ntz, job_id bigint, log_level string, summary string, details string"
)
PRODUCTS = _schema(
    "uuid string, title string, filename string, platform string, processing_level string,"
    " ingestion_date timestamp_ntz, listed_at timestamp_ntz"
)
FEED_PAGES = _schema(
    "search_id string, platform_name string, processing_level string, window_start timestamp_ntz,"
    " window_end timestamp_ntz, page_start int, page_rows int, fetched_at timestamp_ntz,"
    " http_status int, body string"
)
TRANSFER_EVENT = _schema(
    "uuid string, job_id bigint, seq int, status string, event_time timestamp_ntz, checksum string,"
    " s3_location string, error_code string, error_message string, received_at timestamp_ntz"
)
PAYLOAD = _schema(
    "uuid string, staged_path string, object_key string, content binary, expected_checksum string"
)
CHECKSUM_RESPONSE = _schema("uuid string, fetched_at timestamp_ntz, http_status int, body string")
UPSERT_FILES = _schema(
    "file_name string, target_table string, uploaded_at timestamp_ntz, content string"
)

TABLES: dict[str, T.StructType] = {
    "granule": GRANULE,
    "granule_legacy": GRANULE_LEGACY,
    "job": JOB,
    "job_log": JOB_LOG,
    "products": PRODUCTS,
    "feed_pages": FEED_PAGES,
    "transfer_event": TRANSFER_EVENT,
    "payload": PAYLOAD,
    "checksum_response": CHECKSUM_RESPONSE,
    "upsert_files": UPSERT_FILES,
}

# Primary key of each ledger table.
KEYS = {"granule": "uuid", "job": "id", "job_log": "id"}

# Values filled in for columns an insert leaves out.
DEFAULTS = {
    "granule": {"validated": False, "download_status": "NOT_STARTED"},
    "job": {"needs_review": True, "review_number": 0, "status": "STARTED"},
    "job_log": {"log_level": "INFO"},
}

# Columns declared NOT NULL (besides the key).
NOT_NULL = {
    "granule": ("title", "validated", "download_status"),
    "job": ("job_name", "start_time", "needs_review", "review_number", "status"),
    "job_log": ("logged_at", "log_level"),
}

# Declared maximum lengths of bounded string columns, in characters.
MAX_LENGTHS = {
    "granule": {"uuid": 256, "title": 512, "checksum": 512, "s3_location": 1024},
    "job": {"job_name": 128, "error_summary": 1024},
    "job_log": {"summary": 512},
}


def enum_members(table: str, column: str) -> tuple[str, ...] | None:
    """Members of an enum column, in declared order, or None for a non-enum column."""
    return ENUMS.get((table, column))
