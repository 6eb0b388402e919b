"""Streaming transfer outcomes: current status per granule, live job progress, and log rows.

Events arrive late, out of order and twice. The status and progress streams keep their state in
Structured Streaming aggregations keyed by product (or by transfer), whose results depend only
on the set of events seen, not on their arrival order; every micro-batch's updated rows are
appended to an update log, and the latest row per key is the current answer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary import schemas
from granary.functions.ordinals import dense_ids
from granary.operators.lifecycle import event_log_rows, next_id
from granary.operators.reports import progress_columns
from granary.session import scratch_path
from granary.sources.tables import read_table
from granary.streaming.runner import latest_per_key, read_sink, run_until_caught_up, table_stream, write_batch

STATUS_COLUMNS = ["status", "checksum", "s3_location", "downloaded_at", "last_error_code",
                  "last_error_message", "attempts"]
STATUS_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("checksum", T.StringType()), T.StructField("s3_location", T.StringType()),
    T.StructField("downloaded_at", T.TimestampNTZType()), T.StructField("last_error_code", T.StringType()),
    T.StructField("last_error_message", T.StringType()), T.StructField("attempts", T.LongType()),
])


LEDGER_BUCKETS = 64  # parts of the merged ledger that are rewritten separately
LEDGER_SCHEMA = T.StructType([*schemas.GRANULE.fields, T.StructField("bucket", T.IntegerType())])


def status_aggregation(events: DataFrame) -> DataFrame:
    """Per uuid: last status by (job_id, seq), last success, last error, and attempts.

    Every part is a maximum or a set, so repeats and arrival order do not change it.
    """
    agg = events.groupBy("uuid").agg(
        F.max(F.struct("job_id", "seq", "status")).alias("_last"),
        F.max(F.when(F.col("status") == "SUCCESS",
                     F.struct("job_id", "seq", "checksum", "s3_location", "event_time"))).alias("_ok"),
        F.max(F.when(F.col("status") == "ERROR",
                     F.struct("job_id", "seq", "error_code", "error_message"))).alias("_err"),
        F.collect_set("job_id").alias("_jobs"))
    return agg.select(
        "uuid", F.col("_last.status").alias("status"), F.col("_ok.checksum").alias("checksum"),
        F.col("_ok.s3_location").alias("s3_location"), F.col("_ok.event_time").alias("downloaded_at"),
        F.col("_err.error_code").alias("last_error_code"), F.col("_err.error_message").alias("last_error_message"),
        F.size("_jobs").cast("bigint").alias("attempts"))


def apply_status(granule: DataFrame, status: DataFrame) -> DataFrame:
    """Merge current transfer states into the ledger, as ``apply_transfers`` would."""
    j = granule.join(status.select("uuid", F.col("status").alias("_status"), F.col("checksum").alias("_ck"),
                                   F.col("s3_location").alias("_loc"), F.col("downloaded_at").alias("_at")),
                     "uuid", "left")
    ok = F.col("_at").isNotNull()
    return j.select(
        "uuid", "title", "copernicus_ingestion_date",
        F.when(ok, F.col("_at")).otherwise(F.col("downloaded_at")).alias("downloaded_at"),
        F.when(ok, F.col("_ck")).otherwise(F.col("checksum")).alias("checksum"),
        F.when(ok, F.lit(False)).otherwise(F.col("validated")).alias("validated"),
        "downloader_job_id",
        F.when(ok, F.col("_loc")).otherwise(F.col("s3_location")).alias("s3_location"),
        F.coalesce(F.col("_status"), F.col("download_status")).alias("download_status"))


def _bucket():
    return F.pmod(F.xxhash64("uuid"), F.lit(LEDGER_BUCKETS)).cast("int")


def start_merged_ledger(ledger: DataFrame, ledger_root: str) -> None:
    """Deal ``ledger`` into buckets by uuid under ``ledger_root``, unless a ledger is kept there already."""
    if read_sink(ledger.sparkSession, ledger_root, LEDGER_SCHEMA).isEmpty():
        write_batch(ledger.withColumn("bucket", _bucket()).repartition("bucket"), ledger_root, -1, ["bucket"])


def change_merged_ledger(ledger_root: str, version: int, changes: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
    """Write as ``version`` what ``change`` makes of the buckets that the uuids of ``changes`` fall into.

    It works on the versions before, so writing the same version again gives the same ledger.
    """
    touched = [r.bucket for r in changes.select(_bucket().alias("bucket")).distinct().collect()]  # LEDGER_BUCKETS at most
    if touched:
        current = read_merged_ledger(changes.sparkSession, ledger_root, touched, before_batch=version)
        write_batch(change(current).withColumn("bucket", _bucket()).repartition("bucket"), ledger_root, version, ["bucket"])


def transfer_status_stream(spark: SparkSession, events: DataFrame, updates_sink: str, checkpoint: str,
                           ledger: DataFrame | None = None, ledger_root: str | None = None) -> None:
    """Keep each granule's transfer state; append every batch's changed states to ``updates_sink``.

    With ``ledger`` and ``ledger_root``, each batch is also merged into the ledger kept there, which starts as ``ledger``
    and is dealt into buckets by uuid. A batch writes new versions of the buckets it touches and leaves the others
    alone; ``read_merged_ledger`` reads the latest version of each.
    """
    if ledger is not None and ledger_root:
        start_merged_ledger(ledger, ledger_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates_sink, batch_id)
        if ledger is not None and ledger_root:
            states = read_sink(spark, updates_sink, STATUS_SCHEMA).filter(F.col("batch_id") == batch_id).drop("batch_id")
            change_merged_ledger(ledger_root, batch_id, states, lambda rows: apply_status(rows, states))

    run_until_caught_up(status_aggregation(events), handle, checkpoint, output_mode="update")


def read_merged_ledger(spark: SparkSession, ledger_root: str, buckets: list[int] | None = None, before_batch: int | None = None) -> DataFrame:
    """The granule ledger that ``transfer_status_stream`` keeps, or some of its buckets, as of its latest or an earlier batch."""
    rows = read_sink(spark, ledger_root, LEDGER_SCHEMA, before_batch)
    if buckets is not None:
        rows = rows.filter(F.col("bucket").isin(buckets))
    latest = rows.groupBy("bucket").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(F.broadcast(latest), ["bucket", "batch_id"]).select(schemas.GRANULE.fieldNames())


def read_transfer_status(spark: SparkSession, updates_sink: str) -> DataFrame:
    """Current state per uuid from the update log."""
    return latest_per_key(read_sink(spark, updates_sink, STATUS_SCHEMA), ["uuid"], STATUS_COLUMNS)


def stream_transfer_status_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the stored events and merge them into the ledger; return each granule's current transfer state."""
    root = root or scratch_path(spark, "transfer-status")
    transfer_status_stream(spark, table_stream(spark, tables_dir, "transfer_event"), f"{root}/updates",
                           f"{root}/checkpoint", read_table(spark, tables_dir, "granule"), f"{root}/granule")
    return read_transfer_status(spark, f"{root}/updates")


PROGRESS_SCHEMA = T.StructType([
    T.StructField("job_id", T.LongType()), T.StructField("started", T.LongType()),
    T.StructField("completed", T.LongType()), T.StructField("failed", T.LongType()),
    T.StructField("settled", T.LongType()), T.StructField("in_flight", T.LongType()),
    T.StructField("any_failed", T.BooleanType()), T.StructField("all_settled", T.BooleanType()),
])


COUNTS = ("started", "completed", "failed")


def transfer_firsts(events: DataFrame) -> DataFrame:
    """Streamed per transfer (job_id, uuid) of a micro-batch: whether it started, settled or completed for the first time.

    The state keeps the earliest and the latest batch, told by its timestamp, in which each of these was seen. One is new if
    both are the batch at hand, whichever way the clock was set between batches.
    """
    now = F.current_timestamp()  # one value per micro-batch, the same when the batch is replayed
    seen = {"started": F.lit(True), "settled": F.col("status").isin("SUCCESS", "ERROR"), "completed": F.col("status") == "SUCCESS"}
    states = events.select("job_id", "uuid", "status", now.alias("now")).groupBy("job_id", "uuid").agg(*[
        end(F.when(condition, F.col("now"))).alias(f"{name}_{end.__name__}") for name, condition in seen.items() for end in (F.min, F.max)])
    return states.select("job_id", *[
        F.coalesce((F.col(f"{name}_min") == now) & (F.col(f"{name}_max") == now), F.lit(False)).alias(name) for name in seen])


def job_progress_stream(spark: SparkSession, events: DataFrame, root: str) -> None:
    """Keep each transfer's outcome in streaming state and append, after every micro-batch, the
    new progress of the jobs it touched to ``root/progress``.

    Each batch does work in proportion to its own events and the jobs in the progress log: the state step tells
    what is new of each transfer, and the previous counts of the jobs come from the log, which holds one row per
    job and batch that touched it.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        # A transfer that failed is settled but not completed, so a later success takes it off the failed ones.
        changes = batch.groupBy("job_id").agg(
            F.count_if("started").alias("started"), F.count_if("completed").alias("completed"),
            (F.count_if("settled") - F.count_if("completed")).alias("failed"), F.lit(True).alias("touched"))
        earlier = read_sink(spark, f"{root}/progress", PROGRESS_SCHEMA, before_batch=batch_id)
        previous = latest_per_key(earlier, ["job_id"], list(COUNTS)).withColumn("touched", F.lit(False))
        # Added up rather than joined, so that the state step runs once and events without a job keep their row.
        merged = (changes.unionByName(previous).groupBy("job_id")
                  .agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("touched").alias("touched")).filter("touched"))
        write_batch(progress_columns(merged), f"{root}/progress", batch_id)

    run_until_caught_up(transfer_firsts(events), handle, f"{root}/checkpoint", output_mode="update")


def read_job_progress(spark: SparkSession, root: str) -> DataFrame:
    """Latest progress per job."""
    cols = [f.name for f in PROGRESS_SCHEMA.fields if f.name != "job_id"]
    return latest_per_key(read_sink(spark, f"{root}/progress", PROGRESS_SCHEMA), ["job_id"], cols)


def stream_job_progress_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the stored events; return each job's latest progress."""
    root = root or scratch_path(spark, "job-progress")
    job_progress_stream(spark, table_stream(spark, tables_dir, "transfer_event"), root)
    return read_job_progress(spark, root)


def append_logs_stream(spark: SparkSession, events: DataFrame, job_log: DataFrame, log_sink: str,
                       checkpoint: str) -> None:
    """Append one log row per distinct event to ``log_sink`` (partitioned by day), never twice.

    Ids continue above every existing log id and every id the stream has written before.
    Events already logged are recognised by their key in the streaming state.
    """
    base = next_id(job_log)
    log_schema = schemas.JOB_LOG
    # The greatest id written by each batch is kept in a one-row-per-batch side table, so a new
    # batch finds where to continue without scanning the log.
    tops = f"{log_sink.rstrip('/')}-last-ids"
    tops_schema = T.StructType([T.StructField("top", T.LongType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = event_log_rows(batch).withColumn("log_day", F.to_date("logged_at"))
        top = read_sink(spark, tops, tops_schema, before_batch=batch_id).agg(F.max("top")).first()[0]
        start = max(base, (top or 0) + 1)
        numbered = dense_ids(rows, start).select(*log_schema.fieldNames(), "log_day")
        write_batch(numbered, log_sink, batch_id, partition_by=["log_day"])
        written = numbered.agg(F.max("id").alias("top")).first()[0]
        write_batch(spark.createDataFrame([(written if written is not None else start - 1,)], tops_schema),
                    tops, batch_id)

    # Streaming state remembers every event key, so a repeat delivered in any later batch is dropped.
    run_until_caught_up(events.dropDuplicates(["uuid", "job_id", "seq"]), handle, checkpoint)


def read_appended_logs(spark: SparkSession, log_sink: str) -> DataFrame:
    schema = T.StructType(schemas.JOB_LOG.fields + [T.StructField("log_day", T.DateType())])
    return read_sink(spark, log_sink, schema).select(*schemas.JOB_LOG.fieldNames())


def stream_append_logs_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the stored events into a log sink; return the appended rows."""
    root = root or scratch_path(spark, "append-logs")
    append_logs_stream(spark, table_stream(spark, tables_dir, "transfer_event"),
                       read_table(spark, tables_dir, "job_log"), f"{root}/log", f"{root}/checkpoint")
    return read_appended_logs(spark, f"{root}/log")


# Expected final state of the transfer-status stream over a whole table, in SQL.
STREAM_TRANSFER_STATUS_SQL = """
SELECT uuid, arg_max(status, job_id * 100000 + seq) status,
       arg_max_null(checksum, job_id * 100000 + seq) FILTER (WHERE status = 'SUCCESS') checksum,
       arg_max_null(s3_location, job_id * 100000 + seq) FILTER (WHERE status = 'SUCCESS') s3_location,
       arg_max_null(event_time, job_id * 100000 + seq) FILTER (WHERE status = 'SUCCESS') downloaded_at,
       arg_max_null(error_code, job_id * 100000 + seq) FILTER (WHERE status = 'ERROR') last_error_code,
       arg_max_null(error_message, job_id * 100000 + seq) FILTER (WHERE status = 'ERROR') last_error_message,
       count(DISTINCT job_id) attempts
FROM transfer_event GROUP BY uuid
"""
