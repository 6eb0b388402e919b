"""Continuous ingestion: images are downloaded and recorded as search pages arrive, without a daily run.

The ledger itself remembers what is done. Each micro-batch compares its pages with the ledger that earlier ones left,
registers new products, downloads what is due, and merges the outcomes. Everything is written under the number of the
batch, so a batch that runs again after a crash plans the same downloads and skips those that had ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary import schemas
from granary.functions.links import DEFAULT_BASE_URL, download_url
from granary.functions.tiles import DEFAULT_TILE_RULE
from granary.operators import lifecycle as lc
from granary.operators import selection
from granary.operators.transfer import transfer_payloads
from granary.sources import feed
from granary.streaming.runner import read_sink, run_until_caught_up, write_batch
from granary.streaming.transfers import change_merged_ledger, read_merged_ledger, start_merged_ledger

CLAIM_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("ingestion_date", T.TimestampNTZType()), T.StructField("reason", T.StringType()),
])


def due_products(pages: DataFrame, granule: DataFrame, rule: list[str] | None = DEFAULT_TILE_RULE) -> DataFrame:
    """(uuid, title, ingestion_date, reason) of products on ``pages`` that the ledger lacks ('new') or saw fail ('retry').

    Each counts once, by its first entry in order of fetch time, search, page and place.
    """
    first = F.min(F.struct("fetched_at", "search_id", "page_start", "position", "title", "ingestion_date")).alias("_first")
    found = (feed.page_occurrences(pages).filter(selection.qualifies(rule=rule)).groupBy("uuid").agg(first)
             .select("uuid", "_first.title", "_first.ingestion_date"))
    known = granule.join(found.select("uuid"), "uuid", "left_semi")
    return selection.with_reason(found, known).select(CLAIM_SCHEMA.fieldNames())


def ingest_stream(spark: SparkSession, pages: DataFrame, granule: DataFrame, root: str, archive: str, bucket: str, job_id: int,
                  base_url: str = DEFAULT_BASE_URL, partitions: int | None = None, **fetch_options) -> None:
    """Download to ``archive`` each product on the streamed search ``pages`` that the ledger needs, and record it.

    The ledger starts as ``granule`` and is kept under ``root``, where ``read_ledger`` finds it; later calls go on from there.
    ``job_id`` is the ledger's job for this stream, greater than that of any earlier transfer, and ``bucket`` is what
    recorded locations start with. A failed download becomes an ERROR in the ledger, and is tried again when the
    product is listed next. Pages that are not good go to ``root``/quarantine.
    """
    ledger = f"{root}/granule"
    start_merged_ledger(granule, ledger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        registration, outcome = 2 * batch_id, 2 * batch_id + 1  # the batch's two versions of the ledger
        write_batch(feed.quarantine(batch), f"{root}/quarantine", batch_id)
        write_batch(due_products(batch, read_merged_ledger(spark, ledger, before_batch=registration)), f"{root}/claims", batch_id)
        due = read_sink(spark, f"{root}/claims", CLAIM_SCHEMA).filter(F.col("batch_id") == batch_id)
        new = lc.register_granules(due.withColumn("run_order", F.lit(0)), job_id)
        change_merged_ledger(ledger, registration, new, lambda rows: rows.unionByName(new))
        plan = due.select("uuid", F.lit(job_id).cast("bigint").alias("job_id"), download_url("uuid", base_url).alias("download_url"),
                          F.lit(2 * batch_id).alias("last_seq"))
        events = transfer_payloads(plan, f"{root}/journal/{batch_id}", archive, partitions=partitions, **fetch_options)
        location = F.concat(F.lit(f"{bucket}/"), F.substring_index("s3_location", "/", -1))
        write_batch(events.withColumn("s3_location", location), f"{root}/events", batch_id)
        events = read_sink(spark, f"{root}/events", schemas.TRANSFER_EVENT).filter(F.col("batch_id") == batch_id).drop("batch_id")
        change_merged_ledger(ledger, outcome, events, lambda rows: lc.apply_transfers(rows, events))

    run_until_caught_up(pages, handle, f"{root}/checkpoint")


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The granule ledger as the stream left it."""
    return read_merged_ledger(spark, f"{root}/granule")


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    """Every product the stream took on, as it was first found, with the checksum and location of its stored file, if any."""
    first = F.min(F.struct("batch_id", "title", "ingestion_date", "reason")).alias("_first")
    claims = read_sink(spark, f"{root}/claims", CLAIM_SCHEMA).groupBy("uuid").agg(first)
    stored = (read_sink(spark, f"{root}/events", schemas.TRANSFER_EVENT).filter("status = 'SUCCESS'").groupBy("uuid")
              .agg(F.max(F.struct("seq", "checksum", "s3_location")).alias("_file")))
    return claims.join(stored, "uuid", "left").select("uuid", "_first.title", "_first.ingestion_date", "_first.reason",
                                                      "_file.checksum", "_file.s3_location")
