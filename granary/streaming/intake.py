"""Streaming catalogue intake: new products as listings arrive, and catalogue rows as search
pages are saved.

New products are remembered in streaming state without a watermark, so a product relisted
months later is still recognised; page intake appends every entry occurrence and folds its sink
into the same result the batch job gives over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from granary.operators import selection
from granary.session import scratch_path, ship_to_executors
from granary.sources import feed
from granary.sources.tables import read_table
from granary.schemas import PRODUCTS
from granary.streaming.runner import latest_per_key, read_sink, run_until_caught_up, table_stream, write_batch

NEW_GRANULE_COLUMNS = ["uuid", "title", "filename", "ingestion_date", "listed_at"]
NEW_GRANULE_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("filename", T.StringType()), T.StructField("ingestion_date", T.TimestampNTZType()),
    T.StructField("listed_at", T.TimestampNTZType()),
])


def earliest_new_listings(listings: DataFrame, granule: DataFrame) -> DataFrame:
    """Per uuid with a qualifying listing and no ledger row: its earliest qualifying listing.

    This is the batch form; applied to old listings it backfills what a stream has not seen.
    """
    ok = listings.filter(selection.qualifies() & F.col("ingestion_date").isNotNull())
    first = F.min(F.struct("listed_at", "title", "filename", "ingestion_date")).alias("_f")
    per = ok.groupBy("uuid").agg(first).select(
        "uuid", "_f.title", "_f.filename", "_f.ingestion_date", "_f.listed_at")
    return per.join(granule.select("uuid"), "uuid", "left_anti").select(*NEW_GRANULE_COLUMNS)


SEEN_SCHEMA = T.StructType([T.StructField("seen", T.BooleanType())])


def _first_listing(key, batches, state):
    """Emit a product's earliest listing of this micro-batch the first time the product is seen.

    The product's rows arrive in chunks; only the earliest row so far is kept between chunks.
    """
    if state.exists:
        return
    earliest = None
    for pdf in batches:
        if pdf.empty:
            continue
        candidate = pdf.loc[[pdf["listed_at"].idxmin()], NEW_GRANULE_COLUMNS]
        if earliest is None or candidate["listed_at"].iloc[0] < earliest["listed_at"].iloc[0]:
            earliest = candidate
    if earliest is not None:
        state.update((True,))
        yield earliest


def new_granules_stream(spark: SparkSession, listings: DataFrame, granule: DataFrame, sink: str,
                        checkpoint: str) -> None:
    """Append each new product to ``sink`` once, as listings stream in (in listing order).

    Qualifying listings of products without a ledger row are keyed by uuid; the streaming state
    remembers every uuid already emitted, so a relisting any time later gives nothing, and each
    micro-batch only touches the state of its own uuids.
    """
    ship_to_executors(spark)
    ok = listings.filter(selection.qualifies() & F.col("ingestion_date").isNotNull())
    unknown = ok.join(granule.select("uuid"), "uuid", "left_anti").select(*NEW_GRANULE_COLUMNS)
    first = unknown.groupBy("uuid").applyInPandasWithState(
        _first_listing, NEW_GRANULE_SCHEMA, SEEN_SCHEMA, "append", GroupStateTimeout.NoTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink, batch_id)

    run_until_caught_up(first, handle, checkpoint)


def read_new_granules(spark: SparkSession, sink: str) -> DataFrame:
    """The products a new-granule stream has emitted."""
    return read_sink(spark, sink, NEW_GRANULE_SCHEMA).select(*NEW_GRANULE_COLUMNS)


def stream_new_granules_job(spark: SparkSession, tables_dir: str, sink: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Stream the stored listings against the stored ledger and return what the sink holds."""
    sink = sink or scratch_path(spark, "new-granules")
    checkpoint = checkpoint or scratch_path(spark, "new-granules-checkpoint")
    new_granules_stream(spark, table_stream(spark, tables_dir, "products"),
                        read_table(spark, tables_dir, "granule"), sink, checkpoint)
    return read_new_granules(spark, sink)


OCCURRENCE_SCHEMA = T.StructType([
    T.StructField("search_id", T.StringType()), T.StructField("uuid", T.StringType()),
    T.StructField("page_start", T.IntegerType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("position", T.IntegerType()), T.StructField("title", T.StringType()),
    T.StructField("filename", T.StringType()), T.StructField("platform", T.StringType()),
    T.StructField("processing_level", T.StringType()), T.StructField("ingestion_date", T.TimestampNTZType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("search_id", T.StringType()), T.StructField("page_start", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("reason", T.StringType()),
])


def feed_pages_stream(spark: SparkSession, pages: DataFrame, occurrences_sink: str, quarantine_sink: str,
                      checkpoint: str) -> None:
    """Append entry occurrences and quarantined pages of each micro-batch of saved pages."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(feed.page_occurrences(batch), occurrences_sink, batch_id)
        write_batch(feed.quarantine(batch), quarantine_sink, batch_id)
        batch.unpersist()

    run_until_caught_up(pages, handle, checkpoint)


def read_feed_catalog(spark: SparkSession, occurrences_sink: str) -> DataFrame:
    """The catalogue rows of every page the stream has seen, whatever order they arrived in."""
    return feed.first_occurrences(read_sink(spark, occurrences_sink, OCCURRENCE_SCHEMA))


def stream_feed_pages_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the stored search pages; return the catalogue rows (quarantine under ``root``)."""
    root = root or scratch_path(spark, "feed-pages")
    feed_pages_stream(spark, table_stream(spark, tables_dir, "feed_pages"), f"{root}/occurrences",
                      f"{root}/quarantine", f"{root}/checkpoint")
    return read_feed_catalog(spark, f"{root}/occurrences")


# Expected result of the new-granule stream over a whole table, in SQL.
STREAM_NEW_GRANULES_SQL = """
SELECT uuid, arg_min(title, listed_at) title, arg_min(filename, listed_at) filename,
       arg_min(ingestion_date, listed_at) ingestion_date, min(listed_at) listed_at
FROM products
WHERE platform = 'Sentinel-2' AND processing_level = 'Level-1C' AND ingestion_date IS NOT NULL
  AND filename NOT LIKE '%T__A%' AND filename NOT LIKE '%T__B%' AND filename NOT LIKE '%T__C%'
  AND NOT (filename LIKE '%T__E%' AND filename NOT LIKE '%T23E%' AND filename NOT LIKE '%T26E%')
  AND uuid NOT IN (SELECT uuid FROM granule)
GROUP BY uuid
"""


LATEST_COLUMNS = ["title", "filename", "platform", "processing_level", "ingestion_date", "listed_at"]
LATEST_SCHEMA = T.StructType([PRODUCTS["uuid"]] + [PRODUCTS[c] for c in LATEST_COLUMNS])


def latest_listings_stream(spark: SparkSession, listings: DataFrame, updates_sink: str, checkpoint: str) -> None:
    """Keep each product's latest listing as listings stream in; append changed rows per batch.

    The result is the table the download plan reads with ``deduplicated=True``: it replaces the
    plan's aggregation over every listing ever made with a read of one row per product.
    """
    best = F.max(F.struct("listed_at", *[c for c in LATEST_COLUMNS if c != "listed_at"])).alias("_l")
    latest = listings.groupBy("uuid").agg(best).select(
        "uuid", *[F.col(f"_l.{c}").alias(c) for c in LATEST_COLUMNS])

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates_sink, batch_id)

    run_until_caught_up(latest, handle, checkpoint, output_mode="update")


def read_latest_listings(spark: SparkSession, updates_sink: str) -> DataFrame:
    """One row per product: its latest listing, from the update log of the stream."""
    return latest_per_key(read_sink(spark, updates_sink, LATEST_SCHEMA), ["uuid"], LATEST_COLUMNS)


def stream_latest_listings_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the stored listings; return each product's latest listing."""
    root = root or scratch_path(spark, "latest-listings")
    latest_listings_stream(spark, table_stream(spark, tables_dir, "products"), f"{root}/updates",
                           f"{root}/checkpoint")
    return read_latest_listings(spark, f"{root}/updates")


CHECKSUM_COLUMNS = ["published_checksum", "fetched_at", "responses"]
CHECKSUM_STATE_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()), T.StructField("published_checksum", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("responses", T.LongType()),
])


def checksum_feed_stream(spark: SparkSession, responses: DataFrame, updates_sink: str, checkpoint: str) -> None:
    """Keep each product's published checksum as checksum responses are saved."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates_sink, batch_id)

    run_until_caught_up(feed.checksum_feed(responses), handle, checkpoint, output_mode="update")


def stream_checksum_feed_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the stored checksum responses; return each product's published checksum."""
    root = root or scratch_path(spark, "checksum-feed")
    checksum_feed_stream(spark, table_stream(spark, tables_dir, "checksum_response"), f"{root}/updates",
                         f"{root}/checkpoint")
    return latest_per_key(read_sink(spark, f"{root}/updates", CHECKSUM_STATE_SCHEMA), ["uuid"], CHECKSUM_COLUMNS)


# Expected result of the latest-listing stream over a whole table, in SQL.
STREAM_LATEST_LISTINGS_SQL = """
SELECT uuid, title, filename, platform, processing_level, ingestion_date, listed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY listed_at DESC) rn FROM products) WHERE rn = 1
"""
