"""Shared pieces of the streaming jobs: file sources, idempotent per-batch sinks, and running a
query until the data available now is processed.

Sinks are Parquet folders partitioned by ``batch_id``. A micro-batch overwrites only its own
partition, so a batch that is replayed after a failure replaces its earlier, possibly partial,
output instead of adding to it; together with the checkpoint this gives exactly-once results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary import schemas


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they land in ``folder``.

    The stored table ``<name>.parquet``, a single file or a folder of part files, and files named
    ``<name>-*.parquet`` are picked up; each file is read once, oldest first.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{name}{{,-*}}.parquet")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under ``path``, replacing any earlier try of the same batch."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *(partition_by or [])).parquet(path))


def read_sink(spark: SparkSession, path: str, schema: T.StructType, before_batch: int | None = None) -> DataFrame:
    """Rows a sink holds (empty before its first batch); with ``before_batch``, only earlier ones."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)
    return df if before_batch is None else df.filter(F.col("batch_id") < before_batch)


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append") -> None:
    """Process everything available now through ``handler`` and stop; restartable from ``checkpoint``."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_per_key(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """For an update log with ``batch_id``, each key's row from its latest batch."""
    latest = F.max(F.struct("batch_id", *columns)).alias("_l")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_l.{c}").alias(c) for c in columns])
