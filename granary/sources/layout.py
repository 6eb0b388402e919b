"""A storage layout for large catalogues and ledgers: tables bucketed and sorted by uuid.

The download plan aggregates the listings by uuid and joins them to the ledger by uuid. When
both tables are written with the same number of buckets on uuid, Spark reads each bucket as one
partition already hash-distributed by uuid, so the aggregation and the join run without
shuffling either table; only the small per-day tables still move. Buckets need a table catalog
(``saveAsTable``); the tables are written as Parquet under the catalog's warehouse or a given
location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BUCKETS = 64


def save_bucketed(df: DataFrame, table: str, key: str = "uuid", buckets: int = DEFAULT_BUCKETS,
                  path: str | None = None) -> None:
    """Write ``df`` as the catalog table ``table``, bucketed and sorted by ``key``."""
    writer = df.write.format("parquet").mode("errorifexists").bucketBy(buckets, key).sortBy(key)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def bucketed_tables(spark: SparkSession, products_table: str, granule_table: str) -> tuple[DataFrame, DataFrame]:
    """The listing and ledger tables to plan from, read from the catalog with their buckets.

    Bucketed reads are enabled for the session (they are by default); both tables must share the
    bucket count for the join to skip its shuffle.
    """
    spark.conf.set("spark.sql.sources.bucketing.enabled", "true")
    return spark.table(products_table), spark.table(granule_table)
