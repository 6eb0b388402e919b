"""Positions within ordered groups that stay parallel however large one group is.

A plain ``row_number().over(Window.partitionBy(group).orderBy(...))`` sorts each whole group in a
single task. Here the rows are range-partitioned on (group, order): Spark samples the keys, so
every range partition holds a similar number of rows even when one group, one timestamp or one
minute holds most of them. Rows are numbered within each (range partition, group); the rows per
(range partition, group) are counted, and a running sum of those counts over the partitions of
a group gives each piece its offset. Only that small count table (one row per partition and
group) is windowed per group and broadcast.

The spread rows are written once to the shared folder with the number of their range partition, so
the counts and the numbering always agree, whatever is cached, lost or computed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.session import written_once


def time_position(df: DataFrame, group: list[str], time: str, key: str, name: str = "position", limit: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its ``group`` by ``time`` (null last), then ``key``.

    A lazy plan: nothing runs before an action. Rows are counted per second, and a running sum over a group's seconds
    tells each second where it starts; within it, rows are numbered by themselves. Rows at exactly a full
    second, where clocks and midnight put many, are told apart by the first two characters of ``key`` as well.
    ``key`` is a unique string in its group. Rows with a null group are left out; ``limit`` keeps the first rows of each.
    """
    at = F.col(time)
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), at)
    full = F.coalesce(F.extract(F.lit("SECOND"), at) % 1 == 0, F.lit(True))
    bucket = F.struct(F.coalesce(second, F.lit(2**62)).alias("second"), (~full).alias("later"),
                      F.when(full, F.substring(key, 1, 2)).otherwise("").alias("keys"))
    rows = df.dropna(subset=group).withColumn("_bucket", bucket)
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*group, "_bucket").agg(F.count("*").alias("_n"))
              .select(*group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    if limit is not None:
        starts = starts.filter(F.col("_start") < limit)
    inner = Window.partitionBy(*group, "_bucket").orderBy(at.asc_nulls_last(), key)
    out = rows.join(starts, [*group, "_bucket"]).withColumn(name, (F.col("_start") + F.row_number().over(inner)).cast("int"))
    if limit is not None:
        out = out.filter(F.col(name) <= limit)
    return out.drop("_bucket", "_start")


def ordered_position(df: DataFrame, group: list[str], order: list[Column], name: str = "position",
                     limit: int | None = None, partitions: int | None = None, kind: str = "int") -> DataFrame:
    """Add ``name``: the 1-based position of each row in its ``group`` by ``order``.

    ``order`` must be unique within a group (end it with a key). Rows with a null group get no
    position and are left out. With ``limit``, only rows at position ``<= limit`` are kept.
    ``partitions`` sets the number of range partitions (default: the session's shuffle
    partitions); the offset table has at most that many rows per group. ``kind`` is the type of ``name``;
    groups of more than two billion rows need ``bigint``.
    """
    present = F.lit(True)
    for column in group:
        present = present & F.col(column).isNotNull()
    keys = [F.col(c).asc() for c in group] + list(order)
    spread = df.filter(present)
    spread = (spread.repartitionByRange(partitions, *keys) if partitions
              else spread.repartitionByRange(*keys))
    ranked = written_once(spread.withColumn("_part", F.spark_partition_id()), "ranked")
    counts = ranked.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if limit is not None:
        offsets = offsets.filter(F.col("_offset") < limit)
    # One row per (range partition, group): bounded by the partition count times the groups.
    joined = ranked.join(F.broadcast(offsets), ["_part", *group], "inner")
    inner = Window.partitionBy("_part", *group).orderBy(*order)
    out = joined.withColumn(name, (F.col("_offset") + F.row_number().over(inner)).cast(kind))
    if limit is not None:
        out = out.filter(F.col(name) <= limit)
    return out.drop("_part", "_offset")
