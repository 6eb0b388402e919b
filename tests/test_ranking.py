"""Positions over range partitions equal a plain row_number, also for one very hot key."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from granary.functions.ranking import ordered_position, time_position


def test_lazy_positions_equal_a_window(spark):
    """Hot seconds, shared and missing times, and two groups; nothing runs while the plan is built."""
    rows = [(f"{(i * 7919) % 10007:05x}", i % 2, None if i % 50 == 0 else f"2025-01-01 00:00:{i % 3:02d}.{'000000' if i % 4 else i % 7}") for i in range(3000)]
    df = spark.createDataFrame(rows, "uuid string, day int, t string").withColumn("ts", F.col("t").cast("timestamp_ntz"))
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("lazy", "building the plan")
    plan = time_position(df, ["day"], "ts", "uuid")
    assert not tracker.getJobIdsForGroup("lazy")
    expected = F.row_number().over(Window.partitionBy("day").orderBy(F.col("ts").asc_nulls_last(), "uuid"))
    assert plan.filter(F.col("position") != 0).exceptAll(df.withColumn("position", expected).select(plan.columns)).count() == 0
    assert time_position(df, ["day"], "ts", "uuid", limit=7).count() == 14


def _rows(spark, n_hot=3000, n_other=500):
    random.seed(7)
    t0 = dt.datetime(2025, 3, 14, 12, 0, 0)
    rows = [("2025-03-14", t0, f"h{i:05d}") for i in range(n_hot)]  # one timestamp holds most rows
    rows += [("2025-03-14", t0 + dt.timedelta(seconds=random.randint(-3600, 3600)), f"a{i:05d}")
             for i in range(n_other)]
    rows += [("2025-03-15", t0 + dt.timedelta(days=1, seconds=random.randint(0, 100)), f"b{i:05d}")
             for i in range(n_other)]
    return spark.createDataFrame(rows, "day string, ts timestamp_ntz, uuid string")


def test_positions_equal_row_number_with_a_hot_timestamp(spark):
    df = _rows(spark)
    order = [F.col("ts").asc(), F.col("uuid").asc()]
    got = ordered_position(df, ["day"], order, partitions=16)
    expected = df.withColumn("position", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_hot_timestamp_is_spread_over_partitions(spark):
    df = _rows(spark)
    spread = df.repartitionByRange(16, F.col("day").asc(), F.col("ts").asc(), F.col("uuid").asc())
    parts = spread.filter(F.col("uuid").startswith("h")).select(F.spark_partition_id()).distinct().count()
    assert parts > 4


def test_limit_keeps_first_rows_per_group(spark):
    df = _rows(spark)
    got = ordered_position(df, ["day"], [F.col("ts").asc(), F.col("uuid").asc()], limit=10, partitions=16)
    counts = {r.day: r["count"] for r in got.groupBy("day").count().collect()}
    assert counts == {"2025-03-14": 10, "2025-03-15": 10}
    assert sorted(r.position for r in got.filter(F.col("day") == "2025-03-15").collect()) == list(range(1, 11))


def test_positions_survive_a_cleared_cache_and_see_new_files(spark, tmp_path):
    path = str(tmp_path / "rows")
    _rows(spark).write.parquet(path)
    order = [F.col("ts").asc(), F.col("uuid").asc()]
    ranked = ordered_position(spark.read.parquet(path), ["day"], order, partitions=16)
    before = sorted(ranked.collect())
    spark.catalog.clearCache()
    assert sorted(ranked.collect()) == before and len(before) == 4000
    _rows(spark, 10, 0).withColumn("uuid", F.concat(F.lit("new"), "uuid")).write.mode("append").parquet(path)
    assert ordered_position(spark.read.parquet(path), ["day"], order).count() == 4010
