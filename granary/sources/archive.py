"""Listings of storage folders made by executors, one folder at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from granary.session import scratch_path, ship_to_executors

LISTED = 10_000  # files and folders handed on together


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, length) of every file under ``root``, the path from there on, with a leading '/'.

    Each round lists the folders that the last one found, each in one task. The listings are written to the
    shared checkpoint folder, so the result does not change with the storage.
    """
    ship_to_executors(spark)

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = pafs.FileSystem.from_uri(root)
        base = base.rstrip("/")
        for batch in batches:
            for folder in batch["path"]:
                infos = [i for i in fs.get_file_info(pafs.FileSelector(base + folder)) if i.type != pafs.FileType.NotFound]
                for start in range(0, len(infos), LISTED):
                    some = infos[start:start + LISTED]
                    yield pd.DataFrame({"path": [i.path[len(base):] for i in some],
                                        "length": pd.array([i.size if i.type == pafs.FileType.File else None for i in some], "Int64")})

    found = scratch_path(spark, "listing")
    folders, depth = spark.createDataFrame([("",)], "path string"), 0
    while depth == 0 or not folders.isEmpty():
        folders.repartition(spark.sparkContext.defaultParallelism).mapInPandas(entries, "path string, length long").write.parquet(f"{found}/depth={depth}")
        folders = spark.read.schema("path string, length long").parquet(f"{found}/depth={depth}").filter("length IS NULL").select("path")
        depth += 1
    return spark.read.schema("path string, length long").parquet(*(f"{found}/depth={d}" for d in range(depth))).filter("length IS NOT NULL")
