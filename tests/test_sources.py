"""Reading catalogue pages, CSV documents and stored tables in awkward shapes."""

from __future__ import annotations

import json
import urllib.request
from granary.sources.csv_files import csv_cells, parse_csv_document
from granary.streaming.runner import run_until_caught_up, table_stream


def test_csv_keeps_lone_carriage_returns_and_long_fields():
    assert parse_csv_document("id,title\r\n1,a\rb\r\n") == (["id", "title"], [["1", "a\rb"]])
    assert parse_csv_document("id,title\n1," + "x" * 200_000)[1][0][1] == "x" * 200_000


def test_a_header_without_rows_has_no_cells(spark):
    files = spark.createDataFrame([("a.csv", "id,title\n")], "file_name string, content string")
    assert csv_cells(files).collect() == []


def test_streams_read_folder_tables_and_no_other_table(spark, small_dir, tmp_path):
    for name in ("job", "job_log"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/tables/{name}.parquet")
    counts = []
    run_until_caught_up(table_stream(spark, f"{tmp_path}/tables", "job"), lambda df, _: counts.append(df.count()), f"{tmp_path}/checkpoint")
    assert sum(counts) == spark.read.parquet(f"{small_dir}/job.parquet").count()


class _Response:
    """A made-up reply of four bytes that declares more."""

    def __init__(self, declared):
        self.headers, self.parts = {"Content-Length": declared}, [b"four", b""]

    def read(self, _):
        return self.parts.pop(0)

    def __enter__(self):
        return self

    def __exit__(self, *_):
        return False
