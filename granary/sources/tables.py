"""Readers for the stored tables, always with their declared schema, never inferred."""

from __future__ import annotations

import json

import pandas as pd
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from granary import schemas
from granary.session import ship_to_executors

# Stored types that may be read as the declared type without loss.
_WIDENINGS = {
    (T.IntegerType(), T.LongType()),
    (T.ShortType(), T.IntegerType()),
    (T.ShortType(), T.LongType()),
    (T.TimestampType(), T.TimestampNTZType()),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table under ``tables_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def check_stored_schema(stored: T.StructType, declared: T.StructType) -> None:
    """Raise if a declared column is missing from ``stored`` or stored with an incompatible type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
            continue
        got = have[field.name]
        if got != field.dataType and (got, field.dataType) not in _WIDENINGS:
            problems.append(f"column {field.name} is {got.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise ValueError("stored table does not match its declared schema: " + "; ".join(problems))


def stored_schemas(spark: SparkSession, path: str) -> list[T.StructType]:
    """The different schemas of the Parquet files at ``path``, from their footers, which tasks read."""
    ship_to_executors(spark)
    table = spark.read.parquet(path)
    files = table.inputFiles()
    if len(files) < 2:
        return [table.schema]

    def footers(batches):
        for batch in batches:
            for file in batch["file"]:
                fs, name = pafs.FileSystem.from_uri(file)
                with fs.open_input_file(name) as opened:
                    yield pd.DataFrame({"stored": [from_arrow_schema(pq.read_schema(opened), prefer_timestamp_ntz=True).json()]})

    names = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 200))
    return [T.StructType.fromJson(json.loads(r.stored)) for r in names.mapInPandas(footers, "stored string").distinct().collect()]


def ledger_scan(spark: SparkSession, path: str, table: str = "granule") -> DataFrame:
    """Read a ledger table at ``path`` as it is stored, with its declared names and types.

    Nothing is fixed or dropped: duplicate keys, lower-case statuses, over-long text and nulls in
    required columns all come back. Reading fails when any file lacks a declared column or stores it
    with an incompatible type. Only the file footers are read for the check.
    """
    declared = schemas.TABLES[table]
    for stored in stored_schemas(spark, path):
        check_stored_schema(stored, declared)
    return spark.read.schema(declared).parquet(path)


def ledger_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The granule ledger under ``tables_dir``, read with its declared schema."""
    return ledger_scan(spark, table_path(tables_dir, "granule"), "granule")
