"""The ledger's row-level API (list, first, get, exists, insert, update, delete, CSV upsert) as
DataFrame operations on one stored table.

Reads return lazy DataFrames. Changes return the next version of the table as a DataFrame;
``commit`` writes it to a new path and returns the table at that path, so a version is never
overwritten while something reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from granary import schemas
from granary.functions import ledger_filters as lf
from granary.operators import tables as tb
from granary.sources.tables import ledger_scan


class LedgerTable:
    """One of ``granule``, ``job`` or ``job_log`` stored as Parquet at ``path``."""

    def __init__(self, spark: SparkSession, path: str, table: str):
        if table not in schemas.KEYS:
            raise ValueError(f"unknown ledger table {table!r}")
        self.spark, self.path, self.table = spark, path, table
        self.key = schemas.KEYS[table]

    def frame(self) -> DataFrame:
        """The whole table, read with its declared schema."""
        return ledger_scan(self.spark, self.path, self.table)

    def get_all(self, params: dict | None = None, order_by=None, fields: list[str] | None = None) -> DataFrame:
        """Rows passing ``params``, sorted by ``order_by``, projected to ``fields``."""
        return lf.select_fields(self.frame(), params, order_by, fields, self.table)

    def first(self, params: dict | None = None, order_by=None) -> DataFrame:
        """At most one row: the first after filter and sort."""
        return lf.first_row(self.frame(), params, order_by, self.table)

    def get(self, *keys) -> DataFrame:
        """Rows with the given keys."""
        return lf.get_by_key(self.frame(), self.key, list(keys))

    def exists(self, params: dict | None = None) -> bool:
        """Whether any row passes ``params``."""
        return bool(lf.any_match(self.frame(), params).first()["matched"])

    def post(self, rows: DataFrame, writer: int = 0, writers: int = 1) -> DataFrame:
        """The table with ``rows`` appended (defaults filled, integer keys generated as ``insert_rows`` does)."""
        return self.frame().unionByName(tb.insert_rows(self.frame(), rows, self.table, writer, writers))

    def put(self, key, values: dict) -> DataFrame:
        """The table with ``values`` set on the rows of ``key`` (None sets null)."""
        batch = tb.update_batch(self.spark, [(key, values)], self.key, schemas.TABLES[self.table])
        return tb.update_by_key(self.frame(), batch, self.key)

    def delete(self, *keys, referrers: list[tuple[DataFrame, str]] | None = None) -> DataFrame:
        """The table without the rows of ``keys``.

        To delete jobs, name the tables and columns that may refer to them as ``referrers``; a job that a
        row still names is not deleted, and this fails.
        """
        if self.table == "job" and not referrers:
            raise ValueError("rows may still refer to these jobs: give the tables that name jobs as referrers")
        doomed = self.spark.createDataFrame([(k,) for k in keys],
                                            f"{self.key} {schemas.TABLES[self.table][self.key].dataType.simpleString()}")
        if self.table == "job":
            return tb.delete_jobs(self.frame(), doomed, referrers)
        return tb.delete_by_key(self.frame(), doomed, self.key)

    def post_csv(self, upsert_files: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The table after merging the uploaded CSV files aimed at it, and the per-file report."""
        return tb.csv_upsert(self.frame(), upsert_files, self.table)

    def commit(self, next_version: DataFrame, path: str) -> LedgerTable:
        """Write ``next_version`` to ``path`` (never over a path it reads) and open it.

        It is refused if it breaks a declared constraint that this version keeps.
        """
        next_version = next_version.select(*schemas.TABLES[self.table].fieldNames())
        tb.refuse_new_violations(self.table, next_version, self.frame())
        tb.write_table(next_version, path)
        return LedgerTable(self.spark, path, self.table)
