"""Ledger table changes: insert, update, delete, CSV upsert, schema conformance and checks.

Parquet tables cannot be changed in place, so every operator here takes a table and a batch of
changes and returns the next table (or the rows to append); ``write_table`` writes it to a new
location and refuses to overwrite the path it was read from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary import schemas
from granary.functions.ordinals import dense_ids
from granary.operators.reports import normalize_status
from granary.session import written_once
from granary.sources.csv_files import csv_cells


# --- writing ------------------------------------------------------------------------------------


def _plain(path: str) -> str:
    """A path without a local-file scheme and trailing slash, for comparing locations."""
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            path = path[len(prefix):]
            break
    return path.rstrip("/")


def _input_paths(df: DataFrame) -> set[str]:
    return {_plain(p) for p in df.inputFiles()}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet to ``path``; refuses a path the plan itself reads from."""
    target = _plain(path)
    for source in _input_paths(df):
        if source == target or source.startswith(target + "/"):
            raise ValueError(f"refusing to write {path}: the plan reads from it")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


# --- constraints ---------------------------------------------------------------------------------


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking a primary key, NOT NULL, length limit or enum domain, for each given table.

    One row per key value held by more than one row ('duplicate_key'), and one row per row and
    broken rule otherwise ('not_null', 'too_long', 'enum'). Each table is scanned once for the
    row rules and aggregated once by key.
    """
    out = []
    for name, df in tables.items():
        key = schemas.KEYS[name]
        df = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schemas.TABLES[name].fields])
        dup = (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
               .filter(F.col("_n") > 1)
               .select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"),
                       F.lit("duplicate_key").alias("rule"), F.lit(key).alias("column_name")))
        out.append(dup)
        checks: list[Column] = []
        for col in schemas.NOT_NULL[name]:
            checks.append(F.when(F.col(col).isNull(), F.struct(F.lit("not_null").alias("rule"),
                                                               F.lit(col).alias("column_name"))))
        for col, limit in schemas.MAX_LENGTHS[name].items():
            checks.append(F.when(F.length(col) > limit, F.struct(F.lit("too_long").alias("rule"),
                                                                 F.lit(col).alias("column_name"))))
        for (table, col), members in schemas.ENUMS.items():
            if table == name:
                checks.append(F.when(F.col(col).isNotNull() & ~F.col(col).isin(*members),
                                     F.struct(F.lit("enum").alias("rule"), F.lit(col).alias("column_name"))))
        broken = F.filter(F.array(*checks), lambda x: x.isNotNull()) if checks else F.array()
        rows = (df.select(F.col(key).cast("string").alias("row_key"), F.explode(broken).alias("_v"))
                .select(F.lit(name).alias("table_name"), "row_key", "_v.rule", "_v.column_name"))
        out.append(rows)
    return reduce(DataFrame.unionByName, out)


def refuse_violations(tables: dict[str, DataFrame]) -> None:
    """Raise if any given table breaks a declared constraint (run before a ledger write)."""
    found = constraint_violations(tables).limit(5).collect()
    if found:
        raise ValueError(f"refusing to write: constraint violations, e.g. {found}")


def refuse_new_violations(table_name: str, after: DataFrame, before: DataFrame) -> None:
    """Raise if the next version of a table breaks a constraint in a row or key where this one did not.

    Faults that an older export brought along do not stop later changes.
    """
    found = (constraint_violations({table_name: after}).join(constraint_violations({table_name: before}),
                                                             ["table_name", "row_key", "rule", "column_name"], "left_anti").limit(5).collect())
    if found:
        raise ValueError(f"refusing to write: new constraint violations, e.g. {found}")


# --- insert, update, delete -------------------------------------------------------------------------


def insert_rows(table: DataFrame, batch: DataFrame, table_name: str, writer: int = 0, writers: int = 1) -> DataFrame:
    """The rows to append: the batch with declared defaults filled and, where the key is an
    integer the batch does not give, fresh keys above every existing one.

    Keys are assigned in parallel: each partition of the checkpointed batch takes its own block. Where
    several batches are inserted at once, each names its ``writer``, from 0 to ``writers`` - 1: it gets only keys
    that leave this remainder when divided by ``writers``, so no two batches share one, whatever each has seen of the table.
    A batch key that already exists in the table is an error.
    """
    schema = schemas.TABLES[table_name]
    key = schemas.KEYS[table_name]
    defaults = schemas.DEFAULTS[table_name]
    cols = []
    for field in schema.fields:
        if field.name in batch.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        elif field.name != key:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    filled = batch.select(*cols) if key not in batch.columns else batch.select(
        F.col(key).cast(schema[key].dataType).alias(key), *cols)
    if key in batch.columns:
        clash = filled.join(table.select(key), key, "left_semi").limit(1).count()
        if clash:
            raise ValueError(f"insert refused: a {key} of the batch already exists in {table_name}")
        return filled.select(*schema.fieldNames())
    if not 0 <= writer < writers:
        raise ValueError("writer must be from 0 to writers - 1")
    free = (table.agg(F.max(key)).first()[0] or 0) + 1
    return dense_ids(filled, free + (writer - free) % writers, key, writers).select(*schema.fieldNames())


def update_batch(spark, updates: list[tuple], key: str, schema: T.StructType) -> DataFrame:
    """A batch DataFrame from ``[(key, {column: value}), ...]``; later entries come later."""
    columns = [f.name for f in schema.fields if f.name != key]
    fields = [T.StructField("_seq", T.IntegerType()), T.StructField(key, schema[key].dataType)]
    for c in columns:
        fields += [T.StructField(f"_set_{c}", T.BooleanType()), T.StructField(c, schema[c].dataType)]
    rows = []
    for i, (k, values) in enumerate(updates):
        unknown = set(values) - set(columns)
        if unknown:
            raise ValueError(f"unknown columns in update: {sorted(unknown)}")
        row = [i, k]
        for c in columns:
            row += [c in values, values.get(c)]
        rows.append(tuple(row))
    return spark.createDataFrame(rows, T.StructType(fields))


def update_by_key(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Set the named columns of rows chosen by key, null included; unknown keys change nothing.

    ``batch`` holds ``_seq``, the key, and per column ``c`` a flag ``_set_c`` and the value ``c``.
    When a key appears twice, the later (greater ``_seq``) value of each column wins.
    """
    columns = [c for c in table.columns if c != key]
    latest = [F.max(F.when(F.col(f"_set_{c}"), F.struct(F.col("_seq"), F.col(c).alias("v")))).alias(f"_u_{c}")
              for c in columns if f"_set_{c}" in batch.columns]
    changes = batch.groupBy(key).agg(*latest)
    changed = {c for c in columns if f"_set_{c}" in batch.columns}
    joined = table.join(changes, key, "left")
    return joined.select(*[
        F.when(F.col(f"_u_{c}").isNotNull(), F.col(f"_u_{c}.v")).otherwise(F.col(c)).alias(c)
        if c in changed else F.col(c) for c in table.columns])


def delete_by_key(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The table without every row whose key is in ``keys``; unknown keys are ignored."""
    doomed = keys.select(F.col(keys.columns[0]).alias(key)).distinct()
    return table.join(doomed, key, "left_anti")


def delete_jobs(job: DataFrame, ids: DataFrame, referrers: list[tuple[DataFrame, str]]) -> DataFrame:
    """Delete jobs by id, refusing (and deleting nothing) if any row still names one of them."""
    doomed = ids.select(F.col(ids.columns[0]).alias("_id")).distinct()
    for df, column in referrers:
        if df.join(doomed, F.col(column) == F.col("_id"), "left_semi").limit(1).count():
            raise ValueError(f"cannot delete jobs that rows still refer to through {column}")
    return delete_by_key(job, doomed, "id")


# --- schema conformance ----------------------------------------------------------------------------


def conform(df: DataFrame, schema: T.StructType, fills: dict | None = None,
            required: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with ``schema``'s columns, types and order; absent columns become null.

    An absent column listed in ``required`` needs a value in ``fills``, else this fails.
    """
    fills = fills or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in fills:
            cols.append(F.lit(fills[field.name]).cast(field.dataType).alias(field.name))
        elif field.name in required:
            raise ValueError(f"required column {field.name} is missing and no fill was given")
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def schema_conform(granule_legacy: DataFrame) -> DataFrame:
    """An older granule export in the current schema: checksum added as null, and lower-case
    status names turned into member names."""
    fixed = granule_legacy.withColumn("download_status", normalize_status(F.col("download_status")))
    return conform(fixed, schemas.GRANULE)


# --- CSV upsert -------------------------------------------------------------------------------------


def _cast_cell(value: Column, dtype: T.DataType) -> Column:
    """A CSV field as the column's type: text as is, '' as null otherwise, booleans in any case."""
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, T.BooleanType):
        low = F.lower(value)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    return F.when(value == "", F.lit(None).cast(dtype)).otherwise(value.try_cast(dtype))


def _casts_cleanly(value: Column, dtype: T.DataType) -> Column:
    """The field is empty, or its text converts to the column's type."""
    if isinstance(dtype, T.StringType):
        return F.lit(True)
    return (value == "") | _cast_cell(value, dtype).isNotNull()


def csv_changes(upsert_files: DataFrame, table_name: str) -> tuple[DataFrame, DataFrame]:
    """The net changes of all CSV files for one table, and a per-file report.

    Returns ``(changes, report)``. ``changes`` has one row per key with, per column ``c``, the
    winning value ``c`` (already cast) and whether any file set it (``_set_c``). Files apply in
    ``uploaded_at`` then ``file_name`` order and rows in file order, so the last one wins. A file
    with a value that does not cast, a record longer than its header, an unknown column or no key column changes nothing.
    """
    schema = schemas.TABLES[table_name]
    key = schemas.KEYS[table_name]
    files = upsert_files.filter(F.col("target_table") == table_name)
    # Parsed and written once: the cells feed the file checks, the keys and the values.
    cells = written_once(csv_cells(files, whole=True).join(files.select("file_name", "uploaded_at"), "file_name"), "cells")
    types = F.create_map(*[x for f in schema.fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    ok_cell = F.lit(False)
    for f in schema.fields:
        ok_cell = F.when(F.col("column") == f.name, _casts_cleanly(F.col("value"), f.dataType)).otherwise(ok_cell)
    checked = cells.withColumn("_known", F.try_element_at(types, F.col("column")).isNotNull()) \
        .withColumn("_ok", F.coalesce(F.col("_known") & ((F.col("row_number") == 0) | ok_cell), F.lit(False)))
    per_file = checked.groupBy("file_name").agg(
        F.bool_and("_ok").alias("_ok"), F.bool_or(F.col("column") == key).alias("_has_key"),
        F.max("row_number").alias("updated_rows"))
    valid = per_file.filter(F.col("_ok") & F.col("_has_key")).select("file_name")
    report = (files.select("file_name").join(per_file, "file_name", "left").select(
        "file_name",
        F.when(F.coalesce(F.col("_ok") & F.col("_has_key"), F.lit(False)), "applied")
        .otherwise("rejected").alias("status"),
        F.coalesce(F.col("updated_rows"), F.lit(0)).cast("bigint").alias("updated_rows")))
    good = checked.filter("row_number > 0").join(valid, "file_name", "left_semi")
    keys = good.filter(F.col("column") == key).select(
        "file_name", "row_number", _cast_cell(F.col("value"), schema[key].dataType).alias("_key"))
    vals = good.filter(F.col("column") != key).join(keys, ["file_name", "row_number"])
    order = F.struct("uploaded_at", "file_name", "row_number")
    columns = [f.name for f in schema.fields if f.name != key]
    latest = (vals.groupBy("_key").pivot("column", columns)
              .agg(F.max(F.struct(order.alias("o"), F.col("value").alias("v")))))
    present = keys.select("_key").distinct()
    wide = present.join(latest, "_key", "left")
    out = [F.col("_key").alias(key)]
    for c in columns:
        src = F.col(c) if c in wide.columns else F.lit(None).cast("struct<o:struct<uploaded_at:timestamp_ntz,"
                                                                   "file_name:string,row_number:int>,v:string>")
        out += [src.isNotNull().alias(f"_set_{c}"), _cast_cell(src["v"], schema[c].dataType).alias(c)]
    return wide.select(*out), report


def csv_upsert(table: DataFrame, upsert_files: DataFrame, table_name: str) -> tuple[DataFrame, DataFrame]:
    """Merge the CSV files for ``table_name`` into ``table``; returns ``(next_table, report)``.

    A known key updates only the columns its files name, on every row with that key; a new key
    is inserted with the named columns, the declared defaults, and nulls elsewhere.
    """
    schema = schemas.TABLES[table_name]
    key = schemas.KEYS[table_name]
    changes, report = csv_changes(upsert_files, table_name)
    columns = [f.name for f in schema.fields if f.name != key]
    upd = changes.withColumn("_seq", F.lit(0))
    updated = update_by_key(table.select(*schema.fieldNames()), upd, key)
    defaults = schemas.DEFAULTS[table_name]
    new = changes.join(table.select(key), key, "left_anti")
    inserted = new.select(F.col(key), *[
        F.when(F.col(f"_set_{c}"), F.col(c)).otherwise(
            F.lit(defaults.get(c)).cast(schema[c].dataType)).alias(c) for c in columns])
    return updated.unionByName(inserted.select(*schema.fieldNames())), report
