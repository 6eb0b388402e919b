"""Ledger filters and sort orders written as plain Python values.

A filter is a mapping of clauses, all of which must hold:

- ``{"col": value}``: equality; strings compare exactly (case and spaces count);
- ``{"col": None}``: the column IS NULL;
- ``{"col": True}`` / ``{"col": False}``: the column IS TRUE / IS FALSE; null matches neither;
- ``{"col.ge": v}`` is ``col > v`` and ``{"col.le": v}`` is ``col < v`` (both strict);
  ``{"col.gte": v}`` is ``col >= v`` and ``{"col.lte": v}`` is ``col <= v``.

Any other suffix, and a boolean value with a suffix, are errors. An empty mapping keeps every
row. Values are cast to the column's type, so dates and times may be given as text.

A sort order is a column name, or a list of names (ascending) and ``(name, 'asc'|'desc')``
pairs. Ascending puts nulls last and descending puts them first. Enum columns sort by their
declared member order, with values that are not members after all members, by text.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary import schemas

_RANGE_OPS = {
    "ge": lambda c, v: c > v,
    "le": lambda c, v: c < v,
    "gte": lambda c, v: c >= v,
    "lte": lambda c, v: c <= v,
}


def _literal(df: DataFrame, column: str, value) -> Column:
    dtype = df.schema[column].dataType
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast(dtype)


def clause(df: DataFrame, key: str, value) -> Column:
    """The predicate of one clause over ``df``."""
    if "." in key:
        column, op = key.split(".", 1)
        if isinstance(value, bool):
            raise ValueError(f"a boolean value cannot take a range suffix: {key!r}")
        if op not in _RANGE_OPS:
            raise ValueError(f"unknown clause suffix {op!r} in {key!r}")
        return _RANGE_OPS[op](F.col(column), _literal(df, column, value))
    if value is None:
        return F.col(key).isNull()
    if isinstance(value, bool):
        return F.col(key).eqNullSafe(F.lit(value))
    return F.col(key) == _literal(df, key, value)


def compile_filter(df: DataFrame, clauses: dict | None) -> Column:
    """AND of all clauses; true when there are none."""
    if not clauses:
        return F.lit(True)
    return reduce(and_, [clause(df, k, v) for k, v in clauses.items()])


def filter_rows(df: DataFrame, clauses: dict | None) -> DataFrame:
    """Rows of ``df`` passing every clause; rows and columns are unchanged."""
    return df.filter(compile_filter(df, clauses)) if clauses else df


def sort_columns(order_by, table: str | None = None) -> list[Column]:
    """Sort expressions for ``order_by`` (see the module docstring)."""
    if order_by is None:
        return []
    if isinstance(order_by, str):
        order_by = [order_by]
    exprs: list[Column] = []
    for item in order_by:
        name, direction = (item, "asc") if isinstance(item, str) else item
        direction = direction.lower()
        if direction not in ("asc", "desc"):
            raise ValueError(f"unknown sort direction {direction!r}")
        keys = [F.col(name)]
        members = schemas.enum_members(table, name) if table else None
        if members:
            position = F.array_position(F.array(*[F.lit(m) for m in members]), F.col(name))
            rank = F.when(position == 0, F.lit(len(members) + 1)).otherwise(position)
            keys = [rank, F.col(name)]
        for key in keys:
            exprs.append(key.asc_nulls_last() if direction == "asc" else key.desc_nulls_first())
    return exprs


def select_fields(df: DataFrame, clauses: dict | None = None, order_by=None,
                  fields: list[str] | None = None, table: str | None = None) -> DataFrame:
    """Filter, sort, then project; the filter and sort may use columns that are not returned."""
    out = filter_rows(df, clauses)
    if order_by is not None:
        out = out.orderBy(*sort_columns(order_by, table))
    return out.select(*fields) if fields else out


def first_row(df: DataFrame, clauses: dict | None = None, order_by=None,
              table: str | None = None) -> DataFrame:
    """At most one row: the first after filter and sort (a distributed top-1)."""
    out = filter_rows(df, clauses)
    if order_by is not None:
        out = out.orderBy(*sort_columns(order_by, table))
    return out.limit(1)


def get_by_key(df: DataFrame, key: str, values) -> DataFrame:
    """Rows whose ``key`` is one of ``values``; unknown keys give nothing.

    ``values`` is a list (pushed to the scan as an IN filter) or a one-column DataFrame of keys
    (a semi join, for key sets too large to inline).
    """
    if isinstance(values, DataFrame):
        keys = values.select(F.col(values.columns[0]).alias(key)).distinct()
        return df.join(keys, key, "left_semi")
    unique = list(dict.fromkeys(v for v in values if v is not None))
    if not unique:
        return df.limit(0)
    return df.filter(F.col(key).isin([_literal(df, key, v) for v in unique]))


def any_match(df: DataFrame, clauses: dict | None = None) -> DataFrame:
    """One row, ``matched``: whether any row passes every clause. Stops at the first match."""
    hits = filter_rows(df, clauses).select(F.lit(1).alias("_hit")).limit(1)
    return hits.agg((F.count(F.lit(1)) > 0).alias("matched"))
