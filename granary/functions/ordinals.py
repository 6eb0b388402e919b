"""Ordinals over a total sort and dense ids for new rows, computed in parallel.

Ordinals reuse the range-partition numbering of ``granary.functions.ranking``. Dense ids need no
order: the new rows are checkpointed so a rerun numbers them alike, ``monotonically_increasing_id``
gives each row its partition (upper bits) and its place in it (lower bits, as documented for
that function), and each partition takes the block of ids after the blocks of the partitions
before it. No step gathers the rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.ranking import ordered_position
from granary.session import shared_root

_SHIFT = 33


def with_ordinal(df: DataFrame, sort_exprs: list[Column], name: str = "ordinal") -> DataFrame:
    """``df`` with ``name``: its 1-based place in the order of ``sort_exprs``.

    The rows are numbered over range partitions with per-partition offsets (see
    ``granary.functions.ranking``); rows tied on every sort key may swap places.
    """
    return ordered_position(df, [], sort_exprs, name, kind="bigint")


def dense_ids(df: DataFrame, start: Column | int, name: str = "id", step: int = 1) -> DataFrame:
    """Add ``name``: distinct integers ``start``, ``start + step``, ... over the rows, in no set order.

    The rows are checkpointed first, so the numbering is fixed even if a task is rerun, and each
    partition takes the block of ids after the blocks of the partitions before it.
    """
    shared_root(df.sparkSession)
    tagged = df.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _SHIFT)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _SHIFT)
    first = start if isinstance(start, Column) else F.lit(start)
    out = (tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
           .withColumn(name, (first + step * (F.col("_offset") + local)).cast("bigint")))
    return out.drop("_mid", "_part", "_offset")
