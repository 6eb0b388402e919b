"""Mixing sources to target weights: which documents to take, and how often, to meet a word budget.

Every source has a target in words. The documents of a source are counted by exact length, and the
counts alone decide how many documents of each length are taken: whole passes first, then an even share of
all lengths, and a bounded knapsack over the last few documents to meet the target. Which documents of a
length are taken depends on a seeded hash of their ids, so runs agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.functions.ordinals import with_ordinal
from granary.llm.common import read, stage
from granary.session import ship_to_executors

WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_PASSES = 2
WORD = r"[^\x20\x09-\x0D]+"
SEED = 42
PARTS = 1024  # documents of one source and length are told apart in so many parts
SUMS = 2_000_000  # sums that the knapsack tells apart; larger budgets count in units of several words


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """``sources`` (source, source_size) with ``target``: the words to take of each.

    Sources in code-point order, null last, weigh ``weights`` in turn, and share ``budget_share`` of all
    words. A target stops at ``max_passes`` times its source's size; what is left over is shared again among the others.
    """
    ranked = with_ordinal(sources, [F.col("source").asc_nulls_last()], "place")
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    ranked = stage(ranked.select("source", "source_size", turn.alias("weight")), "weighted-sources")
    most = max_passes * F.col("source_size")
    budget = budget_share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, None
    while True:
        # Words for each unit of weight, once the sources that are full have got all they can.
        is_full = most <= level * F.col("weight") if full is not None else F.lit(False)
        now, used, weight = ranked.agg(F.count_if(is_full), F.sum(F.when(is_full, most).otherwise(0)),
                                       F.sum(F.when(is_full, 0).otherwise(F.col("weight")))).first()
        if now == full or not weight:
            return ranked.select("source", "source_size", F.least(most.cast("double"), level * F.col("weight")).alias("target"))
        level, full = (budget - used) / weight, now


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = SEED) -> np.ndarray:
    """How many of the ``counts`` documents of each size to take, so that their words come as near ``budget`` as possible.

    An even share of all sizes leaves a remainder of a few long documents; subset sums of the documents not
    yet taken then meet it, mostly exactly. ``sizes`` rise and are positive.
    """
    taken = np.zeros(len(sizes), np.int64)
    total = int(sizes @ counts)
    if budget <= 0 or not total:
        return taken
    if budget >= total:
        return counts.copy()
    share = max(0, budget - 2 * int(sizes[-1])) / total
    taken = np.diff(np.floor(share * np.cumsum(counts)).astype(np.int64), prepend=0)
    rest = budget - int(sizes @ taken)
    unit = 1 + 2 * rest // SUMS
    goal = round(rest / unit)
    # Items are 1, 2, 4 ... documents of one size. last[s] is the item that first made the sum s.
    items = []
    for kind, left in enumerate((counts - taken).tolist()):
        weight, some = max(1, round(int(sizes[kind]) / unit)), 1
        left = min(left, 2 * goal // weight)
        while left > 0:
            some = min(some, left)
            items.append((kind, some, some * weight))
            left, some = left - some, 2 * some
    items = [items[i] for i in np.random.default_rng(seed).permutation(len(items))]
    last = np.full(2 * goal + 1, -1, np.int32)
    last[0] = len(items)
    for number, (_, _, weight) in enumerate(items):
        fresh = (last[:len(last) - weight] >= 0) & (last[weight:] < 0)
        last[weight:][fresh] = number
        if last[goal] >= 0:
            break
    made = np.flatnonzero(last >= 0)
    total = int(made[np.abs(made - goal).argmin()])
    while total:
        kind, some, weight = items[last[total]]
        taken[kind] += some
        total -= weight
    return taken


def _extra_documents(lengths: pd.DataFrame) -> pd.DataFrame:
    """For a source's ``lengths`` (source, size, documents, source_size, target): its whole passes, and how many
    documents of each size are taken once more."""
    lengths = lengths.sort_values("size", ignore_index=True)
    size, target = int(lengths["source_size"].iloc[0]), round(float(lengths["target"].iloc[0]))
    passes = target // size if size else 0
    extra = np.zeros(len(lengths), np.int64)
    some = lengths["size"].to_numpy() > 0
    extra[some] = fit_budget(lengths["size"].to_numpy()[some], lengths["documents"].to_numpy()[some], target - passes * size)
    return lengths.assign(passes=passes, extra=extra)[["source", "size", "source_size", "target", "passes", "extra"]]


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE,
                max_passes: int = MAX_PASSES, seed: int = SEED) -> DataFrame:
    """(doc_id, size, source_size, target, copies, taken) of every document.

    ``size`` is its number of words (a null text has none), ``copies`` how often the mix takes the document and
    ``taken`` its words there. Rows that repeat an id, or have none, are documents like any other.
    """
    ship_to_executors(documents.sparkSession)
    part = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(PARTS)).cast("int")
    sized = stage(documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                                   part.alias("part")), "document-sizes")
    parts = stage(sized.groupBy("source", "size", "part").agg(F.count("*").alias("in_part")), "lengths-by-part")
    lengths = parts.groupBy("source", "size").agg(F.sum("in_part").alias("documents"))
    targets = source_targets(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size")),
                             weights, budget_share, max_passes)
    same = lambda a, b, *names: [a[n].eqNullSafe(b[n]) for n in names]
    lengths = lengths.join(targets, same(lengths, targets, "source")).select(lengths["*"], "source_size", "target")
    extra = lengths.groupBy("source").applyInPandas(_extra_documents, f"source {dict(documents.dtypes)['source']}, size long, "
                                                    "source_size long, target double, passes long, extra long")
    # The parts of a length are used up one after another; within the last one, documents are taken in order of their ids.
    before = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("in_part").over(before), F.lit(0)))
    quotas = (parts.join(extra, same(parts, extra, "source", "size"))
              .select(parts["source"], parts["size"], "part", "source_size", "target", "passes", (F.col("extra") - F.col("before")).alias("quota")))
    place = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("doc_id"))
    sized = sized.withColumn("place", place)
    copies = F.col("passes") + (F.col("place") <= F.col("quota")).cast("long")
    return (sized.join(quotas, same(sized, quotas, "source", "size", "part"))
            .select("doc_id", sized["size"], "source_size", "target", copies.alias("copies"), (copies * sized["size"]).alias("taken")))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(read(spark, tables_dir, "documents"))
