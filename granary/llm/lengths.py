"""Exact token counts of a corpus for every context limit."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.llm.common import read, stage
from granary.llm.tokens import PieceEncoder, default_tokenizer
from granary.session import ship_to_executors

STRIDE = 1024  # lengths summed together before the running totals are joined up


def length_histogram(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """(length, documents): how many texts have each number of tokens; a null text has none."""
    ship_to_executors(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(PieceEncoder(tokenizer_file))

    @F.pandas_udf("long")
    def token_count(texts: pd.Series) -> pd.Series:
        return pd.Series([len(shared.value.encode(t)) // 4 for t in texts], dtype="int64")

    return (documents.select(token_count("text").alias("length"))
            .groupBy("length").agg(F.count("*").alias("documents")))


def context_limit_totals(histogram: DataFrame) -> DataFrame:
    """What a corpus holds under each context limit that is some document's length.

    For each ``context_limit``: documents of exactly that length and longer ones, the tokens of those
    up to the limit, all tokens left when longer texts are cut there, tokens lost by that, and
    ``quantile``, the share of documents that fit. A limit between two lengths keeps
    ``kept_tokens`` of the next lower one plus the difference for each longer document.

    Suffix sums run within strides of lengths and then over the strides' totals, so no task sorts
    the whole histogram. The histogram is written once first, since it is read three times and costs
    far more to make than to read.
    """
    histogram = stage(histogram, "length-histogram")
    strides = histogram.withColumn("stride", F.floor(F.col("length") / STRIDE))
    tokens = F.col("length") * F.col("documents")
    above = Window.orderBy(F.desc("stride")).rowsBetween(Window.unboundedPreceding, -1)
    totals = (strides.groupBy("stride").agg(F.sum("documents").alias("n"), F.sum(tokens).alias("t"))
              .select("stride", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("stride_longer"),
                      F.coalesce(F.sum("t").over(above), F.lit(0)).alias("stride_longer_tokens"),
                      F.sum("n").over(Window.partitionBy()).alias("all_documents"),
                      F.sum("t").over(Window.partitionBy()).alias("all_tokens")))
    within = Window.partitionBy("stride").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.coalesce(F.sum("documents").over(within), F.lit(0))
    longer_tokens = F.coalesce(F.sum(tokens).over(within), F.lit(0))
    return (strides.withColumns({"longer": longer, "longer_tokens": longer_tokens}).join(totals, "stride")
            .withColumns({"longer": F.col("longer") + F.col("stride_longer"),
                          "longer_tokens": F.col("longer_tokens") + F.col("stride_longer_tokens")})
            .select(F.col("length").alias("context_limit"), "documents", F.col("longer").alias("longer_documents"),
                    (F.col("all_tokens") - F.col("longer_tokens")).alias("fitting_tokens"),
                    (F.col("all_tokens") - F.col("longer_tokens") + F.col("longer") * F.col("length")).alias("kept_tokens"),
                    (F.col("longer_tokens") - F.col("longer") * F.col("length")).alias("cut_tokens"),
                    ((F.col("all_documents") - F.col("longer")) / F.col("all_documents")).alias("quantile")))


def document_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of the documents for every context limit."""
    return context_limit_totals(length_histogram(read(spark, tables_dir, "documents"), default_tokenizer()))
