"""From raw documents to packed training sequences, in stages that each write a table.

Run it with ``run(spark, tables_dir)``, where ``tables_dir`` holds ``documents.parquet`` (doc_id, text,
lang, source, n_chars) and ``labels.parquet`` (doc_id, quality). Each stage takes all documents that the one
before kept; all but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.common import free_name, read, stage
from granary.llm.language import identify_language, labelled_languages
from granary.llm.packing import pack_documents
from granary.llm.quality import labelled_model, score_quality
from granary.llm.repeats import remove_repeated_passages
from granary.llm.simhash import near_duplicate_groups
from granary.llm.tokens import default_tokenizer

MIN_QUALITY = 0.3


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose text is probably junk."""
    model = labelled_model(docs, read(spark, tables_dir, "labels"))
    score = free_name(docs, "_quality")
    return score_quality(docs, model, score).filter(F.col(score) >= MIN_QUALITY).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without text in any language, and names the language where ``lang`` was null.

    Texts with letters stay even if no document tells its language, so that none could be learned.
    """
    language = free_name(docs, "_language")
    found = identify_language(docs, labelled_languages(docs), language)
    known = F.when(F.col(language)["lang"] != "und", F.col(language)["lang"])
    return (found.filter(known.isNotNull() | F.col("text").rlike(r"\p{L}"))
            .withColumn("lang", F.coalesce("lang", known)).select(docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group.

    Rows that share an id are compared by their texts like any others; rows without an id all stay.
    """
    if docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").isEmpty():
        groups = near_duplicate_groups(docs)
        return docs.join(groups.filter("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    row = free_name(docs, "_row")
    rows = docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"]).withColumn(row, F.xxhash64("doc_id", "text"))
    rows = stage(rows, "rows")
    groups = near_duplicate_groups(rows.select(F.col(row).alias("doc_id"), "text")).withColumnRenamed("doc_id", row)
    first = (groups.join(rows.select(row, "doc_id"), row).groupBy("component_id")
             .agg(F.min(F.struct("doc_id", row)).alias("first")).select(F.col("first")[row].alias(row)))
    return rows.join(first, row, "left_semi").select(docs.columns).unionByName(docs.filter("doc_id IS NULL"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds; the documents themselves all stay."""
    words, removed = free_name(docs, "n_words"), free_name(docs, "n_removed")
    length = F.when(F.col(removed) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return remove_repeated_passages(docs, words=words, removed=removed).withColumn("n_chars", length).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token pieces of sequences of 2,048 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good_text),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the documents; each result is written to the shared folder and read again."""
    docs = read(spark, tables_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), name)
    return docs
