"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in at most k bits share at least 8 - k of their 8 bytes, position by
position. An inverted index over positional bytes finds the candidates: shared bytes are counted for
each pair, pairs below the guaranteed number are dropped, and the rest are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.common import read, stage
from granary.llm.components import connected_components
from granary.session import ship_to_executors

SMALL_POSTING = 32  # fingerprints of a longer posting are linked through shared neighbours instead of pairwise


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of the lower-cased (A-Z) text's word shingles, as a signed 64-bit number.

    A bit is set if it is set in over half of the shingles' hashes, repeats included. A text with
    fewer words is one shingle; one without words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    ones, total = np.zeros(64, dtype=np.int64), max(1, len(words) - shingle_words + 1)
    for start in range(0, total, 65536):
        stop = min(total, start + 65536)
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), seed)
                              for i in range(start, stop)), np.uint64, stop - start)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def add_fingerprint(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``documents`` with the column ``fingerprint`` of each whole text."""
    ship_to_executors(documents.sparkSession)

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return documents.withColumn("fingerprint", fingerprints("text"))


def _byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))


def similar_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between distinct ``fingerprint`` values that join all those within ``max_bits`` bits.

    The index has an entry for every choice of positions wide enough to be selective (four of the
    eight bytes, in two-byte blocks), not for single bytes, whose postings would each hold a 256th of
    the corpus. Two bits touch at most two of the four blocks, so each such pair meets in some
    posting. Postings of up to ``SMALL_POSTING`` members are paired, counted and verified. Members of
    longer ones are linked exactly without forming their pairs: two fingerprints are within two bits
    of each other exactly when some value is within one bit of both, so each member names its 65
    closest values, and those that name the same one are linked to the smallest.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2: the byte index guarantees no more")
    value = F.col("fingerprint")
    blocks = [F.shiftrightunsigned(value, 16 * i).bitwiseAND(F.lit(65535)) for i in range(4)]
    terms = [F.struct(F.lit(n).alias("place"), (blocks[i] * 65536 + blocks[j]).alias("bytes"))
             for n, (i, j) in enumerate(combinations(range(4), 2))]
    entries = stage(prints.select("fingerprint").distinct()
                    .select("fingerprint", F.explode(F.array(*terms)).alias("term")).select("fingerprint", "term.*"), "postings")
    sizes = entries.groupBy("place", "bytes").agg(F.count("*").alias("size")).filter("size > 1")
    shared = entries.join(sizes, ["place", "bytes"])

    small = shared.filter(F.col("size") <= SMALL_POSTING).select("place", "bytes", F.col("fingerprint").alias("a"))
    pairs = small.join(small.withColumnRenamed("a", "b"), ["place", "bytes"]).filter("a < b")
    difference = F.col("a").bitwiseXOR(F.col("b"))
    matches = sum((_byte(difference, i) == 0).cast("int") for i in range(8))
    links = pairs.filter((matches >= 8 - max_bits) & (F.bit_count(difference) <= max_bits)).select("a", "b")

    near = [value] + [value.bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63))) for i in range(64)]
    dense = shared.filter(F.col("size") > SMALL_POSTING).select("fingerprint").distinct()
    met = (dense.select("fingerprint", F.explode(F.array(*near)).alias("between"))
           .groupBy("between").agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))  # 65 at most
           .filter(F.size("members") > 1))
    others = met.select(F.col("members")[0].alias("a"), F.explode(F.slice("members", 2, 65)).alias("b"))
    if max_bits < 2:
        # Members that share a neighbour may be two bits apart: compare the at most 65 of them directly.
        each = met.select("members", F.explode("members").alias("a"))
        others = each.select("a", F.explode("members").alias("b")).filter(
            (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    return links.unionByName(others).distinct()


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document with an id.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits, those without
    words included; ``component_id`` is the smallest doc_id reachable over links. Identical
    fingerprints are collapsed first, so a large group of copies costs one row in every later step.
    Repeated ids stay as they are; rows without an id are left out.
    """
    prints = stage(add_fingerprint(documents.select("doc_id", "text").filter("doc_id IS NOT NULL"), shingle_words)
                   .select("doc_id", "fingerprint"), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    links = similar_fingerprints(first, max_bits)
    ends = (links.join(first.select(F.col("fingerprint").alias("a"), F.col("first").alias("first_a")), "a")
            .join(first.select(F.col("fingerprint").alias("b"), F.col("first").alias("first_b")), "b"))
    # Rows that repeat an id with another text belong together as well.
    repeated = (prints.groupBy("doc_id").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
                .filter("low <> high").select("doc_id").join(prints, "doc_id").join(first, "fingerprint")
                .select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    joined = connected_components(ends.select(F.col("first_a").alias("a"), F.col("first_b").alias("b")).unionByName(repeated))
    groups = (first.join(joined.withColumnRenamed("node", "first"), "first", "left")
              .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint, in hexadecimal, and near-duplicate group of every document."""
    groups = near_duplicate_groups(read(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
