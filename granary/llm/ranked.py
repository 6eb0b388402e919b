"""Ranked search of whole texts by the NRA algorithm: sequential reads of impact-sorted lists.

Each shard of documents has a list of (document, impact) for every query term, highest impact first. A
query reads its lists in step. What was read of a document bounds its score from below; the impacts last
read bound what the lists may still add. Reading goes on until every document that could be among the
best has an exact score. The shards' best are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.llm.common import read, stage
from granary.session import ship_to_executors

SHARD_POSTINGS = 4_000_000  # list entries searched together
FIRST_DEPTH = 256  # entries read of each list before the first stop test; each later step reads twice as far
BLOCK_BYTES = 4_000_000  # query text searched in one pass over the documents

# Letters A-Z become lower case, other ASCII characters but digits and letters part terms, all else stays.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or b"").translate(TERM_BYTES).split()


def query_blocks(items: DataFrame) -> Iterator[dict[object, Counter]]:
    """Queries by id, each with its terms' counts, in blocks of bounded size. Rows that share an id are one query."""
    block: dict[object, Counter] = {}
    size = 0
    for item_id, text in (items.select("item_id", F.col("text").cast("binary")).filter("item_id IS NOT NULL")
                          .repartition("item_id").sortWithinPartitions("item_id").toLocalIterator()):
        if size > BLOCK_BYTES and item_id not in block:
            yield block
            block, size = {}, 0
        block.setdefault(item_id, Counter()).update(terms_of(text))
        size += len(text or b"")
    if block:
        yield block


def count_terms(documents: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """(doc_id, size, terms, counts): a text's number of terms, and those in ``terms`` with their counts."""
    kind = dict(documents.dtypes)["doc_id"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text").to_pylist():
                words = terms_of(text)
                sizes.append(len(words))
                counts = Counter(map(terms.get, words))
                counts.pop(None, None)
                found.append(counts)
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            flat = lambda part: pa.ListArray.from_arrays(ends, pa.array([x for c in found for x in part(c)], pa.int32()))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), flat(Counter.keys), flat(Counter.values)],
                                  ["doc_id", "size", "terms", "counts"])

    return (documents.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(count, f"doc_id {kind}, size long, terms array<int>, counts array<int>"))


class ImpactLists:
    """The documents of a shard by term, highest impact first."""

    def __init__(self, ids: np.ndarray, document: np.ndarray, term: np.ndarray, impact: np.ndarray):
        order = np.lexsort((-impact, term))
        self.ids, self.document, self.impact = ids, document[order], impact[order]
        self.terms, starts = np.unique(term[order], return_index=True)
        self.bounds = dict(zip(self.terms.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(order)])))

    def best(self, query: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents of highest score above 0 and their scores; equal scores go to smaller ids."""
        lists = [(self.document[a:b], self.impact[a:b] * times) for (a, b), times in
                 ((self.bounds[term], times) for term, times in query.items() if term in self.bounds)]
        lower = np.zeros(len(self.ids), np.int64)
        start, stop = 0, FIRST_DEPTH
        while True:
            open_lists = []
            for documents, impacts in lists:
                lower[documents[start:stop]] += impacts[start:stop]
                if stop < len(documents) and impacts[stop - 1]:
                    open_lists.append((documents[:stop], impacts[stop - 1]))
            # What the lists may still add to a document: the impact last read of each list it was not yet met in.
            missing = np.full(len(lower), sum(last for _, last in open_lists), np.int64)
            for documents, last in open_lists:
                missing[documents] -= last
            kth = np.partition(lower, -k)[-k] if len(lower) > k else 0
            rivals = np.flatnonzero(lower + missing >= max(kth, 1))
            if not missing[rivals].any():
                best = rivals[np.lexsort((self.ids[rivals], -lower[rivals]))[:k]]
                return self.ids[best], lower[best]
            start, stop = stop, 2 * stop


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): each item's ``k`` documents of highest score above 0, ties to smaller ids.

    With N documents that hold a term, L terms in all, n in the document and df documents holding a term, the
    term weighs floor(1000 ln((2N+2)/(2df+1))), and tf occurrences of it score
    weight * (10^9 tf div (1000 tf + 12 (75 + 25 n N div L))), once per occurrence in the item.

    Documents have integer ids. Those without an id count in the statistics but are not returned, rows that repeat
    an id are ranked each by itself, and null texts hold no terms. Items are searched in blocks of bounded text.
    """
    ship_to_executors(documents.sparkSession)
    kinds = dict(items.dtypes)["item_id"], dict(documents.dtypes)["doc_id"]
    found = documents.sparkSession.createDataFrame([], "item_id {}, doc_id {}, score long".format(*kinds))
    for block in query_blocks(items):
        numbers = {term: i for i, term in enumerate(sorted(set().union(*block.values())))}
        queries = {item_id: {numbers[t]: times for t, times in terms.items()} for item_id, terms in block.items()}
        found = found.unionByName(_best_of_shards(stage(count_terms(documents, numbers), "term-counts"), queries, k, kinds))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _best_of_shards(counted: DataFrame, queries: dict, k: int, kinds: tuple[str, str]) -> DataFrame:
    """(item_id, doc_id, score): the best ``k`` of each shard of ``counted`` documents for each query."""
    n_documents, n_terms = counted.filter("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()
    weights = np.zeros(1 + max([0, *(r.term for r in holding)]), np.int64)
    for term, n in holding:
        weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1)))

    def search(rows: pa.Table) -> pa.RecordBatch:
        terms, counts = rows.column("terms").combine_chunks(), rows.column("counts").combine_chunks()
        ids = rows.column("doc_id").to_numpy()
        document = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
        term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        length = np.array([75 + 25 * n * n_documents // n_terms for n in rows.column("size").to_pylist()], np.int64)
        impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * length[document]))
        lists = ImpactLists(ids, document, term, impact)
        best = [(item_id, *lists.best(query, k)) for item_id, query in queries.items()]
        return pa.record_batch([pa.array([i for i, found, _ in best for _ in found], out[0].type),
                                pa.array(np.concatenate([found for _, found, _ in best]), out[1].type),
                                pa.array(np.concatenate([score for *_, score in best]), pa.int64())], out)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= SHARD_POSTINGS:
                yield search(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield search(pa.Table.from_batches(held))

    arrow = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}
    out = pa.schema([("item_id", arrow[kinds[0]]), ("doc_id", arrow[kinds[1]]), ("score", pa.int64())])
    return (counted.filter("doc_id IS NOT NULL AND size(terms) > 0")
            .mapInArrow(shards, "item_id {}, doc_id {}, score long".format(*kinds)))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
