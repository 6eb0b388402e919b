"""Removal of passages that an earlier document already holds, by prefix-partitioned suffix trees.

A window is a run of consecutive words. Suffixes are only worth comparing if a short prefix of theirs
occurs in several documents, so the work runs in two rounds of bounded groups:

1. Every window is filed under one of the short word sequences in it, the one with the least hash, so that
   equal windows are filed alike. Sequences found in a single document are dropped, with their windows.
2. The windows left are sent, as fragments of text around their sequence, to groups by that sequence. Each
   group sorts its suffixes into a tree cut off at the window's length; a node at that depth is a
   repeat, and every window below it but those of the smallest document is marked.

A sequence that very many fragments share would fill one group. Its windows are filed under all their words
instead, so that only equal windows meet, wherever a name or number within a common sentence differs.
Equal fragments within a batch are settled before anything is sent, so a passage that a third of the
corpus shares costs a group one fragment per batch.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.common import free_name, read
from granary.session import ship_to_executors

PREFIX = 5  # words in the sequence that a window is filed under
GROUP_BYTES = 8_000_000  # text per group
LARGE = 20_000  # fragments of one sequence from which on its windows are filed under all their words
COUNTED = 64  # one document in so many is read to find those sequences
WORD_AND_GAP = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
FOUND = "_found"  # what a document is told, beside columns of its own
SENT = "group long, docs binary, texts binary, sizes binary, starts binary, data binary"


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").encode().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def text_key(text: str) -> int:
    """Tells apart the texts of rows that share an id."""
    return xxhash.xxh64_intdigest(text.encode())


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` words."""
    mixed = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(mixed)]
        mixed ^= mixed >> np.uint64(29)
    return mixed


def filed_under(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the place of the word sequence it is filed under; and all sequences' hashes."""
    mixed = sequence_hashes(words, PREFIX)
    inside = sliding_window_view(mixed, window - PREFIX + 1)
    return inside.argmin(1) + np.arange(len(inside)), mixed


def _shared(docs: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts (key, doc) pairs; returns the order and which pairs have a key that several documents hold."""
    order = np.lexsort((docs, keys))
    docs, keys = docs[order], keys[order]
    first = np.append(True, keys[1:] != keys[:-1])
    run = np.cumsum(first) - 1
    several = docs[first] != docs[np.append(np.nonzero(first)[0][1:], len(docs)) - 1]
    return order, several[run]


def _large_sequences(documents: DataFrame, window: int) -> np.ndarray:
    """The hashes of sequences with about ``LARGE`` fragments or more, in order, and a 0 after them.

    They are estimated from a share of the documents. They decide only how windows are grouped, not which repeat.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            filed = [filed_under(words, window) for words in map(word_hashes, batch["text"]) if len(words) >= window]
            if filed:
                keys, counts = np.unique(np.concatenate([s[np.unique(p)] for p, s in filed]), return_counts=True)
                yield pd.DataFrame({"key": keys.view(np.int64), "fragments": counts})

    counted = documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(COUNTED)) == 0).select("text")
    rows = (counted.mapInPandas(count, "key long, fragments long").groupBy("key").agg(F.sum("fragments").alias("fragments"))
            .filter(F.col("fragments") * COUNTED >= LARGE).select("key").collect())
    return np.append(np.sort(np.array([r.key for r in rows], np.int64).view(np.uint64)), np.uint64(0))


def _send_sequences(window: int, groups: int) -> Callable:
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            docs, keys = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = word_hashes(text)
                if len(words) >= window:
                    places, sequences = filed_under(words, window)
                    keys.append(np.unique(sequences[np.unique(places)]))
                    docs.append(np.full(len(keys[-1]), doc_id, np.int64))
            if not docs:
                continue
            docs, keys = np.concatenate(docs), np.concatenate(keys)
            order, several = _shared(docs, keys)
            docs, keys = docs[order], keys[order]
            once = np.append(True, keys[1:] != keys[:-1])
            yield from _packed(-1 - docs[several] % groups, docs[several], keys[several])
            yield from _packed((keys[once] % np.uint64(groups)).astype(np.int64), docs[once], keys[once])
    return send


def _packed(groups: np.ndarray, docs: np.ndarray, keys: np.ndarray) -> Iterator[pd.DataFrame]:
    order = np.lexsort((docs, groups))
    names, starts = np.unique(groups[order], return_index=True)
    parts = np.split(order, starts[1:])[:len(names)]
    yield pd.DataFrame({"group": names, "docs": [docs[p].tobytes() for p in parts],
                        "texts": b"", "sizes": b"", "starts": b"",
                        "data": [keys[p].tobytes() for p in parts]})


def _column(rows: pd.DataFrame, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name]), kind)


def _shared_sequences(rows: pd.DataFrame) -> pd.DataFrame:
    """Tells each document which of its sequences other documents hold; groups below 0 are already settled."""
    docs, keys = _column(rows, "docs", "<i8"), _column(rows, "data", "<u8")
    if rows["group"].iloc[0] >= 0:
        order, several = _shared(docs, keys)
        docs, keys = docs[order][several], keys[order][several]
    return pd.DataFrame({"doc_id": docs, "found": keys.view(np.int64)})


def _send_fragments(window: int, groups: int, large: np.ndarray) -> Callable:
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: set[bytes] = set()
            sent: dict[int, list[tuple]] = {}
            settled = []
            batch = batch[["doc_id", "text", FOUND]].sort_values("doc_id", kind="stable")
            last, own = None, set()
            for doc_id, text, found in batch.itertuples(index=False):
                if doc_id != last:  # fragments of one document do not settle each other
                    seen |= own
                    last, own = doc_id, set()
                words = word_hashes(text)
                if len(words) < window:
                    continue
                places, sequences = filed_under(words, window)
                keys = sequences[places]
                wanted = np.isin(keys, np.asarray(found, np.int64).view(np.uint64))
                single = large[np.searchsorted(large[:-1], keys)] == keys
                if single.any():
                    keys = np.where(single, sequence_hashes(words, window), keys)
                edges = np.nonzero(np.append(True, (places[1:] != places[:-1]) | single[1:]))[0]
                row = text_key(text) if wanted.any() else 0
                for start, stop in zip(edges.tolist(), np.append(edges[1:], len(places)).tolist()):
                    if not wanted[start]:
                        continue
                    data = words[start:stop + window - 1].tobytes()
                    if data in seen:
                        settled.append((doc_id, row, stop - start, start))
                    else:
                        own.add(data)
                        group = int(keys[start]) % groups
                        sent.setdefault(group, []).append((doc_id, row, stop - start, start, data))
            for part in settled:
                sent.setdefault(-1 - part[0] % groups, []).append((*part, b""))
            columns = {"docs": "<i8", "texts": "<u8", "sizes": "<u4", "starts": "<u4"}
            yield pd.DataFrame(
                [(group, *(np.array([f[i] for f in parts], kind).tobytes() for i, kind in enumerate(columns.values())),
                  b"".join(f[4] for f in parts)) for group, parts in sent.items()], columns=["group", *columns, "data"])
    return send


def repeated_windows(suffixes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which suffixes, each cut off at the window's length, also start in a smaller document.

    Sorting puts the leaves of the cut-off suffix tree in order; neighbours that agree to the full depth hang
    from one node.
    """
    order = np.lexsort(suffixes.T[::-1])
    keys = suffixes[order]
    node = np.append(True, (keys[1:] != keys[:-1]).any(1))
    smallest = np.minimum.reduceat(docs[order], np.nonzero(node)[0])
    marked = np.zeros(len(docs), bool)
    marked[order] = docs[order] > smallest[np.cumsum(node) - 1]
    return marked


def _marked_windows(window: int) -> Callable:
    def mark(rows: pd.DataFrame) -> pd.DataFrame:
        docs, texts = _column(rows, "docs", "<i8"), _column(rows, "texts", "<i8")
        sizes, starts = (_column(rows, name, "<u4").astype(np.int64) for name in ("sizes", "starts"))
        if rows["group"].iloc[0] >= 0:
            words, lengths = _column(rows, "data", "<u8"), sizes + window - 1
            nth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            begins = np.repeat(np.cumsum(lengths) - lengths, sizes) + nth
            docs, texts, starts = np.repeat(docs, sizes), np.repeat(texts, sizes), np.repeat(starts, sizes) + nth
            marked = repeated_windows(words[begins[:, None] + np.arange(window)], docs)
            docs, texts, starts = docs[marked], texts[marked], starts[marked]
            # Windows that follow one another in a document are told as one run.
            breaks = (docs[1:] != docs[:-1]) | (texts[1:] != texts[:-1]) | (starts[1:] != starts[:-1] + 1)
            runs = np.nonzero(np.append(True, breaks)[:len(docs)])[0]
            sizes = np.diff(np.append(runs, len(docs)))
            docs, texts, starts = docs[runs], texts[runs], starts[runs]
        return pd.DataFrame({"doc_id": docs, "text": texts, "found": starts << 32 | sizes})
    return mark


def _own_runs(text: str | None, found: np.ndarray | None) -> np.ndarray:
    """The runs found in this text, from pairs of a text's key and a run."""
    if text is None or found is None:
        return np.zeros(0, np.int64)
    pairs = np.asarray(found, np.int64).reshape(-1, 2)
    return pairs[pairs[:, 0].view(np.uint64) == np.uint64(text_key(text)), 1]


def cut_windows(text: str | None, runs: np.ndarray, window: int) -> tuple[str | None, int, int]:
    """The text without the words under the given windows, its words before that, and the words removed.

    Each of ``runs`` is the first window's place times 2**32, plus the number of windows that follow on it.
    A removed word takes the white space after it along; all else stays as it was.
    """
    if text is None:
        return None, 0, 0
    data = text.encode()
    if not len(runs):
        return text, len(data.split()), 0
    words = WORD_AND_GAP.findall(data)
    change = np.zeros(len(words) + 1, np.int64)
    starts, sizes = runs >> 32, runs & (2**32 - 1)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + sizes + window - 1, -1)
    kept = np.cumsum(change[:-1]) == 0
    lead = data[:len(data) - sum(map(len, words))]
    return (lead + b"".join(compress(words, kept))).decode(), len(words), int(len(words) - kept.sum())


def remove_repeated_passages(documents: DataFrame, window: int = 13, words: str = "n_words", removed: str = "n_removed") -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, and the columns ``words`` and ``removed``.

    A word goes if it lies in a run of ``window`` words that also starts in a document with a smaller
    doc_id; the runs are judged on the texts as given. Rows that share an id count as one document here,
    each with its own text.
    Null texts, and rows without an id, stay as they are. Other columns are kept, but for those that
    are named as ``words`` and ``removed`` are.
    """
    if window < PREFIX:
        raise ValueError(f"a window has at least {PREFIX} words")
    if FOUND in documents.columns:
        spare = free_name(documents, FOUND)
        return remove_repeated_passages(documents.withColumnRenamed(FOUND, spare), window, words, removed).withColumnRenamed(spare, FOUND)
    ship_to_executors(documents.sparkSession)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, int(size // GROUP_BYTES))
    usable = documents.select("doc_id", "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")
    large = _large_sequences(usable, window)

    sequences = (usable.mapInPandas(_send_sequences(window, groups), SENT)
                 .groupBy("group").applyInPandas(_shared_sequences, "doc_id long, found long")
                 .groupBy("doc_id").agg(F.collect_list("found").alias(FOUND)))
    # All columns pass through this step, and rows without an id stay out of both joins, so that one shuffle
    # of the texts serves them both.
    named = documents.filter("doc_id IS NOT NULL")
    suspects = named.join(sequences, "doc_id").mapInPandas(_send_fragments(window, groups, large), SENT)
    # Rows that share an id get the places found in all of their texts, each with the key of its text.
    marked = (suspects.groupBy("group").applyInPandas(_marked_windows(window), "doc_id long, text long, found long")
              .groupBy("doc_id").agg(F.flatten(F.collect_list(F.array("text", "found"))).alias(FOUND)))

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = [cut_windows(t, _own_runs(t, f), window) for t, f in zip(texts, found)]
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    told = named.join(marked, "doc_id", "left").unionByName(documents.filter("doc_id IS NULL"), allowMissingColumns=True)
    result = free_name(told, "_cut")
    cleaned = told.withColumn(result, cut("text", FOUND))
    return cleaned.withColumns({"text": F.col(result)["text"], words: F.col(result)["n_words"],
                                removed: F.col(result)["n_removed"]}).drop(result, FOUND)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many were removed as repeats, and a checksum of the words kept."""
    cleaned = remove_repeated_passages(read(spark, tables_dir, "documents").select("doc_id", "text"))
    blanks = r"[\x20\x09-\x0D]+"
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), blanks, " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
