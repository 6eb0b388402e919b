"""Packing documents into fixed-length training sequences with little padding.

Each document's tokens, closed by an end token, are cut into whole sequences and a remainder. These
pieces are dealt at random into groups; in each group they go, longest first, into the first
sequence with room for them, which a tournament tree over the free room finds in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.common import read
from granary.llm.tokens import PieceEncoder, default_tokenizer
from granary.session import ship_to_executors

GROUP_DOCUMENTS = 4096
GROUP_BYTES = 16_000_000  # text of one group; its tokens take about as much memory


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each piece; bins are numbered from 0 and filled without gaps.

    Every node of the tree holds the most free room below it, so the first bin with enough room is
    found by walking down and turning left whenever the left side has it.
    """
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable"):
        length, node = int(lengths[piece]), 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[piece], offsets[piece] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit numbers; ``start`` is the number
    of its document's tokens before it; the pieces of a sequence lie one after another from
    offset 0. A null or empty text is its end token alone. Rows with repeated or null ids are packed
    like any other. Groups hold the pieces of about ``GROUP_DOCUMENTS`` documents, and fewer where texts are long,
    whatever the size of the corpus; the pieces of one long document are spread over all groups.
    """
    ship_to_executors(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(PieceEncoder(tokenizer_file))
    size = documents.agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    groups = max(1, -(-size["documents"] // GROUP_DOCUMENTS), -(-size["bytes"] // GROUP_BYTES))
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in range(0, len(batch), 256):
                rows = []
                for doc_id, text in batch.iloc[part:part + 256].itertuples(index=False):
                    ids = shared.value.encode(text) + end
                    for start in range(0, len(ids), 4 * capacity):
                        piece = ids[start:start + 4 * capacity]
                        group = xxhash.xxh64_intdigest(b"%d %b %b" % (start, str(doc_id).encode(), piece)) % groups
                        rows.append((group, doc_id, start // 4, piece, len(ids) // 4))
                yield pd.DataFrame(rows, columns=["group", "doc_id", "start", "ids", "doc_tokens"])

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start", "ids"], ignore_index=True)
        lengths = group["ids"].map(len).to_numpy() // 4
        bins, offsets = first_fit_decreasing(lengths, capacity)
        return group.assign(length=lengths, sequence_id=(group["group"].to_numpy() << 32) + bins, offset=offsets)[
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]]

    kind = dict(documents.dtypes)["doc_id"]
    pieces = documents.select("doc_id", "text").mapInPandas(cut, f"group long, doc_id {kind}, start long, ids binary, doc_tokens long")
    return pieces.groupBy("group").applyInPandas(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens, with a checksum of its tokens."""
    pieces = pack_documents(read(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
