"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Texts are split into pieces, and the distinct pieces of a batch of texts are encoded once: their bytes are
folded, merge by merge, by the ranks of a vocabulary that stands in the plan as a literal. Each batch passes
through these steps in one task, so no text is shuffled. Pieces that are frequent in a sample are encoded
beforehand, once for all batches. Decoding joins the bytes of each id. Bytes are written as pairs of
hexadecimal digits while they are folded.
"""

from __future__ import annotations

import base64
import json
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from granary.llm.common import read
from granary.llm.tokens import split_pieces
from granary.session import ship_to_executors

BUCKETS = 16384  # a power of two
NO_MERGE = 2**31 - 1
BATCH_LETTERS = 16_000_000  # text that shares one table of encoded pieces
JOINED_PIECES = 250_000  # pieces of texts whose ids are joined at once, or those of one longer text
ROW_PIECES = 1_000  # pieces encoded in one row
SAMPLE_BYTES = 64_000_000  # text in which frequent pieces are looked for
LONG_PIECE = 100  # bytes from which a piece merges all equal pairs at once


def read_ranks(path: str) -> dict[str, int]:
    """Token bytes in hexadecimal to rank, from a file with a base-64 token and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token).hex().upper(): int(rank) for token, rank in map(bytes.split, file)}


def rank_literal(ranks: dict[str, int]) -> Column:
    """The rank map as an array of small maps, found by hash: Spark searches a single map from end to end."""
    buckets: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
    for token, rank in ranks.items():
        buckets[xxhash.xxh64_intdigest(token.encode(), 42) % BUCKETS][token] = rank
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")


def _ranks_of(tokens: Column, table: Column) -> Column:
    return F.transform(tokens, lambda t: F.coalesce(
        table[F.xxhash64(t).bitwiseAND(BUCKETS - 1).cast("int")][t], F.lit(NO_MERGE)))


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def fold_merges(piece: Column, ranks: dict[str, int]) -> Column:
    """The token ids of a non-empty piece given as hexadecimal bytes: the lowest-ranked pair merges first.

    The rank map stands in the expression once, since every task has to unpack each copy of it.
    """
    return _let(rank_literal(ranks), lambda table: _encode(piece, table))


def _encode(piece: Column, table: Column) -> Column:
    """A piece that is a token itself is looked up; others are folded."""
    folded = F.when(F.length(piece) < 2 * LONG_PIECE, _fold_with(piece, table)).otherwise(_fold_long(piece, table))
    return _let(_ranks_of(F.array(piece), table), lambda whole: F.when(whole[0] != NO_MERGE, whole).otherwise(folded))


def _fold_long(piece: Column, table: Column) -> Column:
    """The same fold for long pieces: each step merges every occurrence of the lowest-ranked pair.

    A merged token only forms pairs of higher rank, so the other occurrences would be next anyway. Tokens stand in angle
    brackets while they are merged, and a step is one replacement in the whole piece.
    """
    parts = lambda text: F.split(F.substring(text, F.lit(2), F.length(text) - 2), "><")
    start = F.regexp_replace(piece, "(..)", "<$1>")

    joined = lambda pair: F.replace(pair, F.lit("><"), F.lit(""))

    def best_pair(tokens: Column) -> Column:
        pairs = F.array_distinct(F.zip_with(F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - 1, F.lit(0))),
                                            F.slice(tokens, F.lit(2), F.size(tokens)), lambda a, b: F.concat(a, F.lit("><"), b)))
        return _let(pairs, lambda found: F.array_min(F.zip_with(
            _ranks_of(F.transform(found, joined), table), found, lambda rank, pair: F.struct(rank.alias("rank"), pair.alias("pair")))))

    def step(state: Column, _: Column) -> Column:
        wrapped = lambda pair: F.concat(F.lit("<"), pair, F.lit(">"))
        merged = lambda best: F.when(best["rank"] < NO_MERGE, F.struct(
            F.replace(state["text"], wrapped(best["pair"]), wrapped(joined(best["pair"]))).alias("text"),
            F.lit(False).alias("done"))).otherwise(F.struct(state["text"].alias("text"), F.lit(True).alias("done")))
        return F.when(state["done"], state).otherwise(_let(_let(parts(state["text"]), best_pair), merged))

    steps = F.sequence(F.lit(2), (F.length(piece) / 2).cast("int"))
    return F.aggregate(steps, F.struct(start.alias("text"), F.lit(False).alias("done")), step, lambda state: _ranks_of(parts(state["text"]), table))


def _fold_with(piece: Column, table: Column) -> Column:
    """The fold itself. Its state keeps where each part begins and the rank of each neighbouring pair, so a merge
    drops one beginning, copies no text and looks up only the two pairs that it changes.
    """
    digits = F.length(piece)
    pairs = F.transform(F.sequence(F.lit(1), digits - 3, F.lit(2)), lambda start: F.substring(piece, start, F.lit(4)))
    # Beginnings are places of digits, from 1; after them stands the end of the piece.
    start = F.struct(F.sequence(F.lit(1), digits + 1, F.lit(2)).alias("starts"), _ranks_of(pairs, table).alias("ranks"))

    def merge(state: Column, _: Column) -> Column:
        starts, ranks = state["starts"], state["ranks"]
        between = lambda first, last: F.substring(piece, F.get(starts, first), F.get(starts, last) - F.get(starts, first))

        def at(place: Column) -> Column:
            changed = F.filter(F.array(between(place - 1, place + 2), between(place, place + 3)), lambda pair: pair.isNotNull())
            return F.when(F.get(ranks, place) < NO_MERGE, F.struct(
                F.array_remove(starts, F.get(starts, place + 1)).alias("starts"),
                F.flatten(F.array(F.slice(ranks, F.lit(1), F.greatest(place - 1, F.lit(0))), _ranks_of(changed, table),
                                  F.slice(ranks, place + 3, digits))).alias("ranks"))).otherwise(state)

        return _let((F.array_position(ranks, F.array_min(ranks)) - 1).cast("int"), at)

    folded = F.aggregate(F.sequence(F.lit(4), digits, F.lit(2)), start, merge, lambda state: state["starts"])
    parts = _let(folded, lambda starts: F.transform(F.slice(starts, F.lit(2), digits), lambda end, i: F.substring(piece, starts[i], end - starts[i])))
    return _ranks_of(F.when(digits == 2, F.array(piece)).otherwise(parts), table)  # a single byte has no pair


@dataclass
class Encoded:
    """Pieces, and the ids of all of them one after another."""

    pieces: list[str]
    ids: np.ndarray
    lengths: np.ndarray


class Numbers(dict):
    """Numbers for the pieces of a batch: frequent pieces have theirs already, new ones get the next."""

    def __init__(self, frequent: dict[str, int]):
        super().__init__()
        self.frequent, self.new = frequent, []

    def __missing__(self, piece: str) -> int:
        number = self.frequent.get(piece)
        if number is None:
            number = len(self.frequent) + len(self.new)
            self.new.append(piece)
        self[piece] = number
        return number


def encode_frequent(documents: DataFrame, encode) -> Encoded:
    """The pieces that occur more than once in a sample of the texts of bounded size, encoded.

    They only save work: every other piece is encoded with the batch that holds it.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sample = documents.filter(F.pmod(F.xxhash64("text"), F.lit(1 + size // SAMPLE_BYTES)) == 0).select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in batch.column("text").to_pylist():
                counts.update(split_pieces(text))
            yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["piece", "n"])

    frequent = sample.mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n")).filter("n > 1")
    # Gathered into rows of many pieces, as the batches send them.
    rows = (frequent.groupBy(F.pmod(F.xxhash64("piece"), F.lit(512)).alias("part")).agg(F.collect_list("piece").alias("pieces"))
            .select("pieces", encode("pieces").alias("encoded")).toArrow())
    pieces, encoded = rows.column("pieces").combine_chunks().flatten(), rows.column("encoded").combine_chunks().flatten()
    return Encoded(pieces.to_pylist(), encoded.flatten().to_numpy(), encoded.value_lengths().to_numpy().astype(np.int64))


def _split(kind: pa.DataType, shared_pieces):
    """Batches of documents as rows of distinct pieces, and then one row per document with the numbers of its pieces."""
    def rows(ids: list, pieces: list, numbers: list) -> pa.RecordBatch:
        return pa.record_batch([pa.array(ids, kind), pa.array(pieces, pa.list_(pa.string())), pa.array(numbers, pa.list_(pa.int32()))],
                               ["doc_id", "pieces", "numbers"])

    def told(ids: list, pieces: list[str], texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        some = [pieces[i:i + ROW_PIECES] for i in range(0, len(pieces), ROW_PIECES)] or [[]]
        yield rows([None] * len(some), some, [None] * len(some))
        yield rows(ids, [None] * len(ids), texts)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = {piece: number for number, piece in enumerate(shared_pieces.value)}
        ids, texts, letters, numbers = [], [], 0, Numbers(frequent)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids.append(doc_id)
                texts.append(np.fromiter(map(numbers.__getitem__, split_pieces(text)), np.int32))
                letters += len(text or "")
                if letters >= BATCH_LETTERS:
                    yield from told(ids, numbers.new, texts)
                    ids, texts, letters, numbers = [], [], 0, Numbers(frequent)
        if ids:
            yield from told(ids, numbers.new, texts)
    return split


def _join(batches: Iterator[pa.RecordBatch], frequent: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Each document with the ids of its pieces, which the rows before it hold."""
    table, sizes, fresh = [], [], True
    for batch in batches:
        is_text = batch.column("numbers").is_valid().to_numpy(zero_copy_only=False)
        for run in np.split(np.arange(len(is_text)), np.flatnonzero(np.diff(is_text)) + 1):
            if not len(run):
                continue
            part = batch.slice(run[0], len(run))
            if not is_text[run[0]]:
                if fresh:
                    table, sizes, fresh = [frequent[0]], [frequent[1]], False
                pieces = part.column("encoded").flatten()
                table.append(pieces.flatten().to_numpy())
                sizes.append(pieces.value_lengths().to_numpy())
                continue
            if not fresh:
                ids, lengths, fresh = np.concatenate(table), np.concatenate(sizes).astype(np.int64), True
                starts = np.cumsum(lengths) - lengths
            for some in _slices(part):
                numbers = some.column("numbers").flatten().to_numpy()
                each = lengths[numbers]
                ends = np.append(0, np.cumsum(each))
                places = np.repeat(starts[numbers] - ends[:-1], each) + np.arange(ends[-1])
                texts = np.append(0, np.cumsum(some.column("numbers").value_lengths().to_numpy()))
                found = pa.ListArray.from_arrays(pa.array(ends[texts], pa.int32()), pa.array(ids[places], pa.int32()))
                yield pa.record_batch([some.column("doc_id"), found], ["doc_id", "ids"])


def _slices(texts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The texts in parts of about JOINED_PIECES pieces, since joining takes many times the memory of their numbers."""
    part = np.cumsum(texts.column("numbers").value_lengths().to_numpy()) // JOINED_PIECES
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for start, end in zip(bounds, bounds[1:]):
        yield texts.slice(start, end - start)


def encode_documents(documents: DataFrame, ranks: dict[str, int]) -> DataFrame:
    """(doc_id, ids) of every whole text, without special tokens; a null text has no ids.

    Rows with repeated or null ids are encoded like any other.
    """
    ship_to_executors(documents.sparkSession)
    field = documents.select("doc_id").schema[0]
    kind = field.dataType.simpleString()
    literal = rank_literal(ranks)
    encode = lambda pieces: _let(literal, lambda table: F.transform(pieces, lambda piece: _let(F.hex(piece), lambda digits: _encode(digits, table))))
    frequent = encode_frequent(documents, encode)
    # Apart, so that no Python worker holds more than its step needs.
    pieces, ids = map(documents.sparkSession.sparkContext.broadcast, (frequent.pieces, (frequent.ids, frequent.lengths)))
    split = documents.select("doc_id", "text").mapInArrow(_split(to_arrow_type(field.dataType), pieces),
                                                          f"doc_id {kind}, pieces array<string>, numbers array<int>")
    # These steps run one after another on each row of a task, so a document follows on the pieces of its batch.
    return (split.select("doc_id", "numbers", encode("pieces").alias("encoded"))
            .mapInArrow(lambda batches: _join(batches, ids.value), f"doc_id {kind}, ids array<int>"))


def decode_ids(ids: Column, ranks: dict[str, int]) -> Column:
    """The bytes of token ids, joined."""
    tokens = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    table = F.from_json(F.lit(json.dumps(tokens)), "array<string>")
    return F.unhex(F.array_join(F.transform(ids, lambda i: table[i]), ""))


def document_token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its number of tokens and checksums of the ids and of the text decoded from them."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_documents(read(spark, tables_dir, "documents"), ranks)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))
