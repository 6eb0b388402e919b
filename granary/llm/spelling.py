"""Spelling variants: words one edit apart, found by k-d trees over their letter counts.

One edit changes a word's letter counts by at most two in all: a replaced letter adds one and removes
one, an inserted letter adds one. Words of each length stand in a k-d tree of letter counts. A word
searches the trees of its own length and of the next one, and enters only boxes that such a change can
reach; the words found there are compared letter by letter.

The top of each tree is fitted on a bounded sample of words and deals all words into cells of similar
size. A cell and the words that can reach it make one group, with a tree of its own.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.common import read, stage
from granary.session import ship_to_executors

MIN_LETTERS = 7
MIN_COUNT = 2
FORM_RATIO = 10  # a form is at least so many times as frequent as its variant
DROP_EVERY = 31
CELL_WORDS = 40_000  # words of one length and cell, about
SAMPLE_WORDS = 200_000  # words that the cells' borders are fitted on
LEAF_WORDS = 16
COMPARED = 4_000_000  # letters compared at once
KEPT_WORDS = 400_000  # distinct words a task counts before it hands them on

# Letters are A-Z, a-z and U+00C0 to U+00FF: one byte each in Latin-1, where other characters become "?".
RUN = re.compile(rb"[A-Za-z\xc0-\xff]+")


def count_words(documents: DataFrame, min_letters: int = MIN_LETTERS, drop_every: int = DROP_EVERY) -> DataFrame:
    """(word, n): letter runs of whole texts in lower case (A-Z only) and how often each occurs.

    To model typing errors, a run loses one letter where ``drop_every`` divides h, the crc32 of
    ``<doc_id>:<run>``: the letter at h modulo the run's length. Shorter results than ``min_letters`` are left
    out. A null text has no words; a null id counts as an empty one.
    """
    ship_to_executors(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array([word.decode("latin-1") for word in total], pa.string())
            return pa.record_batch([words, pa.array(total.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                runs = RUN.findall((text or "").encode("latin-1", "replace").lower())
                for run, times in Counter(r for r in runs if len(r) >= min_letters).items():
                    mark = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
                    if mark % drop_every == 0:
                        place = mark % len(run)
                        run = run[:place] + run[place + 1:]
                        if len(run) < min_letters:
                            continue
                    total[run] += times
                if len(total) > KEPT_WORDS:
                    yield counted()
                    total.clear()
        yield counted()

    return documents.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Words:
    """Words of one length as a table of letters, and how often each letter occurs in each word."""

    def __init__(self, words: list[str], length: int):
        self.letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), length).T
        self.counts: dict[int, np.ndarray] = {}

    def count(self, letter: int) -> np.ndarray:
        if letter not in self.counts:
            self.counts[letter] = (self.letters == letter).sum(0, dtype=np.int32)
        return self.counts[letter]


class LetterTree:
    """A k-d tree over the letter counts of words of one length."""

    def __init__(self, words: Words, leaf_words: float):
        """Halve ``words`` by the count of the letter that parts them best, down to ``leaf_words`` or equal counts."""
        used = np.unique(words.letters)
        table = np.stack([words.count(letter) for letter in used]) if len(used) else np.zeros((0, words.letters.shape[1]), np.int32)
        self.leaves: list[np.ndarray] = []
        self.nodes: list[tuple] = []
        work = [(np.arange(table.shape[1]), {}, None)]
        while work:
            members, box, parent = work.pop()
            if parent is not None:
                self.nodes[parent[0]][-1][parent[1]] = len(self.nodes)
            split = None
            if len(members) > leaf_words:
                counts = table[:, members]
                middle = counts.sum(1) // len(members)
                above = (counts > middle[:, None]).sum(1)
                best = np.minimum(above, len(members) - above).argmax()
                split = above[best] and (int(used[best]), int(middle[best]), counts[best] > middle[best])
            if not split:
                self.nodes.append((len(self.leaves),))
                self.leaves.append(members)
                continue
            letter, middle, upper = split
            low, high = box.get(letter, (0, 2**30))
            here = len(self.nodes)
            self.nodes.append((letter, middle, low, high, [0, 0]))
            work += [(members[upper], box | {letter: (middle + 1, high)}, (here, 1)),
                     (members[~upper], box | {letter: (low, middle)}, (here, 0))]

    def reach(self, words: Words, added: int, removed: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the numbers of the words that enter its box by up to so many letters added and removed."""
        n = words.letters.shape[1]
        work = [(0, np.arange(n), np.full(n, added, np.int32), np.full(n, removed, np.int32))]
        while work:
            node, who, more, fewer = work.pop()
            if not len(who):
                continue
            if len(self.nodes[node]) == 1:
                yield self.nodes[node][0], who
                continue
            letter, middle, low, high, (below, above) = self.nodes[node]
            has = words.count(letter)[who]
            left = fewer - np.maximum(has - middle, 0) + np.maximum(has - high, 0)
            right = more - np.maximum(middle + 1 - has, 0) + np.maximum(low - has, 0)
            for child, keep, up, down in ((below, left >= 0, more, left), (above, right >= 0, right, fewer)):
                work.append((child, who[keep], up[keep], down[keep]))


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which words (columns of letters) ``a`` and ``b`` of one length differ in exactly one letter."""
    return (a[:, :, None] != b[:, None, :]).sum(0, dtype=np.int32) == 1


def one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which words ``short`` become words ``long``, of one letter more, by one inserted letter."""
    head = np.logical_and.accumulate(short[:, :, None] == long[:-1, None, :], 0).sum(0, dtype=np.int32)
    tail = np.logical_and.accumulate((short[:, :, None] == long[1:, None, :])[::-1], 0).sum(0, dtype=np.int32)
    return head + tail >= len(short)


def near_pairs(tree: LetterTree, words: Words, others: Words, removed: int, test) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of ``others`` and of the tree's ``words`` that are one edit apart."""
    found = [(np.zeros(0, np.int64),) * 2]
    for leaf, who in tree.reach(others, 1, removed):
        members = tree.leaves[leaf]
        near = words.letters[:, members]
        step = max(1, COMPARED // max(1, near.size))
        for start in range(0, len(who), step):
            some = who[start:start + step]
            a, b = np.nonzero(test(others.letters[:, some], near))
            found.append((some[a], members[b]))
    return tuple(map(np.concatenate, zip(*found)))


def search_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """What a cell knows of each of its words: near words found, and the most frequent of them.

    ``rows`` (size, cell, home, word, n) are the cell's own words, ``home``, and those of its or the next lower
    length that can reach it. Each near pair is met in one cell, and told to both words there.
    """
    length = int(rows["size"].iloc[0])
    rows = rows.sort_values("word", ignore_index=True)  # number order is then code-point order
    size = rows["word"].str.len().to_numpy()
    home = rows["home"].to_numpy(bool)
    own, guests, short = np.flatnonzero(home), np.flatnonzero(~home & (size == length)), np.flatnonzero(size < length)
    texts = rows["word"].to_numpy(object)
    words = Words(texts[own], length)
    tree = LetterTree(words, LEAF_WORDS)
    a, b = near_pairs(tree, words, words, 1, one_replaced)
    pairs = [(own[a[a < b]], own[b[a < b]])]
    for others, removed, test in ((guests, 1, one_replaced), (short, 0, one_inserted)):
        if len(others):
            a, b = near_pairs(tree, words, Words(texts[others], len(texts[others[0]])), removed, test)
            pairs.append((others[a], own[b]))
    a, b = map(np.concatenate, zip(*pairs))
    word, near = np.concatenate([a, b]), np.concatenate([b, a])
    n = rows["n"].to_numpy()
    order = np.lexsort((near, -n[near], word))
    word, near = word[order], near[order]
    met, first, times = np.unique(word, return_index=True, return_counts=True)
    best = np.full(len(rows), -1)
    best[met] = near[first]
    count = np.zeros(len(rows), np.int64)
    count[met] = times
    told = home | (count > 0)  # a word's home tells of it even if it has no near words
    best = best[told]
    return pd.DataFrame({"word": texts[told], "n": n[told], "near": count[told], "best_n": np.where(best < 0, 0, n[best]),
                         "best": np.where(best < 0, None, texts[best])})


def near_words(words: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """(word, n, n_near, best): for each distinct word how many others are one edit away, and the most frequent.

    ``best`` is a struct (n, word), null if there is none; ties go to the smallest word in code-point order.
    ``words`` (word, n) hold Latin-1 letters only.
    """
    ship_to_executors(words.sparkSession)
    sizes = {r.size: r.n for r in words.groupBy(F.length("word").alias("size")).agg(F.count("*").alias("n")).collect()}
    share = max(1, sum(sizes.values()) // SAMPLE_WORDS)
    split = [size for size, n in sizes.items() if n > cell_words]
    sample = (words.filter(F.length("word").isin(split) & (F.pmod(F.xxhash64("word"), F.lit(share)) == 0))
              .select("word").toPandas()["word"] if split else pd.Series([], dtype=str))
    sampled = dict(list(sample.groupby(sample.str.len())))
    trees = {}
    for size in sizes:
        some = sorted(sampled.get(size, []))
        trees[size] = LetterTree(Words(some, size), max(2, len(some) * cell_words / sizes[size]))
        trees[size].leaves = []  # the borders are enough

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["word"].str.len()):
                table = Words(rows["word"].tolist(), size)
                cell_of = np.zeros(len(rows), np.int64)
                for cell, who in trees[size].reach(table, 0, 0):
                    cell_of[who] = cell
                yield rows.assign(size=size, cell=cell_of, home=True)
                for cell, who in trees[size].reach(table, 1, 1):
                    yield rows.iloc[who[cell_of[who] < cell]].assign(size=size, cell=cell, home=False)
                if size + 1 in trees:
                    for cell, who in trees[size + 1].reach(table, 1, 0):
                        yield rows.iloc[who].assign(size=size + 1, cell=cell, home=False)

    columns = "size int, cell int, home boolean, word string, n long"
    order = ["size", "cell", "home", "word", "n"]
    routed = words.select("word", "n").mapInPandas(lambda batches: (part[order] for part in route(batches)), columns)
    told = routed.groupBy("size", "cell").applyInPandas(search_cell, "word string, n long, near long, best_n long, best string")
    best = F.min(F.when(F.col("best").isNotNull(), F.struct(-F.col("best_n"), "best")))
    return (told.groupBy("word").agg(F.max("n").alias("n"), F.sum("near").alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", F.when(F.col("best").isNotNull(), F.struct(
                (-F.col("best")["col1"]).alias("n"), F.col("best")["best"].alias("word"))).alias("best")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) of the words in ``forms`` (word, form): the last form that each leads to.

    A form is always more frequent than its variant, so there are no circles, and steps double each round.
    """
    roots = stage(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = stage(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each word in ``words`` (word, n).

    ``form`` is the most frequent word one edit away if it is at least ``ratio`` times as frequent, else null;
    ``root`` is where the forms lead, or the word itself.
    """
    best = F.when(F.col("best.n") >= ratio * F.col("n"), F.col("best"))
    near = stage(near_words(words).withColumn("best", best)
                 .select("word", F.col("best.word").alias("form"), "n", "n_near", F.col("best.n").alias("form_n")), "near-words")
    return (near.join(follow_forms(near.filter("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spelling variants among all words of the documents that occur at least twice."""
    return spelling_variants(stage(count_words(read(spark, tables_dir, "documents")).filter(F.col("n") >= MIN_COUNT), "words"))
