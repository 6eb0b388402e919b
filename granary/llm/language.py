"""Language identification by unigram pieces, summed over every way to segment a word.

Each language has a probability for every piece of a fixed public vocabulary. A word's probability
is the sum over all its segmentations into pieces, computed by a forward pass over its letters; a
text's is the product over its words. The piece probabilities are learned by expectation
maximisation (the forward pass and its mirror image give each piece's expected count).
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.llm.common import id_fold, read
from granary.session import ship_to_executors

LETTERS = regex.compile(r"\p{L}+")
START = "▁"  # marks a piece that begins a word
LEARNED_LETTERS = 40  # longer words are learned from in parts of this length, of which only the first begins a word
LONG_WORD = 64  # letters from which a word is scored by itself
RESCALED = 16  # letters after which a long word's probabilities are scaled up again
KEPT_WORDS = 400_000  # words whose scores a Python worker remembers before it starts afresh


HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
TEXTS_AT_ONCE = 256


def piece_hash(piece: str) -> int:
    """The 64-bit running hash of a piece's letters."""
    value = 0
    for letter in piece:
        value = (value * int(HASH_STEP) + ord(letter)) % 2**64
    return value


def vocabulary_pieces(model_file: str) -> list[str]:
    """The lower-case letter pieces of a SentencePiece vocabulary, each once."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if LETTERS.fullmatch(p.removeprefix(START) or "?")})


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case."""
    return LETTERS.findall(text.lower())


def learned_parts(word: str) -> list[str]:
    """A word with its start marked, in parts short enough for plain probabilities."""
    word = START + word
    return [word[i:i + LEARNED_LETTERS] for i in range(0, len(word), LEARNED_LETTERS)]


def segment_ends(word: str, index: dict[str, int], longest: int) -> list[list[tuple[int, int]]]:
    """For each place in a word or part of one, the (end, piece number) of every piece that starts there.

    A letter that is no piece itself gets piece 0, so that every word has a segmentation.
    """
    size = len(word)
    ends = []
    for start in range(size):
        found = [(end, index[word[start:end]]) for end in range(start + 1, min(size, start + longest) + 1)
                 if word[start:end] in index]
        if not found or found[0][0] > start + 1:
            found.append((start + 1, 0))
        ends.append(found)
    return ends


def _expected_counts(words: dict[str, int], index: dict[str, int], longest: int, steps: int) -> np.ndarray:
    """Piece probabilities of one language from its word counts, by expectation maximisation."""
    lattices = [(segment_ends(w, index, longest), n) for w, n in words.items()]
    shares = [1.0 / (len(index) + 1)] * (len(index) + 1)
    for _ in range(steps):
        counts = [0.01] * len(shares)  # no piece is impossible
        for ends, n in lattices:
            size = len(ends)
            ahead = [0.0] * size + [1.0]  # the total probability of the letters from each place on
            for start in range(size - 1, -1, -1):
                ahead[start] = sum(shares[piece] * ahead[end] for end, piece in ends[start])
            before = [1.0] + [0.0] * size
            scale = n / ahead[0]
            for start, found in enumerate(ends):
                reach = before[start]
                if reach:
                    for end, piece in found:
                        mass = reach * shares[piece]
                        before[end] += mass
                        counts[piece] += scale * mass * ahead[end]
        total = sum(counts)
        shares = [c / total for c in counts]
    return np.array(shares)


@dataclass
class LanguageModel:
    """Piece probabilities per language; remembers the scores of words it has seen."""

    languages: list[str]
    pieces: list[str]
    shares: np.ndarray  # one row per piece (the first stands for unknown letters), one column per language
    seen: dict[str, int] = field(default_factory=dict)

    def __post_init__(self):
        hashes = np.array([piece_hash(p) for p in self.pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.numbers = np.append(hashes[order], np.uint64(0)), np.append(order + 1, 0)
        self.longest = max(map(len, self.pieces), default=1)
        self.scores = np.zeros((0, len(self.languages)))

    def __reduce__(self):
        return LanguageModel, (self.languages, self.pieces, self.shares)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """The log probability of each word in each language, over all its segmentations.

        Words of one length go through the forward pass together; pieces are found by a running hash.
        """
        scores = np.zeros((len(words), len(self.languages)))
        lengths = np.array([len(w) for w in words])
        for i in np.flatnonzero(lengths > LONG_WORD):
            scores[i] = self.long_word_score(words[i])
        for length in np.unique(lengths[lengths <= LONG_WORD]):
            chosen = np.nonzero(lengths == length)[0]
            letters = np.array([START + words[i] for i in chosen]).view(np.uint32).reshape(len(chosen), -1)
            size = letters.shape[1]
            reach = np.zeros((size + 1, len(chosen), len(self.languages)))
            reach[0] = 1
            for start in range(size):
                hashes = np.zeros(len(chosen), np.uint64)
                for end in range(start + 1, min(size, start + self.longest) + 1):
                    hashes = hashes * HASH_STEP + letters[:, end - 1]
                    place = np.searchsorted(self.hashes[:-1], hashes)
                    hit = self.hashes[place] == hashes
                    if end == start + 1:  # a letter that is no piece counts as an unknown one
                        reach[end] += reach[start] * self.shares[np.where(hit, self.numbers[place], 0)]
                    elif hit.any():
                        hit = np.nonzero(hit)[0]
                        reach[end, hit] += reach[start, hit] * self.shares[self.numbers[place[hit]]]
            scores[chosen] = np.log(np.maximum(reach[size], 1e-300))
        return scores

    def long_word_score(self, word: str) -> np.ndarray:
        """The same for one long word, whose probabilities are scaled on the way so that they never vanish."""
        letters = np.array([START + word]).view(np.uint32)
        size, width = len(letters), self.longest
        reach, scale = np.zeros((width + 1, len(self.languages))), np.zeros(len(self.languages))
        reach[0] = 1  # the total probability of the letters up to this place, and what is known of the next ones
        for block in range(0, size, KEPT_WORDS // 100):
            starts = np.arange(block, min(size, block + KEPT_WORDS // 100))
            shares = np.zeros((len(starts), width, len(self.languages)))
            hashes = np.zeros(len(starts), np.uint64)
            for step in range(width):
                inside = starts + step < size
                hashes = hashes * HASH_STEP + letters[np.minimum(starts + step, size - 1)]
                place = np.searchsorted(self.hashes[:-1], hashes)
                hit = (self.hashes[place] == hashes) & inside
                shares[hit, step] = self.shares[self.numbers[place[hit]]]
                if step == 0:
                    shares[~hit, 0] = self.shares[0]
            for start, found in zip(starts, shares):
                reach[1:] += reach[0] * found
                reach[:-1] = reach[1:]
                reach[-1] = 0
                if start % RESCALED == 0:
                    top = reach.max(0)
                    reach /= top
                    scale += np.log(top)
        return np.log(np.maximum(reach[0], 1e-300)) + scale

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each whole text and its probability; ``und`` without letters."""
        found = [words_of(t or "") for t in texts]
        known = set().union(*found)
        new = list(known.difference(self.seen))
        if len(self.seen) + len(new) > KEPT_WORDS:
            self.seen.clear()
            self.scores, new = self.scores[:0], list(known)
        self.seen.update(zip(new, range(len(self.seen), len(self.seen) + len(new))))
        self.scores = np.concatenate([self.scores, self.word_scores(new)])
        return [self._likeliest(words) for words in found]

    def _likeliest(self, words: list[str]) -> tuple[str, float]:
        if not words or not self.languages:
            return "und", 0.0
        total = self.scores[list(map(self.seen.__getitem__, words))].sum(0)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum())


def fit_languages(documents: DataFrame, vocabulary: str, documents_per_language: int = 120, steps: int = 4) -> LanguageModel:
    """Learn piece probabilities from ``documents`` (doc_id, text, lang).

    The training sample is bounded: so many documents of each language, chosen by a hash of their
    id, with all their words. Rows without text or lang are left out; without any
    training text the model predicts ``und``. ``vocabulary`` is the path of a SentencePiece model,
    read where the session runs.
    """
    ship_to_executors(documents.sparkSession)
    pieces = vocabulary_pieces(vocabulary)
    index, longest = {p: i + 1 for i, p in enumerate(pieces)}, max(map(len, pieces))
    usable = documents.select("doc_id", "text", "lang").filter("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("lang", "doc_id").withColumn("place", F.row_number().over(order))
              .filter(F.col("place") <= documents_per_language).select("doc_id").distinct())

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(word=[[part for w in words_of(t) for part in learned_parts(w)] for t in batch["text"]])[["lang", "word"]].explode("word").dropna()

    words = (usable.join(F.broadcast(chosen), "doc_id", "left_semi").select("text", "lang")
             .mapInPandas(count_words, "lang string, word string").groupBy("lang", "word").count())

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        shares = _expected_counts(dict(zip(group["word"], group["count"])), index, longest, steps)
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "shares": [shares.tobytes()]})

    learned = sorted(words.groupBy("lang").applyInPandas(learn, "lang string, shares binary").collect())
    shares = np.array([np.frombuffer(r.shares) for r in learned]).reshape(len(learned), len(pieces) + 1)
    return LanguageModel([r.lang for r in learned], pieces, shares.T.copy())


def identify_language(documents: DataFrame, model: LanguageModel, column: str = "language") -> DataFrame:
    """``documents`` with a struct of the predicted language (``lang``) and its probability (``score``)."""
    ship_to_executors(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        texts = texts.tolist()
        parts = (shared.value.predict(texts[i:i + TEXTS_AT_ONCE]) for i in range(0, len(texts), TEXTS_AT_ONCE))
        return pd.DataFrame(chain.from_iterable(parts), columns=["lang", "score"])

    # Spark would repeat a deterministic function where a filter uses its result as well.
    return documents.withColumn(column, predict.asNondeterministic()("text"))


def labelled_languages(documents: DataFrame, tokenizer_dir: str | None = None) -> LanguageModel:
    """A model from the documents outside the held-out quarter of the ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return fit_languages(documents.filter(id_fold("doc_id", 4) != 2), os.path.join(folder, "piece_bpe_32k.model"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, with the held-out quarter marked."""
    documents = read(spark, tables_dir, "documents")
    model = labelled_languages(documents)
    return (identify_language(documents.select("doc_id", "text"), model)
            .select("doc_id", (id_fold("doc_id", 4) == 2).alias("held_out"),
                    F.col("language.lang").alias("lang_pred"), "language.score"))
