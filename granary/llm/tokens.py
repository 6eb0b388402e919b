"""Whole texts to token ids in a byte-level BPE vocabulary, fast enough for a whole corpus.

Byte-level BPE encodes each match of its split pattern by itself, so a worker remembers the ids of
the pieces it has met and encodes only new ones.
"""

from __future__ import annotations

import base64
import os
import re
from array import array

import regex
import tiktoken

# The public split pattern of this vocabulary family; white space is spelled out as Unicode's White_Space.
SPACE = r"\t-\r\x85\p{Z}"
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# The same pattern for text of ASCII and Latin letters alone, which the standard library splits twice as fast.
LATIN = "A-Za-zÀ-ÖØ-öø-ƺ"
LATIN_TEXT = re.compile(rf"[\t-\r -~{LATIN}]*")
LATIN_SPLIT = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LATIN}]+| ?[0-9]+| ?[^\t-\r {LATIN}0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")
KEPT_PIECES = 100_000  # pieces a worker remembers before it starts afresh
KEPT_LETTERS = 40  # longer pieces are encoded each time


def split_pieces(text: str | None) -> list[str]:
    """The matches of the split pattern; together they are the text."""
    text = text or ""
    return (LATIN_SPLIT if LATIN_TEXT.fullmatch(text) else SPLIT).findall(text)


class PieceEncoder(dict):
    """Token ids of whole texts as little-endian unsigned 32-bit numbers, without special tokens.

    Made where the session runs from a file of ranks (a token in base 64 and its id on each line); the ranks
    travel with it, so executors need no copy of the file. As a dictionary it holds the pieces met so far.
    """

    def __init__(self, ranks: str | bytes):
        super().__init__()
        if isinstance(ranks, str):
            with open(ranks, "rb") as file:
                ranks = file.read()
        self.ranks = ranks
        self.encoding = None

    def __reduce__(self):
        return PieceEncoder, (self.ranks,)

    def __missing__(self, piece: str) -> bytes:
        if self.encoding is None:
            self.encoding = tiktoken.Encoding("ranks", pat_str=r"(?s).+", special_tokens={}, mergeable_ranks={
                base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.ranks.splitlines())})
        ids = array("I", self.encoding.encode_ordinary(piece)).tobytes()
        if len(piece) <= KEPT_LETTERS:
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if len(self) > KEPT_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, split_pieces(text)))


def default_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The path of the byte-level ranks in ``tokenizer_dir``, by default that of TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
