"""Byte-level byte-pair encoding and decoding in linear time.

Encoding by repeated merges takes more than linear time on long pieces. Here an
Aho-Corasick automaton finds every vocabulary token in a piece at once. The
encoder then walks from left to right, taking the longest token that is
compatible with the one before it, and steps back where none is. Two tokens
are compatible if merging their joined bytes gives exactly these two tokens; a
sequence in which all neighbours are compatible is the sequence that the merges
would give. Bytes are mapped to Latin-1 characters, since the automaton works
on strings.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm.batches import text_function
from moodscope.sources.io import read_table

# How a text is cut into pieces before encoding: contractions, words, numbers,
# runs of other signs, and white space.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
REMEMBERED_PIECES = 300_000
REMEMBERED_CHARS = 40
REMEMBERED_PAIRS = 300_000


def merge(data: str, ranks: dict[str, int], until: int = 1) -> list[str]:
    """Byte-pair merges as they are defined: join the pair of lowest rank, the
    leftmost of equals, until none is left or ``until`` parts remain."""
    parts = list(data)
    while len(parts) > until:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == len(ranks):
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> dict[int, bytes]:
    """Tokens by id, from lines of a base64 token and its rank."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return {int(rank): base64.b64decode(token) for token, rank in lines}


class Encoder(dict):
    """Token ids of pieces by lookup: pieces seen before are remembered, up to a
    bound, and others are encoded when they are looked up.

    Inside, bytes are written as the Latin-1 characters of the same number.
    """

    def __init__(self, rank_file: bytes):
        super().__init__()
        self.ranks = {token.decode("latin-1"): rank for rank, token in vocabulary(rank_file).items()}
        self.longest = max(map(len, self.ranks))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.pairs: dict[tuple[str, str], bool] = {}
        self.parts: dict[str, list[str]] = {}
        self.prefixes: dict[str, str] = {}
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.ranks:
            self.trie.add_word(token)

    def shorter(self, start: str) -> str:
        """The longest token, '' if none, that a string starts with and is longer than."""
        token = self.prefixes.get(start)
        if token is None:
            token = start[:-1]
            while token and token not in self.ranks:
                token = token[:-1]
            self.prefixes[start] = token
        return token

    def halves(self, token: str) -> list[str]:
        """The two parts that the last merge inside a token joined; a single byte is its own part."""
        if token not in self.parts:
            self.parts[token] = merge(token, self.ranks, until=2)
        return self.parts[token]

    def apart(self, left: str, right: str) -> bool:
        """Whether merging the joined bytes of two tokens gives these two again.

        Merges run in order of rank, so the history can be played backwards:
        undo the later of the two tokens' last merges, and see whether the
        parts that then touched would have been joined before it.
        """
        ranks, before = self.ranks, len(self.ranks)
        while True:
            if ranks.get(left + right, before) < before:
                return False
            last_left = ranks[left] if len(left) > 1 else -1
            last_right = ranks[right] if len(right) > 1 else -1
            if last_left == last_right == -1:
                return True
            if last_left > last_right:
                left, before = self.halves(left)[-1], last_left
            else:
                right, before = self.halves(right)[0], last_right + 1

    def compatible(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left`` ('' at the start of a piece); the answer is remembered."""
        fits = self.apart(left, right) if left else merge(right, self.ranks) == [right]
        if len(self.pairs) >= REMEMBERED_PAIRS:
            self.pairs.clear()
        self.pairs[left, right] = fits
        return fits

    def encode_piece(self, data: str) -> tuple[int, ...]:
        ranks, pairs, prefixes = self.ranks, self.pairs, self.prefixes
        if data in ranks:
            return (ranks[data],)
        chosen = [""]
        dead = set()
        at, token = 0, None
        while at < len(data):
            if token is None:
                ahead = data[at : at + self.longest]
                token = ahead[: self.trie.longest_prefix(ahead)]
                if token not in ranks:
                    token = self.shorter(token)
            before = chosen[-1]
            while token:
                fits = pairs.get((before, token))
                if (self.compatible(before, token) if fits is None else fits) and at + len(token) not in dead:
                    break
                token = prefixes.get(token) or self.shorter(token)
            if token:
                chosen.append(token)
                at, token = at + len(token), None
            else:  # no way on from here: shorten the token before
                dead.add(at)
                at -= len(before)
                token = self.shorter(chosen.pop())
        return tuple(map(ranks.__getitem__, chosen[1:]))

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.encode_piece(piece if piece.isascii() else piece.encode().decode("latin-1"))
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, self.split(text))))


@lru_cache(maxsize=1)
def encoder(rank_file: bytes) -> Encoder:
    return Encoder(rank_file)


def encode(text: Column, rank_file: bytes) -> Column:
    """Token ids (array<int>) of a text column. NULL and empty texts give no ids.

    ``rank_file`` is the content of a file with one base64 token and its rank
    per line.
    """

    def setup():
        encode_text = encoder(rank_file).encode

        def run(texts: list) -> pa.Array:
            ids = [np.array(encode_text(text or ""), dtype=np.int32) for text in texts]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))

        return run

    return text_function(setup, "array<int>")(text)


def decode(ids: Column, rank_file: bytes) -> Column:
    """The bytes that a column of token ids stands for. NULL gives NULL; an id
    outside the vocabulary is an error."""

    @F.arrow_udf("binary")
    def decoded(batch: pa.Array) -> pa.Array:
        token = vocabulary(rank_file).__getitem__
        rows = (row.values.to_numpy().tolist() if row.is_valid else None for row in batch)
        return pa.array([None if row is None else b"".join(map(token, row)) for row in rows], pa.binary())

    return decoded(ids)


def encode_documents(documents: DataFrame, rank_file: bytes, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``doc_id, token_ids`` for every row of ``documents``.

    NULL and empty texts give an empty list. Rows with a repeated or NULL id
    stay rows of their own, and further columns are ignored.
    """
    return documents.select(F.col(id_column).alias("doc_id"), encode(F.col(text), rank_file).alias("token_ids"))


def encode_and_decode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, decode the ids again, and give a digest of either.

    The vocabulary is the multilingual one in ``tokenizer_dir`` (default: the
    folder that the environment variable TOKENIZER_DIR names).
    """
    rank_file = read_ranks(tokenizer_dir)
    encoded = encode_documents(read_table(spark, data_dir, "documents"), rank_file)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("token_ids"), rank_file), 256).alias("decoded_sha256"),
    )


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The multilingual rank file of a tokenizer folder."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()
