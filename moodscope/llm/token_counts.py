"""Token counts of whole documents under a SentencePiece model.

Only lengths leave the Python workers. Texts are encoded in batches of equal
bytes, and long texts are first split where no token can span the cut, so one
very long document neither unbalances a batch nor grows its memory.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm.batches import text_function
from moodscope.sources.io import read_table

PIECE_CHARS = 1 << 15
CONTEXT_TOKENS = 4096
# SentencePiece writes a space as this character, in texts as in its vocabulary.
SPACE_MARK = "▁"


def safe_pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text at single spaces so that the token counts of the pieces add up.

    A token holds a space only at its start, and the encoder puts one before
    every text it is given. So a piece may end before a space that follows a
    visible character: the space itself is left out and the encoder restores it.
    Text without such a space stays whole.
    """
    start = 0
    while len(text) - start > piece_chars:
        cut = text.find(" ", start + piece_chars)
        while cut > 0 and text[cut - 1] in (" ", SPACE_MARK):
            cut = text.find(" ", cut + 1)
        if cut < 0 or cut == len(text) - 1:
            break
        yield text[start:cut]
        start = cut + 1
    yield text[start:]


def length_counter(model: bytes):
    """A factory of functions from a list of texts to their token counts."""

    def setup():
        from sentencepiece import SentencePieceProcessor

        encoder = SentencePieceProcessor(model_proto=model)

        def count(texts: list) -> pa.Array:
            pieces, owner = [], []
            for row, text in enumerate(texts):
                for piece in safe_pieces(text or ""):
                    pieces.append(piece)
                    owner.append(row)
            lengths = [len(ids) for ids in encoder.encode(pieces, num_threads=1)]
            totals = np.bincount(owner, weights=lengths, minlength=len(texts))
            return pa.array(totals.astype(np.int64))

        return count

    return setup


def token_counts(documents: DataFrame, model: bytes, text: str = "text", id_column: str = "doc_id",
                 limit: int = CONTEXT_TOKENS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``documents``.

    ``model`` is the content of a SentencePiece model file whose vocabulary has
    no token with a space after another character. No begin, end or other
    special tokens are added. NULL and empty texts have no bytes and no tokens.
    Repeated rows and rows with a NULL id are counted like any other; further
    columns of the input, whatever their names, are ignored.
    """
    counted = text_function(length_counter(model), "bigint")
    return documents.select(
        F.col(id_column).alias("doc_id"),
        F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("bigint").alias("n_bytes"),
        counted(F.col(text)).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the 32,000-piece model of ``tokenizer_dir``
    (default: the folder that the environment variable TOKENIZER_DIR names)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return token_counts(read_table(spark, data_dir, "documents"), model)
