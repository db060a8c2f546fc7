"""Removal of passages that earlier documents already have, by relative Lempel-Ziv parsing.

The reference is an index of blocks of 13 words. Each block stands there once, with
a place: a document with the smallest id that has it, and the word at which it starts.
A document is factored greedily against these places. A factor starts with the next
block that an earlier document has, and grows word by word while the places follow
each other in that one document. So each factor is an unbroken copy of 13 words
or more. Blocks across the boundary of two factors are looked up like all others, so no
repeated word is missed there. The words of all factors are removed.

The index must not hold every block of a huge collection. A block is therefore
named by a seed, the smallest hash among its runs of 5 words. Equal blocks have
equal seeds wherever they stand, and neighbouring blocks mostly share theirs,
so seeds are about a fifth of the blocks. Only blocks whose seed occurs in
several documents are indexed at all.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm.batches import text_function
from moodscope.sources.io import materialize, read_table

BLOCK_WORDS = 13
SEED_WORDS = 5
BLOCK_TYPE = pa.struct([("block", pa.int64()), ("place", pa.int32())])


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash for each run of bytes without ASCII white space."""
    import xxhash

    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, data.split())), dtype=np.uint64)


@cache
def run_factors(length: int, salt: int) -> np.ndarray:
    """Random odd factors, one for each word of a run."""
    return np.random.default_rng(salt).integers(1 << 63, size=length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def run_hashes(words: np.ndarray, length: int, salt: int) -> np.ndarray:
    """A 64-bit hash for each run of ``length`` words, in order of their starts."""
    if len(words) < length:
        return np.empty(0, dtype=np.uint64)
    factors = run_factors(length, salt)
    total = np.correlate(words, factors, "valid")
    total ^= total >> np.uint64(32)
    total *= factors[0]
    return total ^ (total >> np.uint64(29))


def block_seeds(words: np.ndarray, block_words: int = BLOCK_WORDS) -> np.ndarray:
    """For each block of words, the smallest hash among its runs of SEED_WORDS words.

    Seeds have 48 bits, to shuffle less. Unequal runs with one hash cost an index entry, never a wrong result.
    """
    seeds = run_hashes(words, SEED_WORDS, salt=1) >> np.uint64(16)
    count = max(0, len(words) - block_words + 1)
    # Smallest of 1, 2, 4 ... neighbouring runs, then of two such stretches that cover the block.
    runs, width = block_words - SEED_WORDS + 1, 1
    while 2 * width <= runs:
        seeds = np.minimum(seeds[:-width], seeds[width:])
        width *= 2
    return np.minimum(seeds[:count], seeds[runs - width :][:count]).view(np.int64)


def parse(data: bytes, starts: np.ndarray, sources: np.ndarray, places: np.ndarray,
          block_words: int = BLOCK_WORDS) -> tuple[int, list[dict], bytes]:
    """Words, duplicate factors and remaining text of a document.

    ``starts`` are the words at which its indexed blocks start, in order, ``sources`` the
    documents that have them and ``places`` the words at which they start there. Where two
    factors overlap, the first one has the words.
    White space after a removed word goes with it; all else stays as it is.
    """
    letters = np.frombuffer(data, dtype=np.uint8)
    blank = (letters == 32) | ((letters >= 9) & (letters <= 13))
    bounds = [*np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]])).tolist(), len(data)]
    broken = (np.diff(starts) != 1) | (np.diff(places) != 1) | (sources[1:] != sources[:-1])
    heads = np.flatnonzero(np.concatenate([[True], broken]))
    lasts = np.append(heads[1:], len(starts)) - 1
    factors, kept, word, byte = [], [], 0, 0
    for head, last in zip(heads.tolist(), lasts.tolist()):
        first, end = int(starts[head]), int(starts[last]) + block_words
        start = max(word, first)
        factors.append({"start": start, "length": end - start, "source": sources[head], "place": int(places[head]) + start - first})
        kept.append(data[byte : bounds[start]])
        word, byte = end, bounds[end]
    kept.append(data[byte:])
    return len(bounds) - 1, factors, b"".join(kept)


def _paired(run, return_type: str):
    """A column function of a text and of arrays that belong to it, by Arrow batches."""

    @F.arrow_udf(return_type)
    def scored(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield run(*batch)

    return scored.asNondeterministic()


def _lists(rows: list[pa.Array], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.concat_arrays([*rows, pa.array([], kind)]))


def remove_repeated_passages(documents: DataFrame, text: str = "text", id_column: str = "doc_id",
                             block_words: int = BLOCK_WORDS, kept: Sequence[str] = ()) -> DataFrame:
    """``doc_id, n_words, factors, kept_text`` and the columns ``kept`` for every document.

    A word is removed if it lies in a run of ``block_words`` words that also
    occurs in a document with a smaller id; all documents are judged as they
    came in. ``factors`` are the removed spans: their ``start`` and ``length`` in
    words, and the ``source`` document and ``place`` in it that they repeat.
    ``kept_text`` is what remains. Words are runs without ASCII white space,
    compared as they are.

    NULL gives a NULL text and no words; texts shorter than a block stay whole,
    as do rows with a NULL id. Rows that share an id are one document to each
    other: none is earlier. Further columns are ignored.
    """
    docs = documents.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"), *kept)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def seeds_of():
        def run(texts):
            rows = (np.unique(block_seeds(word_hashes((t or "").encode()), block_words)) for t in texts)
            return _lists([pa.array(seeds) for seeds in rows], pa.int64())

        return run

    def shared_blocks(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = []
        for body, seeds in zip(texts, keys):
            if seeds.is_valid and body.is_valid:
                words = word_hashes(body.as_py().encode())
                places = np.flatnonzero(np.isin(block_seeds(words, block_words), seeds.values.to_numpy()))
                blocks, first = np.unique(run_hashes(words, block_words, salt=2)[places].view(np.int64), return_index=True)
                columns = [pa.array(blocks), pa.array(places[first].astype(np.int32))]
                rows.append(pa.StructArray.from_arrays(columns, fields=list(BLOCK_TYPE)))
            else:
                rows.append(pa.array([], BLOCK_TYPE))
        return _lists(rows, BLOCK_TYPE)

    def factored(texts: pa.Array, *lists: pa.Array) -> pa.Array:
        rows = []
        for body, *found in zip(texts, *lists):
            if not body.is_valid:
                rows.append({"n_words": 0, "factors": [], "kept_text": None})
                continue
            data, starts = body.as_py().encode(), np.empty(0, dtype=np.int64)
            if found[0].is_valid:
                indexed, sources, places = (column.values.to_numpy(zero_copy_only=False) for column in found)
                order = np.argsort(indexed)
                blocks = run_hashes(word_hashes(data), block_words, salt=2).view(np.int64)
                nearest = order[np.minimum(np.searchsorted(indexed, blocks, sorter=order), len(order) - 1)]
                starts = np.flatnonzero(indexed[nearest] == blocks)
            if len(starts):
                n_words, factors, left = parse(data, starts, sources[nearest[starts]], places[nearest[starts]], block_words)
                rows.append({"n_words": n_words, "factors": factors, "kept_text": left.decode()})
            else:
                rows.append({"n_words": len(data.split()), "factors": [], "kept_text": body.as_py()})
        source = lists[1].type.value_type
        factor = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("source", source), ("place", pa.int32())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("factors", pa.list_(factor)), ("kept_text", pa.string())]))

    seeded = docs.where("doc_id is not null").select("doc_id", text_function(seeds_of, "array<bigint>")("text").alias("s"))
    seeded = seeded.select("doc_id", F.explode("s").alias("seed"))
    common = seeded.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    seeds = materialize(seeded.join(common.select("seed"), "seed").groupBy("doc_id").agg(F.collect_set("seed").alias("seeds")))

    blocks = docs.join(seeds, "doc_id", "left")
    blocks = blocks.select("doc_id", _paired(shared_blocks, "array<struct<block:bigint,place:int>>")("text", "seeds").alias("b"))
    blocks = blocks.select("doc_id", F.inline("b"))
    index = blocks.groupBy("block").agg(F.min("doc_id").alias("source"), F.min_by("place", "doc_id").alias("place"))
    repeated = blocks.select("doc_id", "block").join(index, "block").where("doc_id > source")
    # Three lists in the same order, as no value is NULL. They take less room than one list of structs.
    found = ["block", "source", "place"]
    repeated = repeated.groupBy("doc_id").agg(*[F.collect_list(name).alias(f"{name}s") for name in found])

    parsed = docs.join(repeated, "doc_id", "left")
    factors = f"array<struct<start:int,length:int,source:{id_type},place:int>>"
    parse_type = f"struct<n_words:bigint,factors:{factors},kept_text:string>"
    return parsed.select("doc_id", _paired(factored, parse_type)("text", "blocks", "sources", "places").alias("p"), *kept).select("doc_id", "p.*", *kept)


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of its words, of those that repeat an earlier
    document, and a digest of the words that are left."""
    parsed = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x09-\x0D ]+", " "))
    return parsed.select(
        "doc_id",
        "n_words",
        F.aggregate("factors", F.lit(0).cast("bigint"), lambda total, factor: total + factor["length"]).alias("n_removed"),
        F.sha2(words, 256).alias("kept_sha256"),
    )
