"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per position of a 64-bit hash: it is set if the bit
is set in more than half of the text's shingle hashes, so similar texts differ
in few bits. Fingerprints are cut into four blocks of 16 bits. Two that differ
in at most two bits agree in at least two whole blocks, so all close pairs
meet in a join on pairs of blocks, and their Hamming distance is then checked.

Where very many fingerprints share a key (variants of one text), comparing all
of them would take the square of their number. There, each is placed at itself
and at its 64 one-bit neighbours instead. Two fingerprints meet at some place
exactly if they differ in at most two bits, and at most 65 meet at any place.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm.batches import text_function
from moodscope.llm.components import connected_components
from moodscope.sources.io import materialize, read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2
BLOCKS = 4
BLOCK_BITS = 16
# Fingerprints that share two blocks and are still compared pair by pair.
CROWD = 64
COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text, unsigned.

    A-Z are lower-cased; words are runs without ASCII white space. A text with
    fewer words than a shingle has is one shingle; one without words gives 0.
    """
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(word) + 1 for word in words)))
    starts = [0, *ends]
    spans = zip(starts, ends[min(shingle_words, len(words)) - 1 :])
    hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], HASH_SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[start : start + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, text: str = "text", id_column: str = "doc_id",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits``: the fingerprint of every document as a signed bigint."""

    def setup():
        def run(texts: list) -> pa.Array:
            values = np.array([fingerprint(text or "", shingle_words) for text in texts], dtype=np.uint64)
            return pa.array(values.view(np.int64))

        return run

    return documents.select(F.col(id_column).alias("doc_id"), text_function(setup, "bigint")(F.col(text)).alias("bits"))


def close_links(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """``a, b``: links that connect exactly the fingerprints within ``max_bits`` bits.

    ``prints`` has one row per distinct fingerprint: ``bits`` and a label
    ``first``, which the links name. Not every close pair is listed where many
    meet, but all that are close are connected, and nothing else is.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("block keys are exact for at most two differing bits")

    def block(i: int):
        return F.shiftrightunsigned("bits", i * BLOCK_BITS).bitwiseAND((1 << BLOCK_BITS) - 1)

    keys = F.array(*[
        F.lit((BLOCKS * i + j) << 2 * BLOCK_BITS) + F.shiftleft(block(i), BLOCK_BITS) + block(j)
        for i, j in combinations(range(BLOCKS), 2)
    ])
    keyed = prints.select("bits", "first", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(keyed.join(shared, "key"))
    few = shared.where(F.col("n") <= crowd)
    pairs = few.alias("x").join(few.alias("y"), F.expr("x.key = y.key and x.bits < y.bits"))
    pairs = pairs.where(F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= max_bits)
    pairs = pairs.select(F.col("x.first").alias("a"), F.col("y.first").alias("b"))

    crowded = shared.where(F.col("n") > crowd).select("bits", "first").distinct()
    flips = [F.col("bits").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63)).cast("bigint")) for i in range(64)]
    if max_bits == 2:
        places = F.array(F.col("bits"), *flips)
        met = crowded.select("first", F.explode(places).alias("place")).groupBy("place")
        met = met.agg(F.collect_set("first").alias("firsts")).where(F.size("firsts") > 1)
        return pairs.union(met.select(F.array_min("firsts").alias("a"), F.explode("firsts").alias("b")).where("a < b"))
    near = F.array(F.col("bits"), *flips[: 64 * max_bits])
    met = crowded.select(F.col("first").alias("a"), F.explode(near).alias("place"))
    return pairs.union(met.join(crowded.select(F.col("first").alias("b"), F.col("bits").alias("place")), "place")
                       .where("a < b").select("a", "b"))


def near_duplicates(documents: DataFrame, text: str = "text", id_column: str = "doc_id",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, bits, component_id`` for every document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; the component id is the smallest id that can be reached over links.
    Texts that are equal have equal fingerprints. NULL, empty and blank texts
    all have fingerprint 0 and are linked like any other. A NULL id gets the
    component of its fingerprint, and repeated rows stay rows of their own.
    Further columns are ignored.
    """
    marked = materialize(fingerprints(documents, text, id_column, shingle_words))
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first"))
    links = close_links(distinct.where("first is not null"), max_bits)
    found = connected_components(links, "a", "b").withColumnRenamed("node", "first")
    classes = distinct.join(found, "first", "left").select("bits", F.coalesce("component", "first").alias("component_id"))
    return marked.join(classes, "bits").select("doc_id", "bits", "component_id")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    grouped = near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
