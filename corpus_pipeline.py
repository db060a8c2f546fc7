"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the documents that the one before it kept, and is written as
Parquet before the next one reads it, so a lost executor or a stopped run costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm import byte_pairs, contamination, language, simhash, substrings
from moodscope.sources.io import materialize, read_table

# A document is rejected if its best language is less likely than this, averaged over its words.
MIN_LANGUAGE_SCORE = 0.3


def packed(docs: DataFrame, *more: Column) -> DataFrame:
    """``row, doc_id, text``: all columns in one, so that none can clash with those of an operator."""
    return docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), "doc_id", "text", *more)


def packed_with_keys(docs: DataFrame) -> DataFrame:
    """Also ``key``, which only rows with equal ids and texts share. NULL ids come last in its order."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    return packed(docs, key.alias("key"))


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in no known language."""
    found = language.identify(packed(docs), language.train(docs))
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, one with the smallest id."""
    keyed = packed_with_keys(docs)
    groups = simhash.near_duplicates(keyed, id_column="key")
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("key")).distinct()
    repeated = groups.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("doc_id").alias("key"), F.lit(True).alias("again"))
    kept = keyed.join(copies, "key", "left_anti").join(repeated, "key", "left")
    once = kept.where("again is null").select("row")
    return once.unionByName(kept.where("again").dropDuplicates(["key"]).select("row")).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left."""
    parsed = substrings.remove_repeated_passages(packed(docs), kept=["row"])
    changed = F.size("factors") > 0
    cut = parsed.where(~changed | F.col("kept_text").rlike(r"[^\x09-\x0D ]"))
    values = {name: F.col("row").getField(name) for name in docs.columns}
    values["text"] = F.col("kept_text")
    if "n_chars" in values:
        values["n_chars"] = F.when(changed, F.length("kept_text").cast("bigint")).otherwise(values["n_chars"])
    return cut.select(*[value.alias(name) for name, value in values.items()])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    keyed = packed_with_keys(docs)
    found = contamination.find_contamination(keyed, read_table(spark, sf_dir, "benchmark"), id_column="key")
    return keyed.join(found.select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return byte_pairs.encode_documents(docs, byte_pairs.read_ranks())


STAGES = [
    ("language identification", keep_identified),
    ("near-duplicate documents", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``doc_id, token_ids`` of the documents that pass all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
