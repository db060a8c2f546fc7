"""Bounded samples of labelled documents, on which models are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts into which the rows of one key are dealt before they are ranked together.
PARTS = 16


def first_of_each(rows: DataFrame, key: str, order: list[Column], limit: int, spread_by: str) -> DataFrame:
    """The first ``limit`` rows of each ``key``.

    The first rows of each of a key's parts are found before those of the key, so no task
    ranks all rows of a frequent key. ``spread_by`` is the column whose hash makes the parts.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(PARTS))
    for within in ([key, part], [key]):
        place = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
        rows = rows.withColumn("_place", place).where(F.col("_place") <= limit).drop("_place")
    return rows


def sample_texts(documents: DataFrame, labels: DataFrame, limit: int, text: str = "text") -> DataFrame:
    """``doc_id, label, text`` of at most ``limit`` labelled documents, whole texts.

    ``labels`` has ``doc_id`` and ``label``; rows with a NULL in either are left
    out. Ids are drawn by their hash, so the sample is the same on every run
    and independent of the tables' order. Only the ids and labels drawn are
    broadcast, ``limit`` rows at most, so no text is shuffled.
    """
    drawn = labels.select("doc_id", "label").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit)
    texts = documents.select("doc_id", F.col(text).alias("text"))
    return texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "label", "text")


def sample_each_label(documents: DataFrame, limit: int, label: str, text: str = "text") -> DataFrame:
    """``doc_id, label, text`` of at most ``limit`` documents per label, so that rare labels are seen too.

    Ids are drawn by their hash. Rows with a NULL in any of the three are left
    out, and of rows with equal id and label one counts.
    """
    rows = documents.select("doc_id", F.col(label).alias("label"), F.col(text).alias("text")).dropna()
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    drawn = first_of_each(rows.select("doc_id", "label"), "label", order, limit, spread_by="doc_id").distinct()
    return rows.join(F.broadcast(drawn), ["doc_id", "label"]).groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def held_out(id_column: str, folds: int, fold: int):
    """Whether a row is kept from learning: CRC-32 of its id, as text, falls in ``fold`` of ``folds``."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))
