"""Readers and writers.

Inputs are Parquet datasets (one path, a list of shards, or a folder of
tables); outputs are Parquet datasets and CSV reports. Writes go through
Spark's file committer, which publishes files only when the job commits, so a
stopped write leaves no partial rows behind and a rerun replaces the output.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(spark: SparkSession, paths) -> DataFrame:
    """Read one Parquet dataset or a list of shards as one table."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.parquet(*paths)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` datasets."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def write_corpus(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Overwrite a Parquet dataset, keeping nested types."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_report(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder with a header line. Reports are small, so one file."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session may
    fall back to a fresh temporary folder; a cluster must name a shared one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="moodscope-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, in any file system that Spark can reach."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def content_key(df: DataFrame) -> str:
    """Identity of the files behind a table: it changes when a file is added,
    removed or replaced. Only file metadata is read."""
    names = ("file_path", "file_size", "file_modification_time")
    files = df.select(*[F.col(f"_metadata.{name}").alias(name) for name in names]).distinct()
    row = files.agg(F.count("*"), F.sum(F.xxhash64(*names).cast("decimal(20,0)"))).first()
    return hashlib.sha1(repr(tuple(map(str, row))).encode()).hexdigest()[:12]


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For small intermediate tables that several later steps read: they are
    read back from reliable storage instead of being recomputed, and a lost
    executor does not force the whole upstream plan to rerun.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/moodscope/intermediate/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def output_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Stable folder for the outputs of ``job`` run over ``data_dir``.

    It lies under the checkpoint root and is keyed by the input folder, so
    reruns over the same input replace the same outputs.
    """
    place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    key = hashlib.sha1(place.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/moodscope/{key}/{job}"
