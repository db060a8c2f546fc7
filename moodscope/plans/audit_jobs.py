"""Data-quality jobs over the two raw exports: schema drift, invalid rows,
duplicate ids and rows, misaligned arrays, empty structures and inconsistent
verdicts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodscope.operators.corpus import conform_messages, conform_source
from moodscope.plans import common
from moodscope.plans.moderation_jobs import unpivot_aggregates
from moodscope.schema import CANON_ID, CATEGORIES, WIDE_ID
from moodscope.sources.io import output_dir, write_corpus

_ID = {common.WIDE: WIDE_ID, common.CANON: CANON_ID}

# Roles a valid message may have, compared exactly.
VALID_ROLES = ("user", "assistant", "system")


def _raw_sources(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame]]:
    return [(common.WIDE, common.wide(spark, data_dir)), (common.CANON, common.canon(spark, data_dir))]


def _type_name(dt: T.DataType) -> str:
    if isinstance(dt, T.StructType):
        return "struct"
    if isinstance(dt, T.ArrayType):
        return "array"
    if isinstance(dt, T.MapType):
        return "map"
    return dt.simpleString()


def _paths(dt: T.DataType, prefix: str = "") -> dict[str, str]:
    out: dict[str, str] = {}
    if isinstance(dt, T.StructType):
        for f in dt.fields:
            p = f"{prefix}.{f.name}" if prefix else f.name
            out[p] = _type_name(f.dataType)
            out.update(_paths(f.dataType, p))
    elif isinstance(dt, T.ArrayType):
        out.update(_paths(dt.elementType, prefix))
    return out


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column and nested field path of both exports, with presence and type.

    Only the Parquet footers are read; row values do not matter.
    """
    wide = _paths(common.wide(spark, data_dir).schema)
    canon = _paths(common.canon(spark, data_dir).schema)
    rows = [
        (p, p in wide, p in canon, wide.get(p), canon.get(p))
        for p in sorted(set(wide) | set(canon))
    ]
    schema = "path string, in_wide boolean, in_canon boolean, wide_type string, canon_type string"
    return spark.createDataFrame(rows, schema)


def violation_codes(id_column: str) -> Column:
    """Sorted, distinct rule codes a raw export row breaks (empty when valid)."""
    conv, mod = F.col("conversation"), F.col("openai_moderation")
    ident = F.col(id_column)
    roles = F.array(*[F.lit(r) for r in VALID_ROLES])
    checks = [
        ("bad_role", F.exists(conv, lambda m: m.isNotNull() & (
            m.getField("role").isNull() | ~F.array_contains(roles, m.getField("role"))))),
        ("count_mismatch", (F.size(conv) > 0) & (F.size(mod) > 0) & (F.size(conv) != F.size(mod))),
        ("no_id", ident.isNull() | (ident == F.lit(""))),
        ("no_messages", conv.isNull() | (F.size(conv) == 0)),
        ("no_verdicts", mod.isNull() | (F.size(mod) == 0)),
        ("null_flag", F.exists(mod, lambda v: v.isNotNull() & v.getField("flagged").isNull())),
        ("null_message", F.exists(conv, lambda m: m.isNull())),
        ("null_verdict", F.exists(mod, lambda v: v.isNull())),
    ]
    codes = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks])
    return F.filter(codes, lambda c: c.isNotNull())


def quarantine_invalid_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split both exports into a clean corpus and quarantined rows with their reasons.

    Every row is checked once and written once, partitioned by ``status``:
    ``status=clean`` is the clean corpus and ``status=quarantined`` holds the
    rows that break a rule, with their ``reasons``. Per-source counts of both
    are written beside them. Returns the quarantined rows.
    """
    parts = []
    for name, df in _raw_sources(spark, data_dir):
        tagged = df.withColumn("reasons", violation_codes(_ID[name]))
        parts.append(conform_source(tagged, _ID[name], keep=("reasons",)).withColumn("source", F.lit(name)))
    checked = reduce(DataFrame.unionByName, parts).withColumn(
        "status", F.when(F.size("reasons") > 0, F.lit("quarantined")).otherwise(F.lit("clean"))
    )
    base = output_dir(spark, data_dir, "quarantine")
    write_corpus(checked, f"{base}/checked", partition_by=("status",))
    written = spark.read.parquet(f"{base}/checked")
    counts = written.groupBy("source", "status").agg(F.count(F.lit(1)).alias("rows"))
    write_corpus(counts, f"{base}/counts")
    return written.where(F.col("status") == F.lit("quarantined")).select("conversation_id", "source", "reasons")


def _moderation_key(verdicts: Column) -> Column:
    """Verdicts narrowed to flagged, 11 booleans and 11 scores, as comparable arrays."""
    def narrow(v: Column) -> Column:
        cats, scores = v.getField("categories"), v.getField("category_scores")
        return F.when(v.isNotNull(), F.struct(
            F.when(cats.isNotNull(), F.array(*[cats.getField(c) for c in CATEGORIES])).alias("c"),
            F.when(scores.isNotNull(), F.array(*[scores.getField(c).cast("double") for c in CATEGORIES])).alias("s"),
            v.getField("flagged").alias("f"),
        ))
    return F.transform(verdicts, narrow)


def fingerprint(value: Column) -> Column:
    """SHA-256 of a struct written out as JSON.

    Comparing fingerprints instead of whole nested rows keeps shuffles to a few
    bytes per row. Unlike a hash of the values alone, the JSON shows where NULLs
    stand and where arrays begin and end, so only equal values look equal.
    """
    exact = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.sha2(F.to_json(value, exact), 256)


def duplicate_conversation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids occurring in two or more rows across both exports, with distinct versions.

    A version is the (messages, verdicts) pair narrowed to the canonical
    fields; versions are compared by fingerprint, so only ids and
    fingerprints are shuffled.
    """
    parts = [
        df.select(
            F.col(_ID[name]).alias("conversation_id"),
            F.lit(name).alias("source"),
            fingerprint(F.struct(
                conform_messages(F.col("conversation")).alias("m"),
                _moderation_key(F.col("openai_moderation")).alias("v"),
            )).alias("fp"),
        )
        for name, df in _raw_sources(spark, data_dir)
    ]
    ids = reduce(DataFrame.unionByName, parts).where(F.col("conversation_id").isNotNull())
    return ids.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("source") == F.lit(common.WIDE), 1)).alias("wide_rows"),
        F.count(F.when(F.col("source") == F.lit(common.CANON), 1)).alias("canon_rows"),
        F.count_distinct("fp").alias("distinct_versions"),
    ).where(F.col("row_count") >= 2)


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and surplus copies per export.

    Rows are compared through a fingerprint of every column, so the distinct
    count does not shuffle whole rows.
    """
    parts = []
    for name, df in _raw_sources(spark, data_dir):
        fp = fingerprint(F.struct(*[F.col(c) for c in df.columns]))
        parts.append(df.select(fp.alias("fp")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("fp").alias("distinct_rows")
        ).select(F.lit(name).alias("source"), "rows", "distinct_rows"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))


def verdict_message_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose verdict array does not line up with their message array."""
    parts = []
    for name, df in _raw_sources(spark, data_dir):
        mc = F.when(F.col("conversation").isNotNull(), F.size("conversation")).cast("int")
        vc = F.when(F.col("openai_moderation").isNotNull(), F.size("openai_moderation")).cast("int")
        parts.append(df.select(
            F.col(_ID[name]).alias("conversation_id"), F.lit(name).alias("source"),
            mc.alias("message_count"), vc.alias("verdict_count"),
        ).where(~F.coalesce(F.col("message_count") == F.col("verdict_count"), F.lit(False))))
    return reduce(DataFrame.unionByName, parts)


def empty_conversation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: NULL, empty and blank structures and texts."""
    parts = []
    for name, df in _raw_sources(spark, data_dir):
        conv, mod = F.col("conversation"), F.col("openai_moderation")
        contents = conv.getField("content")
        present_verdicts = F.filter(mod, lambda v: v.isNotNull())

        def count_in(arr: Column, pred) -> Column:
            return F.coalesce(F.sum(F.size(F.filter(arr, pred))), F.lit(0)).cast("bigint")

        msgs = F.filter(conv, lambda m: m.isNotNull())
        parts.append(df.agg(
            F.count(F.when(conv.isNull(), 1)).alias("null_conversation"),
            F.count(F.when(F.size(conv) == 0, 1)).alias("empty_conversation"),
            count_in(conv, lambda m: m.isNull()).alias("null_messages"),
            count_in(msgs, lambda m: m.getField("content").isNull()).alias("null_content"),
            count_in(contents, lambda c: c == F.lit("")).alias("empty_content"),
            count_in(contents, lambda c: (c != F.lit("")) & c.rlike(r"^(?U)\s+$")).alias("blank_content"),
            F.count(F.when(mod.isNull(), 1)).alias("null_moderation"),
            F.count(F.when(F.size(mod) == 0, 1)).alias("empty_moderation"),
            count_in(mod, lambda v: v.isNull()).alias("null_verdicts"),
            count_in(present_verdicts, lambda v: v.getField("flagged").isNull()).alias("null_flagged"),
        ).select(F.lit(name).alias("source"), "*"))
    return reduce(DataFrame.unionByName, parts)


def flag_category_inconsistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: verdicts whose flag disagrees with their 11 category booleans."""
    parts = []
    for name, df in _raw_sources(spark, data_dir):
        v = df.select(F.explode("openai_moderation").alias("v")).where(F.col("v").isNotNull())
        cats = v.select(
            F.col("v").getField("flagged").alias("flagged"),
            (F.size(F.filter(F.array(*[
                F.col("v").getField("categories").getField(c) for c in CATEGORIES
            ]), lambda b: b)) > 0).alias("any_cat"),
        )
        flagged, any_cat = F.col("flagged"), F.coalesce(F.col("any_cat"), F.lit(False))
        kinds = [
            ("flagged_no_category", {"verdict_count": F.count(F.when(flagged & ~any_cat, 1))}),
            ("category_not_flagged", {"verdict_count": F.count(F.when(~flagged & any_cat, 1))}),
            ("flag_null", {"verdict_count": F.count(F.when(flagged.isNull(), 1))}),
        ]
        parts.append(unpivot_aggregates(cats, kinds, "kind").select(
            F.lit(name).alias("source"), "kind", "verdict_count"))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what some of the jobs above return.

MISALIGNED_ARRAYS_SQL = """
WITH counted AS (
  SELECT conversation_hash AS conversation_id, 'chat_wide' AS source,
         CAST(len(conversation) AS INTEGER) AS message_count,
         CAST(len(openai_moderation) AS INTEGER) AS verdict_count FROM chat_wide
  UNION ALL
  SELECT conversation_id, 'chat_canon', CAST(len(conversation) AS INTEGER),
         CAST(len(openai_moderation) AS INTEGER) FROM chat_canon
)
SELECT * FROM counted WHERE NOT coalesce(message_count = verdict_count, false)
"""


def _verdict_cells(table: str, source: str) -> str:
    cats = ", ".join(f'v.categories."{c}"' for c in CATEGORIES)
    return (f"SELECT '{source}' AS source, v.flagged AS f, [{cats}] AS cats "
            f"FROM (SELECT unnest(openai_moderation) AS v FROM {table}) WHERE v IS NOT NULL")


INCONSISTENT_FLAGS_SQL = f"""
WITH cells AS (
  {_verdict_cells("chat_wide", "chat_wide")}
  UNION ALL
  {_verdict_cells("chat_canon", "chat_canon")}
), per AS (
  SELECT source, f, len(list_filter(cats, lambda b: b)) > 0 AS any_cat FROM cells
), sources AS (SELECT * FROM (VALUES ('chat_wide'), ('chat_canon')) t(source))
SELECT s.source, 'flagged_no_category' AS kind, count(p.f) FILTER (WHERE p.f AND NOT p.any_cat) AS verdict_count
FROM sources s LEFT JOIN per p ON p.source = s.source GROUP BY s.source
UNION ALL
SELECT s.source, 'category_not_flagged', count(p.f) FILTER (WHERE NOT p.f AND p.any_cat)
FROM sources s LEFT JOIN per p ON p.source = s.source GROUP BY s.source
UNION ALL
SELECT s.source, 'flag_null', count(*) FILTER (WHERE p.source IS NOT NULL AND p.f IS NULL)
FROM sources s LEFT JOIN per p ON p.source = s.source GROUP BY s.source
"""

EXACT_DUPLICATES_SQL = """
SELECT 'chat_wide' AS source, (SELECT count(*) FROM chat_wide) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM chat_wide)) AS distinct_rows,
       (SELECT count(*) FROM chat_wide) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chat_wide)) AS duplicate_rows
UNION ALL
SELECT 'chat_canon', (SELECT count(*) FROM chat_canon),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM chat_canon)),
       (SELECT count(*) FROM chat_canon) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chat_canon))
"""
