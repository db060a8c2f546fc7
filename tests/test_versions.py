"""Duplicate detection, versions and the incremental build on small tables made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from moodscope.functions.sentiment import lexicon_score
from moodscope.operators.topics import classify_by_prompts
from moodscope.plans import audit_jobs


def test_fingerprints_tell_nulls_and_boundaries_apart(spark):
    rows = ["array(m)", "array(m, null)", "array(null, m)", "array()", "null", "array(named_struct('a', null, 'b', 'x'))"]
    one = spark.sql("select named_struct('a', 'x', 'b', cast(null as string)) as m")
    kinds = "array<struct<a:string,b:string>>"
    for repeat in (1, 2):
        values = [one.select(F.expr(r).cast(kinds).alias("v")) for r in rows * repeat]
        table = values[0]
        for v in values[1:]:
            table = table.union(v)
        assert table.select(audit_jobs.fingerprint(F.struct("v")).alias("f")).distinct().count() == 6


def test_equal_valences_tie_in_any_order(spark):
    values = {"a": 0.1, "b": 0.2, "c": 0.3, "d": -0.6}
    texts = spark.createDataFrame([("a b c",), ("c b a",), ("B c A",), ("a b c d",)], "t string")
    scores = [r.s for r in texts.select(lexicon_score(F.col("t"), values).alias("s")).collect()]
    assert len(set(scores[:3])) == 1 and scores[3] == 0.0


def _copy(spark, source, target, fraction):
    for name in ("chat_wide", "chat_canon"):
        rows = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        rows.where(F.pmod(F.xxhash64("turn", "model"), F.lit(10)) < fraction).write.mode("overwrite").parquet(
            os.path.join(target, f"{name}.parquet"))


def test_prompt_scorer_must_have_two_outputs(spark):
    import numpy as np

    texts = spark.createDataFrame([("a text",)], "text string")
    with pytest.raises(Exception, match="two outputs"):
        classify_by_prompts(texts, "text", lambda prompts: np.zeros((len(prompts), 10))).collect()
