"""Physical plans: filters and nested-field pruning reach the scan, the
14-cohort report scans each export once, native jobs start no Python worker,
and results do not depend on how the input is partitioned."""

import os

import pytest

from moodscope.operators import cohorts
from moodscope.operators.moderation import moderation_flags
from moodscope.plans import common, corpus_jobs, sentiment_jobs


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def test_report_scans_each_export_once(spark, sf001, capsys):
    scored = moderation_flags(common.slim_scored(spark, sf001, categories=True))
    plan = _plan(cohorts.sentiment_by_category(scored), capsys)
    scans = [line for line in plan.splitlines() if line.startswith("(") and ") Scan parquet" in line]
    assert len(scans) == 2
    assert "category_scores" not in plan
    assert "EqualTo(language,English)" in plan


def test_flag_jobs_read_only_flags(spark, sf001, capsys):
    plan = _plan(corpus_jobs.flag_rate_by_model(spark, sf001), capsys)
    read_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert len(read_schemas) == 2
    for line in read_schemas:
        assert "flagged" in line and "categories" not in line and "content" not in line


def test_text_jobs_read_only_contents(spark, sf001, capsys):
    plan = _plan(corpus_jobs.estimate_corpus_tokens(spark, sf001), capsys)
    for line in (x for x in plan.splitlines() if x.startswith("ReadSchema")):
        assert "openai_moderation" not in line and "role" not in line


@pytest.mark.parametrize("job", [corpus_jobs.flag_rate_by_model, corpus_jobs.estimate_corpus_tokens,
                                 corpus_jobs.conversation_flags])
def test_native_jobs_run_no_python(spark, sf001, capsys, job):
    plan = _plan(job(spark, sf001), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_texts_are_scored_once(spark, sf001, capsys):
    plan = _plan(sentiment_jobs.sentiment_histogram_by_flag(spark, sf001), capsys)
    nodes = [line for line in plan.splitlines() if line.startswith("(") and ") ArrowEvalPython" in line]
    assert len(nodes) == 1


def test_results_do_not_depend_on_partitioning(spark, sf001):
    scored = common.slim_scored(spark, sf001).select("sentiment_score", "openai_moderation")
    base = sentiment_jobs._verdict_welch(scored).first()
    for n in (1, 3, 17):
        again = sentiment_jobs._verdict_welch(scored.repartition(n)).first()
        assert again.n_flagged == base.n_flagged and again.n_unflagged == base.n_unflagged
        assert again.t == pytest.approx(base.t, rel=1e-9)
        assert again.p_value == pytest.approx(base.p_value, rel=1e-6)
