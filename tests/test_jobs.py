"""Every job over the small tables with nulls, repeated rows and repeated keys:
output columns and types, and the invariants each job promises."""

import os

import pytest
from pyspark.sql import functions as F

from moodscope.plans import (
    audit_jobs,
    sentiment_jobs,
)

CORPUS = ("conversation_id:string,model:string,turn:bigint,language:string,redacted:boolean,"
          "conversation:array<struct<content:string,role:string>>,"
          "openai_moderation:array<struct<categories:map<string,boolean>,"
          "category_scores:map<string,double>,flagged:boolean>>")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_quarantine_splits_every_row(spark, odd):
    bad = audit_jobs.quarantine_invalid_conversations(spark, odd)
    assert bad.where(F.size("reasons") == 0).count() == 0
    reasons = bad.select(F.explode("reasons")).distinct().collect()
    assert {r[0] for r in reasons} <= {"no_id", "no_messages", "null_message", "bad_role", "no_verdicts",
                                       "count_mismatch", "null_verdict", "null_flag"}


def test_category_report_has_fourteen_rows(spark, odd):
    rows = sentiment_jobs.category_sentiment_report(spark, odd).collect()
    assert len(rows) == 14
    assert {"All Conversations", "Toxic Conversations", "Non-Toxic Conversations", "self_harm_intent"} <= {
        r.category for r in rows
    }


def test_scores_stay_in_range(spark, odd):
    scored = sentiment_jobs.score_conversations(spark, odd)
    bad = scored.where((F.col("sentiment_score") < -1) | (F.col("sentiment_score") > 1)).count()
    assert bad == 0
    assert scored.where(F.col("language") != "English").count() == 0
