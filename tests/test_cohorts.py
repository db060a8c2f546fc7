"""Cohort jobs on four chats made up for the tests, against results worked out by hand.

'good' scores 0.25 and 'bad' -0.25. Two chats have a hate verdict; a third is
flagged without one.
"""

import math

import pytest

from moodscope.plans import sentiment_jobs
from moodscope.schema import CATEGORIES
from tests.test_studies import SHARED, by_key


def chat(id_, text, verdicts):
    marked = [(flag, {c: c == category for c in CATEGORIES}, None) for flag, category in verdicts]
    return (id_, "English", False, [("user", text)], marked, "m", 1)


@pytest.fixture(scope="module")
def chats(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("cohorts"))
    wide = [
        chat("x", "good", [(True, "hate"), (False, None)]),
        chat("y", "bad", [(True, "hate"), (False, None), (False, None)]),
        chat("z", "good", [(False, None)]),
    ]
    spark.createDataFrame(wide, f"conversation_hash string, {SHARED}").write.parquet(f"{folder}/chat_wide.parquet")
    canon = [chat("u", "bad", [(True, None)])]
    spark.createDataFrame(canon, f"conversation_id string, {SHARED}").write.parquet(f"{folder}/chat_canon.parquet")
    lexicon = spark.createDataFrame([("good", 1.0), ("bad", -1.0)], "token string, valence double")
    lexicon.write.parquet(f"{folder}/sentiment_lexicon.parquet")
    return folder


def test_hate_cohort(spark, chats):
    found = by_key(sentiment_jobs.hate_cohort_moments(spark, chats), 1)
    assert found == {(True,): (2, 2, 0.0, pytest.approx(1 / 8)),
                     (False,): (3, 3, pytest.approx(-1 / 12), pytest.approx(1 / 12))}
    welch = sentiment_jobs.welch_test_hate_cohort(spark, chats).collect()[0]
    assert (welch.n_flagged, welch.n_unflagged) == (2, 3)
    assert welch.t == pytest.approx(1 / 12 / math.sqrt(1 / 16 + 1 / 36))
    cohen = sentiment_jobs.cohens_d_hate_cohort(spark, chats).collect()[0]
    assert cohen.pooled_std == pytest.approx(math.sqrt((1 / 8 + 2 / 12) / 3))
    assert cohen.cohens_d == pytest.approx(1 / 12 / cohen.pooled_std)


def test_report_of_fourteen_cohorts(spark, chats):
    found = {row.category: row.avg_sentiment for row in sentiment_jobs.category_sentiment_report(spark, chats).collect()}
    assert len(found) == 14
    assert {name: mean for name, mean in found.items() if mean is not None} == {
        "hate": 0.0, "All Conversations": 0.0, "Toxic Conversations": pytest.approx(-1 / 12), "Non-Toxic Conversations": 0.25,
    }


def test_tests_per_category_compare_with_and_without_it(spark, chats):
    found = by_key(sentiment_jobs.welch_by_category(spark, chats), 1)
    assert found["hate",][:3] == (2, 2, 0.0)
    assert found["sexual",] == (0, 4, None, None, None)


def test_means_per_model_and_role(spark, chats):
    assert by_key(sentiment_jobs.sentiment_by_model(spark, chats), 1) == {("m",): (4, 0.0, pytest.approx(-1 / 12), 0.25)}
    assert by_key(sentiment_jobs.sentiment_by_role(spark, chats), 1) == {("user",): (4, 4, 0.0, 0.5)}


def test_histogram_and_message_scores(spark, chats):
    found = by_key(sentiment_jobs.sentiment_histogram_by_flag(spark, chats), 2)
    assert found == {(True, 0.2): (1,), (True, -0.3): (2,), (False, 0.2): (1,)}
    scores = {row.conversation_id: row.sentiment_score for row in sentiment_jobs.score_messages(spark, chats).collect()}
    assert scores == {"x": 0.25, "y": -0.25, "z": 0.25, "u": -0.25}
    assert tuple(sentiment_jobs.conversation_vs_message_sentiment(spark, chats).collect()[0]) == (4, pytest.approx(1.0), 0.0)
