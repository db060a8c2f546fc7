"""Follow-up studies on a few chats made up for the tests, against results worked out by hand.

With the valences 1 and -1, a text whose words sum to 1 scores 1 / sqrt(1 + 15) = 0.25.
"""

import math

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from moodscope.operators.corpus import merge_corpora
from moodscope.operators.regression import clustered_least_squares
from moodscope.plans import study_jobs
from moodscope.plans.corpus_jobs import merge_shards
from moodscope.schema import CATEGORIES

VERDICT = "struct<flagged:boolean,categories:struct<{}>,category_scores:struct<{}>>".format(
    ",".join(f"`{c}`:boolean" for c in CATEGORIES), ",".join(f"`{c}`:double" for c in CATEGORIES)
)
SHARED = f"""language string, redacted boolean, conversation array<struct<role:string,content:string>>,
openai_moderation array<{VERDICT}>, model string, turn long"""


def chat(id_, language, redacted, messages, flags, *more):
    return (id_, language, redacted, messages, [(flag, None, None) for flag in flags], "m", 1, *more)


WIDE = [
    chat("a", "English", True, [("user", "good"), ("assistant", "bad")], [True, False], "US"),
    chat("a", "English", True, [("user", "good"), ("assistant", "bad"), ("user", "good")], [True, False, False], "US"),
    chat("b", "English", False, [("user", "bad"), ("assistant", "fine")], [False, None], None),
    chat("c", "German", None, [("user", "good")], [False], "US"),
]
CANON = [
    chat("d", "English", False, [("user", "bad"), ("assistant", "bad good good")], [False, True]),
    chat("e", "English", False, [("user", "good")], [False]),
    chat("f", "English", False, [("user", "bad")], [False]),
]


@pytest.fixture(scope="module")
def chats(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("chats"))
    spark.createDataFrame(WIDE, f"conversation_hash string, {SHARED}, country string").write.parquet(f"{folder}/chat_wide.parquet")
    spark.createDataFrame(CANON, f"conversation_id string, {SHARED}").write.parquet(f"{folder}/chat_canon.parquet")
    lexicon = spark.createDataFrame([("good", 1.0), ("bad", -1.0)], "token string, valence double")
    lexicon.write.parquet(f"{folder}/sentiment_lexicon.parquet")
    return folder


def by_key(df, size):
    return {tuple(row)[:size]: tuple(row)[size:] for row in df.collect()}


def test_each_unit_counts_its_own_cases(spark, chats):
    found = by_key(study_jobs.study_by_counting_unit(spark, chats), 1)
    assert found["verdict",][:4] == (3, 7, pytest.approx(0.25 / 3), pytest.approx(0.25 / 7))
    assert found["row",][:4] == (3, 2, pytest.approx(0.25 / 3), 0)
    assert found["conversation",][:4] == (2, 2, 0.125, 0)
    # Variances 1/32 and 1/8 of two cases each.
    assert found["conversation",][4] == pytest.approx(0.125 / math.sqrt(1 / 64 + 1 / 16))
    assert found["conversation",][7] == pytest.approx(0.125 / math.sqrt((1 / 32 + 1 / 8) / 2))
    assert len(found) == 3


def test_redacted_chats_are_compared_with_unredacted_ones(spark, chats):
    row = study_jobs.redacted_sentiment_gap(spark, chats).collect()[0]
    assert tuple(row)[:8] == (2, 4, 1.0, pytest.approx(1 / 3), 2, 4, 0.125, -0.0625)
    assert row.t == pytest.approx(0.1875 / math.sqrt(0.03125 / 2 + 0.171875 / 3 / 4))


def test_countries_count_all_languages_and_score_english(spark, chats):
    found = by_key(study_jobs.country_flag_sentiment(spark, chats), 1)
    assert found == {("US",): (3, pytest.approx(2 / 3), 2, 0.125), (None,): (1, None, 1, -0.25)}


def test_replies_are_grouped_by_their_prompts_flag(spark, chats):
    found = by_key(study_jobs.reply_to_flagged_prompt(spark, chats), 1)
    assert found == {(True,): (2, 0.0, 3.0, 2, -0.25), (False,): (2, 1.0, 8.5, 2, 0.125)}


def test_messages_are_placed_around_the_first_flag(spark, chats):
    found = by_key(study_jobs.sentiment_around_first_flag(spark, chats), 2)
    assert found == {(-1, "user"): (1, 1, -0.25), (0, "user"): (2, 2, 0.25), (0, "assistant"): (1, 1, 0.25),
                     (1, "assistant"): (2, 2, -0.25), (2, "user"): (1, 1, 0.25)}


def test_shard_lists_are_merged_whole_or_not_at_all(spark, chats, tmp_path):
    wide, canon = spark.read.parquet(f"{chats}/chat_wide.parquet"), spark.read.parquet(f"{chats}/chat_canon.parquet")
    parts = {"w0": wide.where("conversation_hash = 'a'"), "w1": wide.where("conversation_hash > 'a'"), "w2": wide.where("false"),
             "c0": canon}
    for name, part in parts.items():
        part.write.parquet(f"{tmp_path}/{name}")
    lists = [f"{tmp_path}/w{i}" for i in range(3)], [f"{tmp_path}/c0"]
    found = by_key(merge_shards(spark, *lists, f"{tmp_path}/corpus"), 2)
    assert found == {("chat_wide", 0): (2, 5), ("chat_wide", 1): (2, 3), ("chat_wide", 2): (0, 0), ("chat_canon", 0): (3, 4)}
    merged = merge_corpora([(wide, "conversation_hash"), (canon, "conversation_id")])
    order = lambda df: sorted(map(str, df.collect()))
    assert order(spark.read.parquet(f"{tmp_path}/corpus")) == order(merged)
    with pytest.raises(AnalysisException):
        merge_shards(spark, lists[0][:1], [f"{tmp_path}/missing"], f"{tmp_path}/corpus")
    assert spark.read.parquet(f"{tmp_path}/corpus").count() == 7


def test_clustered_errors_follow_the_formula(spark):
    import numpy as np

    random = np.random.default_rng(5)
    rows = [(float(y), float(x), f"c{c}" if c else None) for y, x, c in zip(random.normal(size=60), random.normal(size=60), random.integers(0, 6, 60))]
    rows += [(None, 1.0, "c1"), (1.0, None, "c1")]
    table = spark.createDataFrame(rows, "y double, x double, c string")
    terms = {"intercept": F.lit(1), "slope": F.col("x")}
    found = {row.term: row for row in clustered_least_squares(table, "y", terms, "c").collect()}

    cases = [(y, x, c or i) for i, (y, x, c) in enumerate(rows) if y is not None and x is not None]
    y, X = np.array([case[0] for case in cases]), np.array([[1, case[1]] for case in cases])
    inverse = np.linalg.inv(X.T @ X)
    beta = inverse @ X.T @ y
    clusters = {case[2] for case in cases}
    sums = [sum((yi - xi @ beta) * xi for yi, xi, case in zip(y, X, cases) if case[2] == name) for name in clusters]
    n, groups = len(cases), len(clusters)
    variance = groups / (groups - 1) * (n - 1) / (n - 2) * inverse @ sum(np.outer(u, u) for u in sums) @ inverse
    for i, name in enumerate(terms):
        assert tuple(found[name])[1:3] == (pytest.approx(beta[i]), pytest.approx(variance[i, i] ** 0.5))
        assert (found[name].cases, found[name].clusters) == (n, groups)
        assert found[name].t == pytest.approx(beta[i] / variance[i, i] ** 0.5) and 0 <= found[name].p_value <= 1
    for dependent in ({"a": F.lit(2), "b": F.lit(3)}, {"a": F.lit(1), "b": F.lit(0)}):
        assert {tuple(row)[1:5] for row in clustered_least_squares(table, "y", dependent, "c").collect()} == {(None,) * 4}
    assert {tuple(row)[1:] for row in clustered_least_squares(table.limit(0), "y", terms, "c").collect()} == {(None, None, None, None, 0, 0)}


def test_three_clients_by_hand(spark):
    # Means 1 and 3 of two pairs; the clients' residuals add up to 1, 0 and -1 (unflagged, both, flagged).
    rows = [(0.0, 0, "a"), (2.0, 0, "b"), (2.0, 1, "b"), (4.0, 1, "c")]
    table = spark.createDataFrame(rows, "y double, f int, c string")
    found = {row.term: row for row in clustered_least_squares(table, "y", {"intercept": F.lit(1), "flagged": F.col("f")}, "c").collect()}
    # u = (-1, 0), (0, -1), (1, 1), so B * M * B is [[0.5, -0.75], [-0.75, 1.5]]; c is 3/2 * 3/2.
    assert (found["intercept"].estimate, found["flagged"].estimate) == (pytest.approx(1), pytest.approx(2))
    assert found["intercept"].std_error == pytest.approx(math.sqrt(9 / 4 * 0.5))
    assert found["flagged"].std_error == pytest.approx(math.sqrt(9 / 4 * 1.5))
