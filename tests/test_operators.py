"""Hand-built cases for the operators: text sizes, three-valued flags, lexicon
and rule-based sentiment, statistics with closed forms, and topic ties."""

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from moodscope.functions import stats as S
from moodscope.functions.flags import flag_columns
from moodscope.operators import cohorts
from moodscope.operators.corpus import (
    character_count,
    explode_messages,
    explode_moderation,
    with_conversation_text,
)
from moodscope.operators.sentiment import context_sentiment, score_sentiment
from moodscope.operators.topics import classify_linear

CONV = "conversation array<struct<content:string,role:string>>"


def _messages(spark, rows):
    return spark.createDataFrame([(i, r) for i, r in enumerate(rows)], f"id int, {CONV}")


def test_character_count_and_text(spark):
    def m(c):
        return Row(content=c, role="user")

    df = _messages(spark, [
        [m("a"), m(None), None, m("b")],
        [],
        None,
        [m(""), m("")],
        [m("é😀")],
    ])
    out = with_conversation_text(df).withColumn("n", character_count()).orderBy("id").collect()
    assert [r.full_conversation_text for r in out] == ["a b", "", "", " ", "é😀"]
    assert [r.n for r in out] == [3, 0, 0, 1, 2]


def test_explode_messages_keeps_positions_and_null_elements(spark):
    df = _messages(spark, [[Row(content="x", role="user"), None], [], None])
    rows = explode_messages(df).orderBy("id", "message_index").collect()
    assert [(r.id, r.message_index, r.conversation is None) for r in rows] == [(0, 0, False), (0, 1, True)]


def test_explode_moderation_keeps_only_named_fields(spark):
    schema = ("id int, openai_moderation array<struct<categories:map<string,boolean>,"
              "category_scores:map<string,double>,flagged:boolean>>")
    verdict = Row(categories={"hate": True}, category_scores={"hate": 0.9}, flagged=True)
    df = spark.createDataFrame([(0, [verdict, None]), (1, []), (2, None)], schema)
    rows = explode_moderation(df, fields=("flagged",)).orderBy("id", "verdict_index").collect()
    assert [(r.id, r.verdict_index, r.element) for r in rows] == [(0, 0, Row(flagged=True)), (0, 1, None)]


def test_three_valued_flags(spark):
    def v(f, hate=None):
        return Row(categories={"hate": hate}, category_scores={}, flagged=f)

    schema = ("id int, openai_moderation array<struct<categories:map<string,boolean>,"
              "category_scores:map<string,double>,flagged:boolean>>")
    df = spark.createDataFrame([
        (0, [v(True), v(None)]),
        (1, [v(False), v(None)]),
        (2, [v(True), v(True), v(False)]),
        (3, [v(False)]),
        (4, []),
        (5, None),
        (6, [v(False, True)]),
        (7, [None, v(False)]),
    ], schema)
    out = df.select("id", *[c.alias(n) for n, c in flag_columns().items()]).orderBy("id").collect()
    assert [r.flagged for r in out] == [True, None, True, False, False, None, False, None]
    assert out[6].hate is True and out[6].flagged is False
    assert out[4].hate is False and out[5].hate is None


# A made-up lexicon and modifier list, small enough to compute scores by hand.
LEXICON = [("good", 2.0), ("bad", -2.0), ("best", 3.0)]
MODIFIERS = [("very", "booster", 0.293), ("barely", "booster", -0.293),
             ("not", "negator", -0.74), ("but", "contrast", 1.5)]


def _norm(s):
    return s / math.sqrt(s * s + 15)


def test_lexicon_score(spark):
    lex = spark.createDataFrame(LEXICON, "token string, valence double")
    df = spark.createDataFrame([(0, "Good, good; BAD!"), (1, ""), (2, None), (3, "nothing here"),
                                (4, "bestseller best-good")], "id int, text string")
    got = {r.id: r.sentiment_score for r in score_sentiment(df, "text", lex).collect()}
    assert got[0] == pytest.approx(_norm(2.0))
    assert got[1] is None and got[2] is None
    assert got[3] == 0.0
    # 'bestseller' is one token; 'best' and 'good' are split by the hyphen.
    assert got[4] == pytest.approx(_norm(5.0))


@pytest.mark.parametrize("text,expected", [
    ("good", 2.0),
    ("very good", 2.293),
    ("very barely good", 2.0 + 0.95 * 0.293 - 0.293),
    ("not good", 2.0 * -0.74),
    ("not very good", (2.0 + 0.293) * -0.74),
    ("It is GOOD", 2.733),
    ("GOOD", 2.0),
    ("good but bad", 2.0 * 0.5 - 2.0 * 1.5),
    ("good!!", 2.0 + 2 * 0.292),
    ("good!!!!!!", 2.0 + 4 * 0.292),
    ("bad??", -2.0 - 2 * 0.18),
    ("good????", 2.0 + 0.96),
    ("meh!!", 0.0),
    ("'Good'", 2.0),
])
def test_context_rules(spark, text, expected):
    lex = spark.createDataFrame(LEXICON, "token string, valence double")
    mods = spark.createDataFrame(MODIFIERS, "token string, kind string, weight double")
    df = spark.createDataFrame([(text,)], "text string")
    got = context_sentiment(df, "text", lex, mods).first().sentiment_score
    assert got == pytest.approx(_norm(expected))


def test_context_rules_null_and_empty(spark):
    lex = spark.createDataFrame(LEXICON, "token string, valence double")
    mods = spark.createDataFrame(MODIFIERS, "token string, kind string, weight double")
    df = spark.createDataFrame([("",), (None,)], "text string")
    assert [r.sentiment_score for r in context_sentiment(df, "text", lex, mods).collect()] == [None, None]


def _groups(spark, flagged, unflagged):
    rows = [(float(x), True) for x in flagged] + [(float(x), False) for x in unflagged] + [(7.0, None), (None, True)]
    return spark.createDataFrame(rows, "v double, g boolean")


def test_welch_and_cohens_d_closed_form(spark):
    df = _groups(spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10])
    w = cohorts.welch_test(df, "v", "g").first()
    assert (w.n1, w.n0) == (5, 5)
    assert w.t == pytest.approx(-1.897367, abs=1e-6)
    assert w.dof == pytest.approx(5.882353, abs=1e-6)
    assert w.p_value == pytest.approx(0.107531, abs=1e-6)
    d = cohorts.cohens_d(df, "v", "g").first()
    assert d.cohens_d == pytest.approx(-1.2, abs=1e-9)
    swapped = cohorts.welch_test(df.withColumn("g", ~F.col("g")), "v", "g").first()
    assert swapped.t == pytest.approx(-w.t) and swapped.p_value == pytest.approx(w.p_value)


def test_welch_golden_moments(spark):
    df = spark.range(1).select(
        F.lit(312338.0).alias("n1"), F.lit(0.16798251813563223).alias("m1"), F.lit(0.41499796584208665).alias("v1"),
        F.lit(2111932.0).alias("n0"), F.lit(0.2422724576509059).alias("m0"), F.lit(0.3216997731157445).alias("v0"),
    )
    cols = [F.col(c) for c in ("n1", "m1", "v1", "n0", "m0", "v0")]
    w, d = S.welch(*cols), S.cohens_d(*cols)
    r = df.select(w["t"].alias("t"), w["dof"].alias("dof"), w["p_value"].alias("p"),
                  d["pooled_std"].alias("sp"), d["cohens_d"].alias("d")).first()
    assert r.t == pytest.approx(-61.045187, abs=1e-6)
    assert r.dof == pytest.approx(387304.118136, abs=1e-5)
    assert r.p == pytest.approx(0.0, abs=1e-300)
    assert r.sp == pytest.approx(0.577685, abs=1e-6)
    assert r.d == pytest.approx(-0.128599, abs=1e-6)


@pytest.mark.parametrize("t,dof,p", [(0.0, 7.0, 1.0), (1.0, 1.0, 0.5), (2.0, 2.0, 1 - 2 / math.sqrt(6)),
                                     (2.0, 10.0, 0.073388)])
def test_student_t_tail(spark, t, dof, p):
    got = spark.range(1).select(S.student_t_two_sided(F.lit(t), F.lit(dof)).alias("p")).first().p
    assert got == pytest.approx(p, abs=1e-6)


def test_small_groups_give_null(spark):
    df = _groups(spark, [1], [2, 3, 4])
    w = cohorts.welch_test(df, "v", "g").first()
    assert w.t is None and w.p_value is None
    zero = _groups(spark, [1, 1], [2, 2])
    assert cohorts.welch_test(zero, "v", "g").first().t is None
    assert cohorts.cohens_d(zero, "v", "g").first().cohens_d is None


def _brute_mann_whitney(x1, x0):
    pooled = sorted(x1 + x0)
    ranks = {}
    i = 0
    while i < len(pooled):
        j = i
        while j < len(pooled) and pooled[j] == pooled[i]:
            j += 1
        ranks[pooled[i]] = (i + 1 + j) / 2
        i = j
    n1, n0, n = len(x1), len(x0), len(x1) + len(x0)
    u1 = sum(ranks[v] for v in x1) - n1 * (n1 + 1) / 2
    ties = sum(c ** 3 - c for c in (pooled.count(v) for v in set(pooled)))
    sigma = math.sqrt(n1 * n0 / 12 * ((n + 1) - ties / (n * (n - 1))))
    z = (u1 - n1 * n0 / 2) / sigma
    return u1, z, math.erfc(abs(z) / math.sqrt(2))


def test_mann_whitney_matches_brute_force(spark):
    x1 = [0.1, 0.5, 0.5, -0.2, 0.9, 0.5, 0.3]
    x0 = [0.0, 0.5, -0.7, -0.2, -0.2, 0.1, 0.4, -1.0, 0.8]
    r = cohorts.mann_whitney(_groups(spark, x1, x0), "v", "g", buckets=3).first()
    u1, z, p = _brute_mann_whitney(x1, x0)
    assert (r.n1, r.n0) == (7, 9)
    assert r.u1 == pytest.approx(u1) and r.z == pytest.approx(z) and r.p_value == pytest.approx(p)


def test_resampling_intervals(spark):
    import random

    rng = random.Random(3)
    x1 = [rng.gauss(0.5, 1.0) for _ in range(300)]
    x0 = [rng.gauss(0.0, 1.0) for _ in range(400)]
    df = _groups(spark, x1, x0).repartition(4)
    b = cohorts.bootstrap_mean_difference(df, "v", "g").first()
    m1, m0 = sum(x1) / len(x1), sum(x0) / len(x0)
    v1 = sum((x - m1) ** 2 for x in x1) / (len(x1) - 1)
    v0 = sum((x - m0) ** 2 for x in x0) / (len(x0) - 1)
    se = math.sqrt(v1 / len(x1) + v0 / len(x0))
    assert b.diff == pytest.approx(m1 - m0)
    assert abs(b.lower - (b.diff - 1.96 * se)) < 0.25 * se
    assert abs(b.upper - (b.diff + 1.96 * se)) < 0.25 * se
    p = cohorts.permutation_test(df, "v", "g").first()
    assert p.observed == pytest.approx(m1 - m0) and p.p_value < 0.01
    same = _groups(spark, x0[:200], x0[200:])
    assert cohorts.permutation_test(same, "v", "g").first().p_value > 0.03


def test_linear_topics_ties_and_nulls(spark):
    weights = spark.createDataFrame(
        [("vote", "Politics", 1.0), ("goal", "Sports", 1.0), ("goal", "Sports", 1.0), ("app", "Technology", 2.0)],
        "token string, topic string, weight double",
    )
    df = spark.createDataFrame([(0, "vote goal"), (1, "nothing"), (2, None), (3, "App app vote")],
                               "id int, text string")
    out = {r.id: (r.predicted_topic, r.top_score) for r in classify_linear(df, "text", weights).collect()}
    assert out[0] == ("Politics", 1.0)
    assert out[1] == ("Politics", 0.0)
    assert out[2] == (None, None)
    assert out[3] == ("Technology", 4.0)
