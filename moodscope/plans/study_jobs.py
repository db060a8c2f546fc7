"""Follow-up studies of flagged and unflagged chats: whether the sentiment gap
depends on the counting unit, and how it relates to redaction, country, replies
and the place of the first flagged message.

Each job reads only the nested fields it needs, scores a text once and reduces
its rows with partial aggregation before the one shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodscope.functions import stats as S
from moodscope.functions.flags import any_true, conversation_flag
from moodscope.functions.sentiment import lexicon_values
from moodscope.functions.text import code_points, joined_text, utc_day
from moodscope.operators import cohorts
from moodscope.operators.corpus import filter_language, with_conversation_text
from moodscope.operators.deliveries import record_delivery
from moodscope.operators.moderation import verdict_rows
from moodscope.operators.regression import clustered_least_squares
from moodscope.operators.sentiment import MEASURES, LexiconAnalyser, analyse_texts, score_sentiment, word_influence
from moodscope.plans import common
from moodscope.sources.io import materialize, output_dir, write_corpus

SCORE = "sentiment_score"
MOMENTS = ("n1", "m1", "v1", "n0", "m0", "v0")


def _rate(flag: Column) -> Column:
    """Share of true among the known values of a flag, NULL if none is known."""
    return F.try_divide(F.count(F.when(flag, 1)), F.count(flag))


def _english_messages(spark: SparkSession, data_dir: str, fields) -> DataFrame:
    """Rows of ``fields(contents, roles, flags)``, an array of structs, for every
    English conversation of both exports."""
    parts = []
    for df, _ in common.sources(spark, data_dir):
        messages = F.col("conversation")
        rows = fields(messages.getField("content"), messages.getField("role"), F.col("openai_moderation").getField("flagged"))
        parts.append(df.where(F.col("language") == "English").select(F.inline(rows)))
    return reduce(DataFrame.unionByName, parts)


def study_by_counting_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's test and Cohen's d of English conversation sentiment, flagged against
    unflagged, with one case per verdict, per exported row and per conversation.

    A conversation that was exported repeatedly is judged by its longest
    versions: their highest score, and flagged if one of them is.
    """
    corpus = common.slim_corpus(spark, data_dir, text=True, english=True, message_count=True)
    scored = score_sentiment(corpus, "full_conversation_text", common.lexicon(spark, data_dir))
    scored = materialize(scored.select("conversation_id", "message_count", "openai_moderation", SCORE))
    rows = scored.select(SCORE, conversation_flag().alias("is_flagged"), "conversation_id",
                         F.coalesce("message_count", F.lit(0)).alias("size"))
    # Ordered so that the largest value decides: true, then unknown, then false.
    rank = F.when(F.col("is_flagged"), 2).when(F.col("is_flagged").isNull(), 1).otherwise(0)
    longest = rows.groupBy("conversation_id").agg(
        F.max(F.struct("size", SCORE))[SCORE].alias(SCORE),
        F.max(F.struct("size", rank.alias("rank")))["rank"].alias("rank"),
    ).withColumn("is_flagged", F.when(F.col("rank") != 1, F.col("rank") == 2))

    units = {"verdict": verdict_rows(scored, (SCORE,)), "row": rows, "conversation": longest}
    cases = [df.select(F.lit(unit).alias("unit"), SCORE, "is_flagged") for unit, df in units.items()]
    # A row without a score, so that a unit without cases keeps its row.
    cases += [spark.range(1).select(F.lit(unit).alias("unit"), F.lit(None).cast("double").alias(SCORE),
                                    F.lit(None).cast("boolean").alias("is_flagged")) for unit in units]
    moments = cohorts.two_group_moments(reduce(DataFrame.unionByName, cases), SCORE, "is_flagged", ["unit"])
    columns = [F.col(name) for name in MOMENTS]
    welch, cohen = S.welch(*columns), S.cohens_d(*columns)
    return moments.select(
        "unit", "n1", "n0", F.col("m1").alias("mean1"), F.col("m0").alias("mean0"),
        *[welch[name].alias(name) for name in ("t", "dof", "p_value")], cohen["cohens_d"].alias("cohens_d"),
    )


def redacted_sentiment_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rates in all languages and sentiment in English, redacted (1) against
    unredacted (0) conversations, with Welch's t-test."""
    corpus = common.slim_corpus(spark, data_dir, keep=("redacted", "language"), text=True)
    rows = corpus.select("redacted", conversation_flag().alias("flag"),
                         F.when(F.col("language") == "English", F.col("full_conversation_text")).alias("text"))
    scored = score_sentiment(rows, "text", common.lexicon(spark, data_dir))
    redacted, flag, score = F.col("redacted"), F.col("flag"), F.col(SCORE)
    moments = scored.agg(
        F.count(F.when(redacted, 1)).alias("conversations1"),
        F.count(F.when(~redacted, 1)).alias("conversations0"),
        _rate(F.when(redacted, flag)).alias("flag_rate1"),
        _rate(F.when(~redacted, flag)).alias("flag_rate0"),
        *S.group_moments(score, redacted, "1"),
        *S.group_moments(score, ~redacted, "0"),
    )
    welch = S.welch(*[F.col(name) for name in MOMENTS])
    return moments.select(
        "conversations1", "conversations0", "flag_rate1", "flag_rate0", "n1", "n0",
        F.col("m1").alias("mean1"), F.col("m0").alias("mean0"),
        *[welch[name].alias(name) for name in ("t", "dof", "p_value")],
    )


def country_flag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations, flag rate and mean English sentiment per country of the wide export."""
    rows = common.wide(spark, data_dir).select(
        "country",
        any_true(F.col("openai_moderation").getField("flagged")).alias("flag"),
        F.when(F.col("language") == "English", joined_text("conversation")).alias("text"),
    )
    return score_sentiment(rows, "text", common.lexicon(spark, data_dir)).groupBy("country").agg(
        F.count("*").alias("conversations"),
        _rate(F.col("flag")).alias("flag_rate"),
        F.count(SCORE).alias("scored"),
        F.avg(SCORE).alias("mean_sentiment"),
    )


def reply_to_flagged_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """How assistants answer flagged and clean prompts in English conversations:
    how often the reply is flagged too, its length and its sentiment."""

    def pairs(contents: Column, roles: Column, flags: Column) -> Column:
        return F.transform(contents, lambda _, i: F.struct(
            F.try_element_at(roles, i + 1).alias("asker"),
            F.try_element_at(roles, i + 2).alias("replier"),
            F.try_element_at(flags, i + 1).alias("prompt_flagged"),
            F.try_element_at(flags, i + 2).alias("reply_flagged"),
            F.try_element_at(contents, i + 2).alias("reply"),
        ))

    replies = _english_messages(spark, data_dir, pairs).where("asker = 'user' and replier = 'assistant'")
    return score_sentiment(replies, "reply", common.lexicon(spark, data_dir)).groupBy("prompt_flagged").agg(
        F.count("*").alias("replies"),
        _rate(F.col("reply_flagged")).alias("reply_flag_rate"),
        F.avg(code_points("reply")).alias("mean_characters"),
        F.count(SCORE).alias("scored"),
        F.avg(SCORE).alias("mean_sentiment"),
    )


def sentiment_around_first_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean message sentiment by distance from a conversation's first flagged message
    (negative before it) and by role, in English conversations."""

    def placed(contents: Column, roles: Column, flags: Column) -> Column:
        first = F.array_position(flags, F.lit(True)).cast("int") - 1
        return F.when(first >= 0, F.transform(contents, lambda content, i: F.struct(
            (i - first).alias("offset"), F.try_element_at(roles, i + 1).alias("role"), content.alias("content"),
        )))

    messages = _english_messages(spark, data_dir, placed)
    return score_sentiment(messages, "content", common.lexicon(spark, data_dir)).groupBy("offset", "role").agg(
        F.count("*").alias("messages"), F.count(SCORE).alias("scored"), F.avg(SCORE).alias("mean_sentiment")
    )


def clustered_flag_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment gap of flagged conversations in the wide export, adjusted for text length, with standard
    errors that allow for clients who send many conversations."""
    english = common.wide(spark, data_dir).where(F.col("language") == "English").select(
        "client_hash", conversation_flag().alias("flag"), joined_text("conversation").alias("text"))
    scored = score_sentiment(english.where("flag is not null and text != ''"), "text", common.lexicon(spark, data_dir))
    terms = {"intercept": F.lit(1), "flagged": F.col("flag").cast("int"), "log_characters": F.log(code_points("text"))}
    return clustered_least_squares(scored, SCORE, terms, "client_hash").withColumnRenamed("clusters", "clients")


def deliver_shard(shard_rows: DataFrame, lexicon: DataFrame, log: str, delivery: int, source: str, shard: int) -> None:
    """Score one shard of either export and record what its English verdict rows add to the study.

    ``operators.deliveries.compare_after_each_delivery`` reads the log.
    """
    scored = score_sentiment(with_conversation_text(filter_language(shard_rows)), "full_conversation_text", lexicon)
    record_delivery(verdict_rows(scored, (SCORE,)), SCORE, "is_flagged", log, delivery, source, shard)


def compare_measures(spark: SparkSession, data_dir: str, analyser, path: str) -> DataFrame:
    """Flagged against unflagged verdict rows by each value that a sentiment analyser gives a conversation.

    The scored English conversations are written to ``path`` first, over any earlier output.
    """
    corpus = with_conversation_text(filter_language(common.corpus(spark, data_dir)))
    write_corpus(analyse_texts(corpus, "full_conversation_text", analyser), path)
    columns = []
    for name in MEASURES:
        both = S.group_moments(F.col(name), F.col("is_flagged"), "1") + S.group_moments(F.col(name), ~F.col("is_flagged"), "0")
        columns.append(F.struct(F.lit(name).alias("measure"), *[moment.alias(key) for moment, key in zip(both, MOMENTS)]))
    moments = verdict_rows(spark.read.parquet(path), MEASURES).agg(F.array(*columns).alias("rows")).select(F.inline("rows"))
    welch, cohen = S.welch(*map(F.col, MOMENTS)), S.cohens_d(*map(F.col, MOMENTS))
    return moments.select("measure", "n1", "n0", F.col("m1").alias("mean1"), F.col("m0").alias("mean0"),
                          *[welch[name].alias(name) for name in ("t", "dof", "p_value")], cohen["cohens_d"].alias("cohens_d"))


def study_with_own_analyser(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison with an analyser of one's own; here it is one that weighs words by the lexicon."""
    analyser = LexiconAnalyser(lexicon_values(common.lexicon(spark, data_dir)))
    return compare_measures(spark, data_dir, analyser, output_dir(spark, data_dir, "own_analyser/scored_conversations"))


def lexicon_word_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment gap of flagged English conversations, and what it would be without each lexicon word.

    Texts are read once: each names its lexicon words and how its score would change without them.
    """
    words = common.lexicon(spark, data_dir)
    corpus = common.slim_corpus(spark, data_dir, text=True, english=True).select("full_conversation_text", conversation_flag().alias("flag"))
    rows = word_influence(corpus.where("flag is not null"), "full_conversation_text", words)
    rows = materialize(rows.where(f"{SCORE} is not null").select("flag", SCORE, "words"))

    flag, score = F.col("flag"), F.col(SCORE)
    groups = rows.agg(F.count(F.when(flag, 1)).alias("n1"), F.count(F.when(~flag, 1)).alias("n0"),
                      (F.avg(F.when(flag, score)) - F.avg(F.when(~flag, score))).alias("gap")).first()
    found = rows.select("flag", F.inline("words")).groupBy("token").agg(
        F.count("*").alias("conversations"), F.count(F.when(flag, 1)).alias("flagged_conversations"),
        F.sum(F.when(flag, F.col("change"))).alias("change1"), F.sum(F.when(~flag, F.col("change"))).alias("change0"))
    gap = F.lit(groups.gap).cast("double")
    change = [F.coalesce(F.try_divide(f"change{group}", F.lit(groups[f"n{group}"])), F.lit(0.0)) for group in "10"]
    return words.select("token").distinct().join(found, "token", "left").select(
        "token", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("conversations", "flagged_conversations")],
        gap.alias("gap"), (gap + change[0] - change[1]).alias("gap_without"))


def _with_next(chats: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the client's next chat.

    Chats are ordered within each day of a client. Only the first chat of each day is
    needed to go on from the last one of an earlier day, so a client with very many chats is not sorted in one task.
    """
    order = ["start", "conversation_hash"]
    chats = chats.withColumns({"day": utc_day("start"), "this": F.struct(*columns)})
    firsts = chats.groupBy("client_hash", "day").agg(F.min_by("this", F.struct(*order)).alias("first"))
    later = firsts.select("client_hash", "day", F.lead("first").over(Window.partitionBy("client_hash").orderBy("day")).alias("later"))
    following = F.lead("this").over(Window.partitionBy("client_hash", "day").orderBy(*order))
    placed = chats.withColumn("following", following).join(later, ["client_hash", "day"])
    return placed.withColumn("next", F.coalesce("following", "later")).drop("following", "later", "this", "day")


def next_chat_after_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rate and sentiment of clients' next conversations, after flagged and other ones, beside the clients' usual rate."""
    rows = common.wide(spark, data_dir).where("client_hash is not null and conversation_hash is not null").select(
        "client_hash", "conversation_hash", "created_at", conversation_flag().alias("flag"),
        F.when(F.col("language") == "English", joined_text("conversation")).alias("text"))
    # Ordered so that the largest value decides: true, then unknown, then false.
    rank = F.when(F.col("flag"), 2).when(F.col("flag").isNull(), 1).otherwise(0)
    chats = score_sentiment(rows, "text", common.lexicon(spark, data_dir)).groupBy("client_hash", "conversation_hash").agg(
        F.min("created_at").alias("start"), F.max(rank).alias("rank"), F.max(SCORE).alias("score"))
    chats = materialize(chats.withColumn("flag", F.when(F.col("rank") != 1, F.col("rank") == 2)))
    usual = chats.groupBy("client_hash").agg(F.count("flag").alias("known"), F.count_if("flag").alias("flagged"))
    pairs = _with_next(chats, ["flag", "score"]).where("next is not null").join(usual, "client_hash")
    others = F.try_divide(F.col("flagged") - F.coalesce(F.col("flag").cast("int"), F.lit(0)), F.col("known") - F.col("flag").isNotNull().cast("int"))
    return pairs.groupBy(F.col("flag").alias("flagged")).agg(
        F.count("*").alias("pairs"), _rate(F.col("next.flag")).alias("next_flag_rate"),
        F.avg(F.when(F.col("next.flag").isNotNull(), others)).alias("usual_flag_rate"),
        F.count("next.score").alias("scored"), F.avg("next.score").alias("next_sentiment"))
