"""Phrase sentiment and topics by prompts, on texts made up for the tests, against brute force."""

import math
import random
import re

import numpy as np
import pytest

from moodscope.operators.phrases import modifier_phrases, score_phrases
from moodscope.operators.topics import LinearTextModel, classify_topics, classify_whole_texts
from moodscope.plans import sentiment_jobs, topic_jobs


def normal(total):
    return total / math.sqrt(total * total + 15)


def test_longest_phrase_wins_and_uses_up_its_words(spark):
    words = spark.createDataFrame([("good", 2.0), ("bad", -1.0), ("a", 0.5)], "token string, valence double")
    random.seed(4)
    table = {" ".join(random.choices("abc", k=random.randint(1, 4))): random.randint(-3, 3) / 2 for _ in range(25)}
    phrases = spark.createDataFrame([*table.items(), ("a b", None), (None, 1.0)], "phrase string, valence double")
    texts = [None, "", "...", "A, b!\nc", *(" ".join(random.choices("abc", k=12)) for _ in range(40))]

    def brute(text):
        found, left, total, count = re.findall("[a-z]+", text.lower()), 0, 0.0, 0
        while left < len(found):
            ends = [end for end in range(len(found), left, -1) if " ".join(found[left:end]) in table]
            count += bool(ends)
            total += table[" ".join(found[left : ends[0]])] if ends else 0.5 * (found[left] == "a")
            left = ends[0] if ends else left + 1
        return count, pytest.approx(normal(total))

    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "id int, text string")
    found = {row.id: (row.phrases, row.sentiment_score) for row in score_phrases(rows, "text", words, phrases).collect()}
    assert found.pop(0) == (None, None) and found.pop(1) == (0, None)
    assert found == {i: brute(text) for i, text in enumerate(texts) if text}
    with pytest.raises(ValueError, match="more than 3 rows"):
        score_phrases(rows, "text", words, phrases, max_phrases=3)


def test_phrases_of_modifiers(spark):
    words = spark.createDataFrame([("good", 2.0), ("bad", -1.0)], "token string, valence double")
    modifiers = spark.createDataFrame([("very", "booster", 0.5), ("not", "negator", -0.5), ("but", "contrast", 1.5)],
                                      "token string, kind string, weight double")
    assert {tuple(row) for row in modifier_phrases(words, modifiers).collect()} == {
        ("very good", 2.5), ("very bad", -1.5), ("not good", -1.0), ("not bad", 0.5), ("not very good", -1.25), ("not very bad", 0.75)}
    assert modifier_phrases(words, modifiers.where("kind = 'contrast'")).count() == 0


def test_conversations_without_phrases_keep_their_score(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = sentiment_jobs.phrase_sentiment(spark, folder).collect()
    plain = sentiment_jobs.score_conversations(spark, folder).collect()
    assert sorted(row.conversation_id for row in found) == sorted(row.conversation_id for row in plain)
    scores = {(row.conversation_id, row.sentiment_score) for row in plain}
    assert all((row.conversation_id, row.sentiment_score) in scores for row in found if row.phrases == 0)
    assert any(row.phrases for row in found)


def test_whole_texts_are_scored_in_weighted_pieces(spark):
    # The class-1 logit is the share of x, so pieces of 4, 4 and 1 words score apart.
    def scorer(prompts):
        heads = [prompt.rpartition(" This text is about ")[0].split() for prompt in prompts]
        assert max(map(len, heads)) <= 4
        wanted = [prompt.endswith("Sports.") for prompt in prompts]
        return np.array([[0.0, words.count("x") / len(words) * want] for words, want in zip(heads, wanted)])

    rows = [(0, None), (1, ""), (2, "Y y, y"), (3, "x X x x\ny y y y x")]
    texts = spark.createDataFrame(rows, "id int, text string")
    found = {row.id: tuple(row)[2:] for row in classify_whole_texts(texts, "text", scorer, piece_words=4, batch_size=5).collect()}
    sure = 1 / (1 + math.exp(-1))
    assert found == {0: (None, None, None), 1: (0, "Politics", 0.5), 2: (1, "Politics", 0.5),
                     3: (3, "Sports", pytest.approx((5 * sure + 4 * 0.5) / 9))}
    with pytest.raises(Exception, match="two outputs"):
        classify_whole_texts(texts, "text", lambda prompts: np.zeros((len(prompts), 6))).collect()


def test_whole_conversations_match_plain_python(spark, data_root):
    folder = f"{data_root}/sf0.01"
    model = LinearTextModel.from_table(spark.read.parquet(f"{folder}/topic_weights.parquet"), topic_jobs.PROMPT_TOPICS)
    expected = []
    for name, key in (("chat_wide", "conversation_hash"), ("chat_canon", "conversation_id")):
        for row in spark.read.parquet(f"{folder}/{name}.parquet").where("language = 'English'").collect():
            words = [word for message in row.conversation or [] if message for word in re.findall("[a-z]+", (message.content or "").lower())]
            pieces = [words[i : i + 350] for i in range(0, len(words), 350)]
            scores = sum(len(piece) / (1 + np.exp(-model([" ".join(piece)])[0] / len(piece))) for piece in pieces) / len(words) if words else np.full(6, 0.5)
            top = next(i for i in range(6) if scores[i] >= max(scores) - 1e-9)
            expected.append((row[key], len(pieces), topic_jobs.PROMPT_TOPICS[top], round(float(max(scores)), 9)))
    found = topic_jobs.prompt_topics_whole_conversations(spark, folder).collect()
    assert sorted((*tuple(row)[:3], round(row.top_score, 9)) for row in found) == sorted(expected)


def test_topics_of_a_model(spark):
    texts = spark.createDataFrame([(0, None), (1, "b"), (2, "a"), (3, "")], "id int, text string")

    def model(batch):
        return np.array([[0.0, text == "b", text == "b"] for text in batch], dtype=float)

    found = {row.id: row.predicted_topic for row in classify_topics(texts, "text", model, topics=("one", "two", "three")).collect()}
    assert found == {0: None, 1: "two", 2: "one", 3: "one"}
    with pytest.raises(Exception, match="3 outputs for 2 topics"):
        classify_topics(texts, "text", model, topics=("one", "two")).collect()
