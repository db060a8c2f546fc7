"""Vocabulary jobs against counts made in plain Python."""

import math
import re
from collections import Counter
from itertools import zip_longest

import pytest

from moodscope.plans import lexicon_jobs


@pytest.fixture(scope="module")
def chats(spark, sf001):
    """Language, message texts and verdict flags of every row of both exports."""
    columns = ["language", "conversation.content", "openai_moderation.flagged"]
    return [row for name in ("chat_wide", "chat_canon") for row in spark.read.parquet(f"{sf001}/{name}.parquet").select(*columns).collect()]


@pytest.fixture(scope="module")
def lexicon(spark, sf001):
    return {row.token for row in spark.read.parquet(f"{sf001}/sentiment_lexicon.parquet").collect()}


def words(text):
    return re.findall("[a-z]+", (text or "").lower())


def test_coverage_counts_every_occurrence(spark, sf001, chats, lexicon):
    tokens, known = Counter(), Counter()
    for chat in chats:
        found = [word for text in chat.content or [] for word in words(text)]
        tokens[chat.language] += len(found)
        known[chat.language] += sum(word in lexicon for word in found)
    rows = lexicon_jobs.lexicon_coverage(spark, sf001).collect()
    assert {row.language: (row.tokens, row.lexicon_tokens) for row in rows} == {k: (tokens[k], known[k]) for k in tokens}


def test_log_odds_of_words_in_flagged_messages(spark, sf001, chats, lexicon):
    counts = {True: Counter(), False: Counter()}
    for chat in chats:
        for text, flagged in zip_longest(chat.content or [], (chat.flagged or [])[: len(chat.content or [])]):
            if flagged is not None:
                counts[flagged].update(word for word in words(text) if word in lexicon)
    sizes = {flag: found.total() + len(lexicon) for flag, found in counts.items()}
    rows = lexicon_jobs.token_log_odds_flagged(spark, sf001).collect()
    assert {row.token for row in rows} == lexicon
    for row in rows:
        shares = [(counts[flag][row.token] + 1) / sizes[flag] for flag in (True, False)]
        assert row.log_odds == pytest.approx(math.log(shares[0] / shares[1]))
    top = lexicon_jobs.top_lexicon_tokens_flagged(spark, sf001).collect()
    expected = sorted(counts[True].items(), key=lambda pair: (-pair[1], pair[0]))[:20]
    assert [(row.token, row.occurrences) for row in sorted(top, key=lambda row: row.rank)] == expected
