"""The study on cleaned data against plain Python, and its tests against enumeration and simulation."""

import math
import re
import statistics
from collections import defaultdict
from functools import cache
from itertools import permutations

import numpy as np
import pytest

from moodscope.functions import stats
from moodscope.operators.permutation import joint_permutation_test
from moodscope.plans import cleaned_jobs, sentiment_jobs, study_jobs
from moodscope.schema import CATEGORIES, column_name
from moodscope.sources.io import output_dir


def any_true(flags):
    if flags is None:
        return None
    return True if True in flags else None if None in flags else False


def normal(total):
    total = round(total, 9)
    return total / math.sqrt(total * total + 15)


def test_own_analyser_and_word_influence(spark, data_root):
    folder = f"{data_root}/odd"
    lexicon = {row.token: row.valence for row in spark.read.parquet(f"{folder}/sentiment_lexicon.parquet").collect()}
    rows = []
    for name in ("chat_wide", "chat_canon"):
        for row in spark.read.parquet(f"{folder}/{name}.parquet").where("language = 'English'").collect():
            text = " ".join(m.content for m in row.conversation or [] if m and m.content is not None)
            rows.append((text, re.findall("[a-z]+", text.lower()), None if row.openai_moderation is None else [v and v.flagged for v in row.openai_moderation]))

    found = {row.measure: row for row in study_jobs.study_with_own_analyser(spark, folder).collect()}
    for place, measure in enumerate(("neg", "neu", "pos", "compound")):
        groups = {True: [], False: [], None: []}
        for text, words, flags in rows:
            valences = [lexicon.get(word, 0) for word in words]
            sides = [sum(1 - v for v in valences if v < 0), valences.count(0), sum(v + 1 for v in valences if v > 0)]
            for flag in flags or [] if text else []:
                groups[flag].append(normal(math.fsum(valences)) if place == 3 else sides[place] / (sum(sides) or 1))
        row = found[measure]
        assert (row.n1, row.n0) == (len(groups[True]), len(groups[False]))
        assert (row.mean1, row.mean0) == pytest.approx((statistics.fmean(groups[True]), statistics.fmean(groups[False])))
    welch, effect = sentiment_jobs.welch_test_verdicts(spark, folder).first(), sentiment_jobs.cohens_d_verdicts(spark, folder).first()
    assert (found["compound"].t, found["compound"].p_value, found["compound"].cohens_d) == pytest.approx((welch.t, welch.p_value, effect.cohens_d))

    def gap(without=None):
        groups = {True: [], False: [], None: []}
        for text, words, flags in rows:
            if text:
                groups[any_true(flags)].append(normal(math.fsum(lexicon.get(word, 0) for word in words if word != without)))
        return statistics.fmean(groups[True]) - statistics.fmean(groups[False])

    influence = {row.token: tuple(row)[1:] for row in study_jobs.lexicon_word_influence(spark, folder).collect()}
    assert influence.keys() == lexicon.keys()
    for token in sorted(lexicon)[::6]:
        having = [any_true(flags) for text, words, flags in rows if token in words and any_true(flags) is not None]
        assert influence[token] == (len(having), sum(having), pytest.approx(gap()), pytest.approx(gap(token)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_next_chats(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    lexicon = {row.token: row.valence for row in spark.read.parquet(f"{folder}/sentiment_lexicon.parquet").collect()}
    chats = defaultdict(list)
    for row in spark.read.parquet(f"{folder}/chat_wide.parquet").where("client_hash is not null").collect():
        text = " ".join(m.content for m in row.conversation or [] if m and m.content is not None) if row.language == "English" else ""
        score = normal(math.fsum(lexicon.get(word, 0) for word in re.findall("[a-z]+", text.lower()))) if text else None
        flag = any_true(None if row.openai_moderation is None else [v and v.flagged for v in row.openai_moderation])
        chats[row.client_hash, row.conversation_hash].append((row.created_at, flag, score))
    clients = defaultdict(list)
    for (client, conv), rows in chats.items():
        score = max((row[2] for row in rows if row[2] is not None), default=None)
        clients[client].append((min(row[0] for row in rows), conv, any_true([row[1] for row in rows]), score))
    pairs = defaultdict(list)
    for several in clients.values():
        several.sort()
        for i, (chat, after) in enumerate(zip(several, several[1:])):
            others = [other[2] for j, other in enumerate(several) if j != i and other[2] is not None]
            pairs[chat[2]].append((after[2], sum(others) / len(others) if others else None, after[3]))

    def mean(values):
        return pytest.approx(statistics.fmean(values)) if values else None

    expected = {}
    for flag, several in pairs.items():
        scores = [score for *_, score in several if score is not None]
        expected[flag] = (len(several), mean([f for f, *_ in several if f is not None]), mean([u for f, u, _ in several if f is not None]), len(scores), mean(scores))
    assert {row.flagged: tuple(row)[1:] for row in study_jobs.next_chat_after_flag(spark, folder).collect()} == expected


def plain_cases(spark, folder):
    """``{id: (score, flags)}`` of the longest versions of each English conversation."""
    lexicon = {row.token: row.valence for row in spark.read.parquet(f"{folder}/sentiment_lexicon.parquet").collect()}
    versions = defaultdict(list)
    for name, key in (("chat_wide", "conversation_hash"), ("chat_canon", "conversation_id")):
        for row in spark.read.parquet(f"{folder}/{name}.parquet").collect():
            if (row.language or "").strip().lower() != "english":
                continue
            text = " ".join(m.content for m in row.conversation or [] if m and m.content is not None)
            total = round(math.fsum(lexicon.get(word, 0) for word in re.findall("[a-z]+", text.lower())), 9)
            score = total / math.sqrt(total * total + 15) if text else None
            verdicts = row.openai_moderation
            flags = [any_true(verdicts and [v and v.flagged for v in verdicts] if verdicts else verdicts)]
            flags += [any_true([v and v.categories and v.categories[c] for v in verdicts] if verdicts is not None else None) for c in CATEGORIES]
            versions[row[key]].append((len(row.conversation or []), score, flags))
    cases = {}
    for conv, rows in versions.items():
        longest = [row for row in rows if row[0] == max(size for size, *_ in rows)]
        flags = [any_true(several) for several in zip(*[row[2] for row in longest])]
        cases[conv] = max((row[1] for row in longest if row[1] is not None), default=None), flags
    return cases


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cleaned_study(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    cases = plain_cases(spark, folder)
    found = cleaned_jobs.cleaned_sentiment_study(spark, folder).collect()
    raw = {row.category: row.avg_sentiment for row in sentiment_jobs.category_sentiment_report(spark, folder).collect()}
    conditions = {column_name(c): lambda flags, i=i: flags[i + 1] for i, c in enumerate(CATEGORIES)}
    conditions |= {"All Conversations": lambda flags: True, "Toxic Conversations": lambda flags: flags[0],
                   "Non-Toxic Conversations": lambda flags: flags[0] is False}
    expected = {}
    for name, condition in conditions.items():
        cohort = [score for score, flags in cases.values() if condition(flags)]
        scores = [score for score in cohort if score is not None]
        expected[name] = len(cohort), pytest.approx(statistics.fmean(scores)) if scores else None, pytest.approx(raw[name])
    assert {row.category: tuple(row)[1:] for row in found} == expected
    written = spark.read.parquet(f"{output_dir(spark, folder, 'cleaned_study')}/cases")
    assert written.count() == len(cases)

    for row in cleaned_jobs.effect_size_intervals(spark, folder).collect():
        place = 0 if row.category == "flagged" else [column_name(c) for c in CATEGORIES].index(row.category) + 1
        one, zero = ([score for score, flags in cases.values() if score is not None and flags[place] is value] for value in (True, False))
        assert (row.n1, row.n0) == (len(one), len(zero))
        if min(len(one), len(zero)) < 2:
            assert (row.cohens_d, row.lower, row.upper) == (None,) * 3
        else:
            pooled = math.sqrt(((len(one) - 1) * statistics.variance(one) + (len(zero) - 1) * statistics.variance(zero)) / (len(one) + len(zero) - 2))
            assert row.cohens_d == pytest.approx((statistics.fmean(one) - statistics.fmean(zero)) / pooled)
            assert row.lower < row.cohens_d < row.upper


def test_noncentral_t():
    # The 97.5 % point of Student's t, and exact values: the sign depends on the normal part alone.
    for dof, x in ((2, 4.30265), (10, 2.22814), (1000, 1.96234), (10**7, 1.95996)):
        assert stats.noncentral_t_exceeds(x, 0, dof) == pytest.approx(0.025, abs=1e-6)
        assert stats.noncentral_t_exceeds(0, 1, dof) == pytest.approx(0.841345, abs=1e-6)
    random = np.random.default_rng(1)
    draws = (random.normal(size=400_000) + 2.5) / np.sqrt(random.chisquare(6, size=400_000) / 6)
    assert stats.noncentral_t_exceeds(3.0, 2.5, 6) == pytest.approx(np.mean(draws > 3.0), abs=0.004)
    for x, dof in ((0.7, 5), (-30.0, 12), (80.0, 300)):
        for p in (0.025, 0.975):
            found = stats.noncentrality_at(x, dof, p)
            assert stats.noncentral_t_exceeds(x, found, dof) == pytest.approx(p, abs=1e-7)
            assert stats.noncentrality_at(-x, dof, 1 - p) == pytest.approx(-found)


def largest(values, flags):
    """Standardised difference per flag column, NaN if there is none."""
    found = []
    for flag in zip(*flags):
        one, zero = ([v for v, f in zip(values, flag) if f is side] for side in (True, False))
        spread = statistics.stdev(one + zero) if len(one + zero) > 1 else 0
        found.append((statistics.fmean(one) - statistics.fmean(zero)) / (spread * math.sqrt(1 / len(one) + 1 / len(zero))) if one and zero and spread else math.nan)
    return found


@cache
def all_deals(values, flags):
    """The largest difference over the first three flags in every possible deal."""
    return np.array([np.nanmax(np.abs(largest(deal, flags)[:3])) for deal in permutations(values)])


@pytest.mark.parametrize("block", [3, 100])
def test_joint_test_equals_all_deals_of_eight_cases(spark, block):
    values = [0.9, 0.8, 0.1, -0.2, 0.4, 0.0, -0.7, 0.3]
    flags = [(True, True, None, True), (True, False, True, True), (False, True, True, True), (False, False, False, True),
             (True, None, False, True), (False, True, False, True), (False, False, True, True), (False, False, None, True)]
    table = spark.createDataFrame([(v, *f) for v, f in zip(values, flags)] + [(None, True, True, True, True)], "v double, a boolean, b boolean, c boolean, d boolean")
    found = joint_permutation_test(table, "v", ["a", "b", "c", "d"], block_cases=block).collect()
    observed = largest(values, flags)
    deals = all_deals(tuple(values), tuple(flags))
    for row, z in zip(found, observed):
        if math.isnan(z):
            assert (row.z, row.adjusted_p) == (None, None)
        else:
            assert row.z == pytest.approx(z)
            assert row.adjusted_p == pytest.approx(np.mean(deals >= abs(z) - 1e-9), abs=0.02)
    assert [(row.n1, row.n0) for row in found] == [(3, 5), (3, 4), (3, 3), (8, 0)]
    assert {tuple(row)[1:] for row in joint_permutation_test(table.limit(0), "v", ["a", "b"]).collect()} == {(0, 0, None, None)}
