"""Continued chats and shard deliveries, on rows made up for the tests."""

import random

import pytest
from pyspark.errors import PySparkException

from moodscope.operators.continuations import ends_of_chats
from moodscope.operators.deliveries import compare_after_each_delivery, record_delivery
from moodscope.operators.cohorts import cohens_d, welch_test


def test_chats_that_nothing_continues(spark):
    random.seed(6)
    said = [None, (None, None), ("user", None), (None, "user"), ("user", ""), ("a", "b"), ("", "ab")]
    chats = [(f"c{i}", [random.choice(said) for _ in range(random.randrange(4))]) for i in range(60)] + [("none", None)]
    chats += [("long", [said[5]] * 40), ("longer", [said[5]] * 41), ("again", [said[5]] * 41)]
    table = spark.createDataFrame(chats, "conversation_id string, conversation array<struct<role:string,content:string>>")
    copies = {}
    for name, messages in chats:
        if messages:
            copies.setdefault(tuple(messages), []).append(name)
    expected = set()
    for chat, names in copies.items():
        if not any(other[: len(chat)] == chat and other != chat for other in copies):
            expected.add((min(names), len(chat), len(names), sum(chat[: len(other)] == other and other != chat for other in copies)))
    assert {tuple(row) for row in ends_of_chats(table).collect()} == expected
    assert ends_of_chats(table.limit(0)).count() == 0


def test_deliveries_equal_a_test_over_all_rows(spark, tmp_path):
    random.seed(7)
    log, columns = f"{tmp_path}/log", "score double, flag boolean"
    files = [[(random.choice([None, random.random()]), random.choice([True, False, None])) for _ in range(size)] for size in (9, 0, 14, 6)]
    deliveries = [(1, "a", 0, files[0]), (2, "a", 1, files[1]), (3, "b", 0, files[2]), (3, "b", 0, files[2]), (4, "a", 0, files[3])]
    for number, source, shard, rows in deliveries:
        record_delivery(spark.createDataFrame(rows, columns), "score", "flag", log, number, source, shard)
    found = {row.delivery: row for row in compare_after_each_delivery(spark, log).collect()}
    assert [(row.delivery, row.source, row.shard) for row in sorted(found.values())] == [(1, "a", 0), (2, "a", 1), (3, "b", 0), (4, "a", 0)]
    for number, standing in {1: files[0], 2: files[0], 3: files[0] + files[2], 4: files[3] + files[2]}.items():
        rows = spark.createDataFrame(standing, columns)
        welch, effect = welch_test(rows, "score", "flag").first(), cohens_d(rows, "score", "flag").first()
        row = found[number]
        assert (row.n1, row.n0) == (welch.n1, welch.n0)
        assert (row.t, row.dof, row.p_value, row.cohens_d) == pytest.approx((welch.t, welch.dof, welch.p_value, effect.cohens_d))
    with pytest.raises(PySparkException):
        compare_after_each_delivery(spark, f"{tmp_path}/missing")
