"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime
import math
import os

import duckdb

TABLES = ("chat_wide", "chat_canon", "sentiment_lexicon", "sentiment_modifiers", "topic_weights",
          "topic_samples", "conversations", "documents", "labels")


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        # DuckDB returns zone-aware UTC values; Spark returns naive ones in the session zone (UTC in tests).
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) for x in row)


def assert_same_rows(df, data_dir, sql):
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    exp = [tuple(_norm(v) for v in row) for row in expected]
    assert sorted(got, key=_key) == sorted(exp, key=_key)
