"""Run one job over a folder of Parquet tables and print its result.

    python -m moodscope welch_test_verdicts /data/chat --rows 20
    python -m moodscope --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from moodscope.plans import (
    audit_jobs,
    corpus_jobs,
    learn_jobs,
    lexicon_jobs,
    moderation_jobs,
    sentiment_jobs,
    topic_jobs,
    version_jobs,
)

MODULES = (corpus_jobs, sentiment_jobs, moderation_jobs, lexicon_jobs, topic_jobs, learn_jobs, audit_jobs,
           version_jobs)


def jobs() -> dict:
    """Public functions of the job modules that take (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="moodscope")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    spark = (
        SparkSession.builder.appName(f"moodscope-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    available[args.job](spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
