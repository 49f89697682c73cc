"""Stored table folders and builders of small post tables for tests."""

import datetime as dt
import os

from tagwave.sources.tables import TWEETS_SCHEMA

BASE = 1704067200  # 2024-01-01 00:00:00 UTC


def data_dir(name: str) -> str:
    """A table folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(BASE + seconds, tz=dt.timezone.utc)


def posts(spark, rows):
    """rows: (seconds, lang, text) or (tweet_id, seconds, lang, text) tuples."""
    data = []
    for i, r in enumerate(rows):
        if len(r) == 3:
            tid, (sec, lang, text) = i + 1, r
        else:
            tid, sec, lang, text = r
        data.append((tid, at(sec), at(sec), 7, lang, text, None))
    return spark.createDataFrame(data, TWEETS_SCHEMA)


def rel(window_end: int) -> int:
    return window_end - BASE
