"""Tick table, idle rule and quiet spells."""

import pytest

from helpers import posts
from tagwave.operators import monitor


def _ticks(spark, pattern):
    return spark.createDataFrame([(1000 + 5 * i, ch == "E", 0 if ch == "E" else 1)
                                  for i, ch in enumerate(pattern)],
                                 "window_end long, is_empty boolean, n_tags long")


@pytest.mark.parametrize("pattern,first", [("EEEE", None), ("EEEEN", 5), ("EEENNN", None),
                                           ("ENENENEN", 8), ("NNNNEEEEEE", 9)])
def test_idle_rule(spark, pattern, first):
    flags = monitor.idle_trip(_ticks(spark, pattern)).orderBy("window_end").collect()
    tripped = [i + 1 for i, r in enumerate(flags) if r.tripped]
    assert (tripped[0] if tripped else None) == first
    if tripped:
        assert tripped == list(range(first, len(pattern) + 1))


def test_prefix_sum_across_blocks(spark):
    df = spark.createDataFrame([(i * 7, 1) for i in range(50)], "t long, v long")
    got = monitor.prefix_sum(df, "t", "v", "s", inclusive=False, block=30).orderBy("t").collect()
    assert [r.s for r in got] == list(range(50))


def test_quiet_spells(spark):
    runs = monitor.idle_periods(_ticks(spark, "NEENNEEEN")).orderBy("first_tick").collect()
    assert [(r.first_tick, r.last_tick, r.n_ticks) for r in runs] == [(1005, 1010, 2), (1025, 1035, 3)]


def test_window_ticks_cover_gaps(spark):
    df = posts(spark, [(0, "en", "#a"), (3, "en", "no tag"), (200, "en", "#b")])
    ticks = monitor.window_ticks(df).orderBy("window_end").collect()
    ends = [r.window_end - 1704067200 for r in ticks]
    assert ends == list(range(5, 261, 5))
    empty = [r.window_end - 1704067200 for r in ticks if r.is_empty]
    assert empty == list(range(65, 201, 5))


def test_running_max_across_blocks(spark):
    values = [5, 3, 9, 1, 7, 12, 2, 8]
    df = spark.createDataFrame([(i * 11, v) for i, v in enumerate(values)], "t long, v long")
    got = monitor.running_total(df, "t", "v", "m", how="max", inclusive=False, block=25)
    got = [r.m for r in got.orderBy("t").collect()]
    assert got == [None] + [max(values[:i]) for i in range(1, len(values))]
