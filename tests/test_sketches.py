"""Approximate queries stay within their stated error against exact counts."""

from collections import defaultdict

import pytest

from helpers import data_dir, posts
from tagwave.operators import counts, monitor, sketches
from tagwave.sources.tables import read_tweets


@pytest.fixture(scope="module")
def tweets(spark):
    return read_tweets(spark, data_dir("odd"))


def _exact(df, group):
    by = defaultdict(dict)
    for r in df.collect():
        by[(r.window_end, *[r[g] for g in group])][r.tag] = r.cnt
    return by


def _check_heavy_hitters(approx, exact, group, k, error):
    listed = defaultdict(list)
    for r in approx.collect():
        listed[(r.window_end, *[r[g] for g in group])].append(r)
    assert set(listed) == set(exact)
    for key, tags in exact.items():
        n = sum(tags.values())
        e = n * error
        ranked = sorted(tags.values(), reverse=True)
        c10 = ranked[k - 1] if len(ranked) >= k else 0
        rows = sorted(listed[key], key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, min(k, len(tags)) + 1))
        names = {r.tag for r in rows}
        for r in rows:
            c = tags[r.tag]
            assert c <= r.est_cnt <= c + e
            assert c >= c10 - e
        for tag, c in tags.items():
            if c > c10 + e:
                assert tag in names


@pytest.mark.parametrize("error", [0.01, 0.001])
def test_heavy_hitters_global(tweets, error):
    exact = _exact(counts.tag_counts(tweets), [])
    approx = sketches.heavy_hitters(tweets, k=10, error=error)
    _check_heavy_hitters(approx, exact, [], 10, error)


def test_heavy_hitters_by_lang(tweets):
    exact = _exact(counts.lang_tag_counts(tweets), ["lang"])
    approx = sketches.heavy_hitters(tweets, group=["lang"], k=10, error=0.01)
    _check_heavy_hitters(approx, exact, ["lang"], 10, 0.01)


def test_heavy_hitters_of_more_tags_than_a_sketch_holds(spark):
    """A few thousand tags with a long tail, spread over the panes of some windows."""
    rows = [(i % 50, "en", " ".join([f"#t{i}"] * (3000 // (i + 1) + 1))) for i in range(3000)]
    frame = posts(spark, rows)
    exact = _exact(counts.tag_counts(frame), [])
    _check_heavy_hitters(sketches.heavy_hitters(frame, k=10, error=0.01), exact, [], 10, 0.01)


def test_distinct_tags_error(tweets):
    exact = {r.window_end: r.n_distinct_tags
             for r in monitor.tick_summary(tweets, counts.tag_counts(tweets)).collect()}
    approx = {r.window_end: r.est_distinct
              for r in sketches.distinct_tags(tweets, monitor.tick_range(tweets)).collect()}
    assert set(approx) == set(exact)
    for end, n in exact.items():
        assert abs(approx[end] - n) <= 0.05 * n + 1


def test_count_min_bounds(tweets):
    exact = _exact(counts.tag_counts(tweets), [])
    approx = _exact(sketches.count_min_counts(tweets).withColumnRenamed("est_cnt", "cnt"), [])
    assert set(approx) == set(exact)
    for key, tags in exact.items():
        assert set(approx[key]) == set(tags)
        n = sum(tags.values())
        within = sum(1 for t, c in tags.items() if c <= approx[key][t] <= c + 0.002 * n)
        assert all(approx[key][t] >= c for t, c in tags.items())
        assert within >= 0.99 * len(tags)


def test_count_min_shape():
    depth, width = sketches.count_min_shape(0.002, 1e-6)
    assert depth >= 1 and (1 / (width * 0.002)) ** depth <= 1e-6 * (1 + 1e-9)


def test_heavy_hitters_count_no_tag_exactly(tweets):
    """Tags are only ever grouped inside sketches of a fixed size."""
    plan = sketches.heavy_hitters(tweets)._jdf.queryExecution().optimizedPlan().toString()
    assert all("tag#" not in line.split("], [")[0] for line in plan.splitlines() if "Aggregate [" in line)
