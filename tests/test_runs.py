"""Live board runs: a plain statement of the rules on made-up posts, restarts, and the service itself."""

import json
import random
import tempfile
import threading
import time
from collections import Counter

from helpers import BASE, posts
from tagwave.__main__ import main
from tagwave.streaming import runs
from tagwave.streaming.source import read_post_stream

REPLAY = {"availableNow": True}


def by_the_rules(rows):
    """rows: (second, lang, tags). One list entry per tick: end, run, stopped, global counts, counts per language."""
    first = int(rows[0][0]) // 5 * 5 + 5
    last = int(rows[-1][0]) // 5 * 5 + 60
    run, since, empties, ticks = 1, 0, 0, []
    for end in range(first, last + 5, 5):
        inside = [(lang, tag) for second, lang, tags in rows if max(end - 60, since) <= second < end for tag in tags]
        if empties >= 4:
            ticks.append((end, run, True, None, None))
            run, since, empties = run + 1, end, 0
            continue
        empties += not inside
        ticks.append((end, run, False, Counter(tag for _, tag in inside), Counter(inside)))
    return ticks


def test_runs_follow_the_rules_across_restarts(spark):
    rng = random.Random(8)
    seconds = sorted(rng.sample(range(0, 400), 30) + rng.sample(range(700, 900), 8) + [1100.5])
    rows = [(s, rng.choice(["en", "es", None]), [f"#t{rng.randint(0, 3)}" for _ in range(rng.choice([0, 0, 1, 2]))]) for s in seconds]
    work = tempfile.mkdtemp()
    for part in (rows[:10], rows[10:25], rows[25:], [(3000, None, [])]):
        frame = posts(spark, [(second, lang, " ".join(tags)) for second, lang, tags in part])
        frame.coalesce(1).write.mode("append").parquet(f"{work}/in")
        runs.start_board_runs(read_post_stream(spark, f"{work}/in"), runs.RunPublisher(f"{work}/out", merge_every=2), f"{work}/ck", REPLAY).awaitTermination()
    got = runs.read_runs(spark, f"{work}/out").orderBy("window_end").collect()
    expected = by_the_rules([(BASE + s, lang, tags) for s, lang, tags in rows])
    assert [(r.window_end, r.run, r.stopped) for r in got] == [t[:3] for t in expected]
    assert max(r.run for r in got) > 3
    for row, (_, _, stopped, tags, by_lang) in zip(got, expected):
        if stopped:
            assert row.top_tags is None and row.top_tags_by_lang is None
            continue
        assert {x["tag"]: x["count"] for x in json.loads(row.top_tags)} == tags
        assert {(x.get("lang"), t["tag"]): t["count"] for x in json.loads(row.top_tags_by_lang) for t in x["topTags"]} == by_lang


def test_retried_batch_replaces_its_ticks(spark):
    work = tempfile.mkdtemp()
    batches = [[(BASE + 5, "en", "#a", 2), (BASE + 10, None, None, 1)], [(BASE + 15, "en", "#a", 1)], [(BASE + 90, None, None, 1)]]
    for number, rows in enumerate(batches):
        frame = spark.createDataFrame(rows, runs.TICK_COUNTS)
        for _ in range(2):
            runs.RunPublisher(work)(frame, number)
    got = runs.read_runs(spark, work).orderBy("window_end").collect()
    assert [r.window_end - BASE for r in got] == list(range(5, 95, 5))
    assert json.loads(got[2].top_tags) == [{"tag": "#a", "count": 3}]
    assert [r.window_end - BASE for r in got if r.top_tags == "[]"] == [75, 80, 85, 90]


def test_command_starts_the_service(spark, monkeypatch):
    started = []
    monkeypatch.setattr(runs, "serve", lambda spark, *args, **options: started.append(args))
    main(["live", "/posts", "/out", "--runs", "3"])
    assert started == [("/posts", "/out", 3)]
