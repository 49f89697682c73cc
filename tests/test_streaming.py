"""Streaming jobs on hand-built files: windows close once, restarts, idempotent batches."""

import tempfile

from pyspark.sql import functions as F

from helpers import BASE, posts, rel
from tagwave.operators import monitor
from tagwave.plans.backfill import trending_boards
from tagwave.streaming import jobs as stream
from tagwave.streaming import live
from tagwave.streaming.source import read_feed_stream, read_post_stream


def _append(spark, folder, rows, first_id=1):
    posts(spark, [(first_id + i, *r) for i, r in enumerate(rows)]).coalesce(1).write.mode("append").parquet(folder)


def _run(query):
    query.awaitTermination()


def test_late_row_counts_only_in_open_windows(spark):
    work = tempfile.mkdtemp()
    src, out, ck = f"{work}/in", f"{work}/out", f"{work}/ck"
    batches = [[(0, "en", "#a"), (30, "en", "#a")], [(31, "en", "#a")], [(2, "en", "#late")],
               [(200, "en", "untagged")]]
    for i, rows in enumerate(batches):
        _append(spark, src, rows, first_id=10 * i)
    strict = read_post_stream(spark, src, max_files_per_trigger=1)
    _run(stream.start_window_counts(strict, out, ck, delay_seconds=0))
    got = spark.read.parquet(out)
    late = sorted(rel(r.window_end) for r in got.where("tag = '#late'").collect())
    assert late == list(range(35, 61, 5))
    a = {rel(r.window_end): r.cnt for r in got.where("tag = '#a'").collect()}
    assert a[5] == 1 and a[35] == 3 and a[90] == 2 and max(a) == 90


def test_row_that_lands_late_counts_in_all_windows(spark):
    work = tempfile.mkdtemp()
    src, out, ck = f"{work}/in", f"{work}/out", f"{work}/ck"
    for i, rows in enumerate([[(20, "en", "#a")], [(2, "en", "#late")], [(200, "en", "untagged")]]):
        _append(spark, src, rows, first_id=10 * i)
        _run(stream.start_window_counts(read_post_stream(spark, src), out, ck))
    late = spark.read.parquet(out).where("tag = '#late'").collect()
    assert sorted(rel(r.window_end) for r in late) == list(range(5, 61, 5))


def _feed_rows():
    rows = []
    for t in range(0, 100, 3):
        rows.append((t, "en" if t % 2 else "es", f"#a #b{t % 4} text"))
    rows.append((100, None, "#n"))
    rows.append((101, "EN", "no tags"))
    for t in range(400, 460, 7):  # after a quiet spell of five minutes
        rows.append((t, "ja", "#c #c"))
    return rows


def test_live_boards_equal_batch_across_restart(spark):
    work = tempfile.mkdtemp()
    src, out, ck = f"{work}/in", f"{work}/out", f"{work}/ck"
    rows = _feed_rows()
    first, second = [r for r in rows if r[0] < 200], [r for r in rows if r[0] >= 200]
    _append(spark, src, first[:20], 1)
    _append(spark, src, first[20:], 100)

    def start():
        return live.start_live_boards(read_post_stream(spark, src, max_files_per_trigger=1), out, ck,
                                      trigger={"availableNow": True})

    _run(start())
    _append(spark, src, second, 200)
    _append(spark, src, [(900, None, None)], 500)  # end-of-stream row, no tag
    _run(start())
    expected_posts = posts(spark, rows)
    batch = {r.window_end: r for r in trending_boards(expected_posts).collect()}
    idle = {r.window_end: r for r in monitor.idle_trip(monitor.window_ticks(expected_posts)).collect()}
    ticks = live.read_ticks(spark, out).collect()
    assert sorted(r.window_end for r in ticks) == sorted(batch)
    for r in ticks:
        b = batch[r.window_end]
        assert (r.top_tags, r.top_tags_by_lang, r.tripped) == (b.top_tags, b.top_tags_by_lang, b.tripped)
        assert (r.n_tags, r.is_empty, r.empties_before) == (idle[r.window_end].n_tags,
                                                          idle[r.window_end].is_empty,
                                                          idle[r.window_end].empties_before)


def test_publisher_batches_are_idempotent(spark):
    work = tempfile.mkdtemp()
    closed = spark.createDataFrame([(BASE + 5, "en", "#a", 2), (BASE + 10, "en", "#a", 2),
                                    (BASE + 10, "en", None, 1)],
                                   "window_end long, lang string, tag string, cnt long")
    publisher = live.TickPublisher(work)
    publisher(closed, 0)
    publisher(closed, 0)
    later = spark.createDataFrame([(BASE + 25, "es", "#b", 1)], "window_end long, lang string, tag string, cnt long")
    publisher(later, 1)
    publisher(later, 1)
    ticks = live.read_ticks(spark, work).orderBy("window_end").collect()
    assert [rel(r.window_end) for r in ticks] == [5, 10, 15, 20, 25]
    assert [r.is_empty for r in ticks] == [False, False, True, True, False]
    assert [r.empties_before for r in ticks] == [0, 0, 0, 1, 2]
    boards = live.read_boards(spark, work).orderBy("lang").collect()
    assert [(r.lang, rel(r.window_end), r.tag) for r in boards] == [("en", 10, "#a"), ("es", 25, "#b")]


def test_source_reads_new_files_once(spark):
    work = tempfile.mkdtemp()
    src, out, ck = f"{work}/in", f"{work}/out", f"{work}/ck"
    _append(spark, src, [(0, "en", "#a"), (0, "en", "#a")], 1)
    _run(stream.start_copy(read_post_stream(spark, src), out, ck))
    _append(spark, src, [(5, None, None)], 3)
    _run(stream.start_copy(read_post_stream(spark, src), out, ck))
    _run(stream.start_copy(read_post_stream(spark, src), out, ck))
    got = spark.read.parquet(out)
    assert got.count() == 3
    assert got.where(F.col("lang").isNull() & F.col("text").isNull()).count() == 1


def test_feed_ingest_splits_every_line_once(spark):
    work = tempfile.mkdtemp()
    src, out, ck = f"{work}/in", f"{work}/out", f"{work}/ck"
    # Made-up feed lines for the test.
    lines = ['{"created_at": "Sat Mar 01 12:00:22 +0000 2025", "id": 1, "text": "#a", "lang": "en"}',
             '{"delete": {}}', '', '{"id": 2', '{"created_at": "Sat Mar 01 12:00:23 +0000 2025", "id": 3}']
    spark.createDataFrame([(posts_time(), v) for v in lines], "received_at timestamp, value string") \
        .coalesce(1).write.parquet(src)
    _run(stream.start_feed_ingest(read_feed_stream(spark, src), out, ck))
    assert stream.read_ingested(spark, out, "posts").count() == 2
    kinds = sorted(r.kind for r in stream.read_ingested(spark, out, "rejects").collect())
    assert kinds == ["delete", "keepalive", "malformed"]


def posts_time():
    import datetime as dt
    return dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def test_heartbeats_close_windows_while_quiet(spark):
    import datetime as dt
    import json
    import time

    from tagwave.sources.tables import TWEETS_SCHEMA
    work = tempfile.mkdtemp()
    src, out, ck = f"{work}/in", f"{work}/out", f"{work}/ck"
    now = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame([(1, now, now, 7, "en", "#now", None)], TWEETS_SCHEMA).write.parquet(src)
    query = live.start_live_boards(read_post_stream(spark, src), out, ck, trigger={"processingTime": "1 second"},
                                   window=10, slide=5, delay_seconds=8, outputs=("ticks",))
    post_end = int(now.timestamp()) // 5 * 5 + 5
    try:
        time.sleep(4)  # this post's file lands seconds after it was received
        spark.createDataFrame([(2, now, now, 7, "en", "#now", None)], TWEETS_SCHEMA).write.mode("append").parquet(src)
        deadline = time.time() + 90
        ticks = []
        while time.time() < deadline:
            time.sleep(2)
            try:
                ticks = live.read_ticks(spark, out).collect()
            except Exception:
                continue
            if any(r.window_end >= post_end + 15 for r in ticks):
                break
    finally:
        query.stop()
    tagged = [r for r in ticks if r.window_end in (post_end, post_end + 5)]
    assert [json.loads(r.top_tags) for r in tagged] == [[{"tag": "#now", "count": 2}]] * 2
    assert any(r.is_empty and r.window_end >= post_end + 10 for r in ticks)
    ends = sorted(r.window_end for r in ticks)
    assert ends == list(range(ends[0], ends[-1] + 5, 5))
