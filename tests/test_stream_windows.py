"""Windows of a stream are added up from panes: what is kept between batches, late posts and repeated batches."""

import tempfile

from helpers import posts, rel
from tagwave.streaming import jobs as stream
from tagwave.streaming import live
from tagwave.streaming.source import read_post_stream
from tagwave.streaming.tables import merge_batches, read_table
from tagwave.streaming.windows import WindowCounter


def test_live_job_keeps_one_row_per_tag_and_pane(spark):
    work = tempfile.mkdtemp()
    posts(spark, [(t, "en", f"#t{i}") for i in range(20) for t in (1, 2)]).coalesce(1).write.parquet(f"{work}/in")
    query = live.start_live_boards(read_post_stream(spark, f"{work}/in"), f"{work}/out", f"{work}/ck", trigger={"availableNow": True})
    query.awaitTermination()
    in_state = sum(s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"])
    assert in_state + read_table(spark, f"{work}/ck/windows/panes").count() == 20


def _counter(work, got, **options):
    def publish(closed, batch_id):
        got[batch_id] = sorted((rel(r.window_end), r.tag, r.cnt) for r in closed.where("tag is not null").collect())

    return WindowCounter(publish, work, window=20, slide=5, delay_seconds=0, **options)


def test_late_and_repeated_batches(spark):
    batches = [[(1, "en", "#a"), (12, "en", None)], [(2, "en", "#late"), (2, "en", "#a"), (16, "en", None)], [(3, "en", "#gone"), (60, None, None)]]
    frames = [posts(spark, rows) for rows in batches]
    expected = {0: [(5, "#a", 1), (10, "#a", 1)], 1: [(15, "#a", 2), (15, "#late", 1)],
                2: [(20, "#a", 2), (20, "#gone", 1), (20, "#late", 1)]}
    work, got = tempfile.mkdtemp(), {}
    counter = _counter(work, got)
    for i, frame in enumerate(frames):
        counter(frame, i)
    assert got == expected
    # Batches are tried again, by the same counter and by one that starts anew.
    for again in (counter, _counter(work, got)):
        got.clear()
        again(frames[1], 1)
        again(frames[2], 2)
        assert got == {1: expected[1], 2: expected[2]}


def test_batches_without_posts_change_nothing(spark):
    work, got = tempfile.mkdtemp(), {}
    for i, rows in enumerate([[(1, "en", "#a")], [], [(30, None, None)]]):
        _counter(work, got)(posts(spark, rows), i)
    assert got[2] == [(5, "#a", 1), (10, "#a", 1), (15, "#a", 1), (20, "#a", 1)] and 1 not in got


def test_writing_time_counts_keep_only_post_ids_in_the_state(spark):
    work = tempfile.mkdtemp()
    batches = [[(1, 40, "en", "#a #a"), (1, 40, "en", "#a #a"), (2, 3, "ja", "#b")], [(3, 5, "en", "#late"), (4, 12, "ja", "#a")], [(5, 300, None, None)]]
    for rows in batches:
        posts(spark, rows).coalesce(1).write.mode("append").parquet(f"{work}/in")
        query = stream.start_event_time_counts(read_post_stream(spark, f"{work}/in"), f"{work}/out", f"{work}/ck")
        query.awaitTermination()
        assert all(s["numRowsTotal"] <= 4 for p in query.recentProgress for s in p["stateOperators"])
    got = {(rel(r.window_end), r.tag): r.cnt for r in stream.read_window_counts(spark, f"{work}/out").collect()}
    # The first batch leaves the watermark at 10 s, so the post written at 5 s is too late.
    expected = {(end, "#b"): 1 for end in range(5, 61, 5)} | {(end, "#a"): (end <= 70) + 2 * (end >= 45) for end in range(15, 101, 5)}
    assert got == expected


def test_boards_merged_between_batches_need_no_window_state(spark):
    work = tempfile.mkdtemp()
    for rows in [[(1, "en", "#a #b"), (40, None, None)], [(41, "ja", "#a")], [(300, None, None)]]:
        posts(spark, rows).coalesce(1).write.mode("append").parquet(f"{work}/in")
        query = live.start_live_boards(read_post_stream(spark, f"{work}/in"), f"{work}/out", f"{work}/ck",
                                       trigger={"availableNow": True}, outputs=("ticks",))
        query.awaitTermination()
        assert not any(p["stateOperators"] for p in query.recentProgress)
        merge_batches(spark, f"{work}/out/ticks", grace_seconds=0)
    ticks = {rel(r.window_end): r.n_tags for r in live.read_ticks(spark, f"{work}/out").collect()}
    assert ticks == {end: 2 * (end <= 60) + (45 <= end <= 100) for end in range(5, 101, 5)} | {end: 0 for end in range(105, 271, 5) if end in ticks}
