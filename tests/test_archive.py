"""The tag archive and the withdrawal of posts: any order, restarts, retries and merges."""

import datetime as dt
import json
import random
import tempfile
from collections import Counter

from helpers import BASE, posts
from tagwave.streaming import archive, withdrawals
from tagwave.streaming.source import read_feed_stream, read_post_stream

REPLAY = {"availableNow": True}
FEED = "received_at timestamp, value string"


def test_archive_counts_each_post_once(spark):
    rng = random.Random(6)
    rows = [(rng.randint(-90_000, 90_000), rng.choice(["en", "EN", None]), " ".join(rng.choice(["#a", "#A", "#b", "c"]) for _ in range(3)))
            for _ in range(90)]
    work = tempfile.mkdtemp()
    for i in range(0, 90, 30):
        posts(spark, rows[i:i + 30]).repartition(2).write.mode("append").parquet(f"{work}/in")
        archive.start_archive(read_post_stream(spark, f"{work}/in", 1), f"{work}/out", f"{work}/ck", REPLAY, merge_every=2).awaitTermination()
    archive.ArchiveWriter(f"{work}/out")(posts(spark, [(0, "de", "#late")]), 5)
    expected = Counter()
    for second, lang, text in [*_without_batch(spark, work, rows), (0, "de", "#late")]:
        for tag in text.split():
            if tag.startswith("#"):
                expected.update((grain, (BASE + second) // grain * grain, lang, tag) for grain in archive.GRAINS)
    got = archive.read_archive(spark, f"{work}/out")
    assert {tuple(r)[:4]: r.cnt for r in got.collect()} == expected
    day = BASE // 86_400 * 86_400
    top = archive.archived_top_tags(got, 86_400, day, day + 1, k=1).first()
    totals = Counter()
    for (grain, start, _, tag), n in expected.items():
        if (grain, start) == (86_400, day):
            totals[tag] += n
    assert (top.tag, top.cnt) == min(totals.items(), key=lambda x: (-x[1], x[0]))


def _without_batch(spark, work, rows):
    """The rows of all files but the last one that the stream read."""
    from pathlib import Path
    log = sorted(Path(f"{work}/ck/sources/0").glob("[0-9]*"), key=lambda p: int(p.name.split(".")[0]))[-1]
    last = {json.loads(line)["path"] for line in log.read_text().splitlines()[1:]}
    gone = {r.text + str(r.received_at) for r in spark.read.parquet(*last).collect()}
    return [r for r in rows if r[2] + str(dt.datetime.fromtimestamp(BASE + r[0], tz=dt.timezone.utc).replace(tzinfo=None)) not in gone]


def _status(post_id):
    return json.dumps({"id": post_id, "created_at": "Sat Mar 01 12:00:22 +0000 2025", "text": f"#{post_id}", "lang": "en"})


def _notice(post_id):
    return json.dumps({"delete": {"status": {"id": post_id, "user_id": 3}}})


def test_notices_withdraw_posts_before_and_after(spark):
    """Made-up feed lines: 1 is withdrawn after it came, 2 before, 2**60 is told from its neighbour, others stay."""
    parts = [[_status(1), _status(3), _status(3), _notice(2), _notice(99), _status(2 ** 60)],
             [_status(2), _notice(1), _notice(1), _notice("3"), _notice(3.0), _notice(2 ** 70), '{"delete": {"status": null}}', '{"delete": null}'],
             [_status(1), _status(4), _notice(2 ** 60 + 1), _status(2 ** 60 + 1), json.dumps(json.loads(_status(5)) | json.loads(_notice(4)))]]
    work = tempfile.mkdtemp()
    at = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    for lines in parts:
        spark.createDataFrame([(at, line) for line in lines], FEED).coalesce(1).write.mode("append").parquet(f"{work}/in")
        withdrawals.start_post_keeping(read_feed_stream(spark, f"{work}/in"), f"{work}/out", f"{work}/ck", REPLAY, merge_every=3).awaitTermination()
    expected = [3, 3, 4, 5, 2 ** 60]

    def kept():
        return sorted(r.post_id for r in withdrawals.read_kept_posts(spark, f"{work}/out").collect())

    assert kept() == expected
    withdrawals.purge(spark, f"{work}/out", grace_seconds=0)
    stored = sorted(r.post_id for r in spark.read.option("recursiveFileLookup", "true").parquet(f"{work}/out/posts").collect())
    assert kept() == expected and stored == expected
