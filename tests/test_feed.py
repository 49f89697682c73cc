"""Raw feed decoding and reject classification on made-up lines."""

import datetime as dt

from tagwave.sources import feed

T0 = dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc)

# Made-up feed lines for the test; ids and texts are invented.
LINES = [
    '{"created_at": "Sat Mar 01 12:00:22 +0000 2025", "id": 11, "text": "h\\u00e9 #a", "lang": "en"}',
    '{"created_at": "Sat Mar 01 12:00:22 +0000 2025", "id": 11, "text": "hé #a", "lang": "en"}',
    '{"created_at": "Sat Mar 01 12:00:23 +0000 2025", "id": 12, "text": null, "lang": null}',
    '{"created_at": "Sat Mar 01 12:00:24 +0000 2025", "id": 13}',
    '{"created_at": "Sat Mar 01 12:00:25 +0000 2025", "id": "14", "text": "x"}',
    '{"created_at": "not a date", "id": 15, "text": "x"}',
    '{"created_at": "Sat Mar 01 12:00:26 +0000 2025", "id": 123456789012345678901}',
    '{"delete": {"status": {"id": 1}}}',
    '{"limit": {"track": 5}}',
    '{"created_at": "Sat Mar 01 12:00:27 +0000 2025", "id": 16, "te',
    '',
    '\r\n',
    '[1, 2]',
    '{"created_at": "Sat Mar 01 12:00:28 +0000 2025", "id": 17, "text": "#b", "lang": "ja",'
    ' "user": {"id": 5}, "retweeted_status": {"id": 3, "text": "other"}}',
]


def _feed(spark):
    return spark.createDataFrame([(T0, v) for v in LINES], "received_at timestamp, value string")


def test_posts(spark):
    rows = sorted(feed.parse_posts(_feed(spark)).collect(), key=lambda r: (r.post_id, r.text or ""))
    assert [(r.post_id, r.lang, r.text) for r in rows] == [
        (11, "en", "hé #a"), (11, "en", "hé #a"), (12, None, None), (13, None, None), (17, "ja", "#b")]
    assert rows[0].created_at == dt.datetime(2025, 3, 1, 12, 0, 22)


def test_rejects_and_partition(spark):
    df = _feed(spark)
    kinds = [r.kind for r in feed.feed_rejects(df).collect()]
    assert sorted(kinds) == sorted(["invalid", "invalid", "invalid", "delete", "limit", "malformed",
                                    "keepalive", "keepalive", "malformed"])
    assert feed.parse_posts(df).count() + feed.feed_rejects(df).count() == len(LINES)


def test_only_whole_objects_are_posts(spark):
    # Made-up lines: one post, then the same with something after or inside it.
    post = '{"created_at": "Sat Mar 01 12:00:22 +0000 2025", "id": 11, "text": "a"'
    broken = [post + end for end in ("} garbage", "}}", "}]", "},7", "}" + post + "}", "")] + ['{"a":1},9', '{"a":1}1']
    fine = [post + "}", "  " + post + "}\r\n", post + ', "user": {"id": 1, "id": 2}}']
    df = spark.createDataFrame([(T0, v) for v in broken + fine], "received_at timestamp, value string")
    assert [r.post_id for r in feed.parse_posts(df).collect()] == [11] * len(fine)
    assert sorted(r.value for r in feed.feed_rejects(df).where("kind = 'malformed'").collect()) == sorted(broken)
