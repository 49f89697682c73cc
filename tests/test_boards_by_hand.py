"""Boards, messages and reports of a few made-up posts, with results written down by hand."""

import json

import pytest

from helpers import BASE, posts
from tagwave.operators import boards, counts, languages, monitor, payloads, ranking

ROWS = [
    (0, "en", '#a #a #b, "#no" a#b'),
    (4.999, "en", '#A\u00a0x #q"{}\\'),
    (5, None, "#a"),
    (62, "EN", "#c"),
    (62, "pt", "\t#b,\n#é"),
    (200, "en", None),
]


@pytest.fixture(scope="module")
def made(spark):
    frame = posts(spark, ROWS)
    by_lang = counts.lang_tag_counts(frame)
    return {"posts": frame, "ticks": monitor.tick_range(frame), "global": ranking.top_tags(counts.tag_counts(frame)),
            "lang": ranking.top_tags_by_lang(by_lang)}


def _at(df, second, *columns):
    return [tuple(r[c] for c in columns) for r in df.where(f"window_end = {BASE + second}").collect()]


def test_global_messages(made):
    messages = {r.window_end - BASE: json.loads(r.payload) for r in payloads.payload_top_tags(made["ticks"], made["global"]).collect()}
    assert sorted(messages) == list(range(5, 261, 5))
    assert messages[5] == [{"tag": t, "count": n} for t, n in (("#a", 2), ("#A\u00a0x", 1), ("#b,", 1), ('#q"{}\\', 1))]
    assert messages[10][0] == {"tag": "#a", "count": 3}
    assert messages[60] == messages[10]
    assert messages[70] == [{"tag": t, "count": 1} for t in ("#b,", "#c", "#é")] == messages[120]
    assert messages[125] == [] == messages[260]


def test_language_messages(made):
    messages = {r.window_end - BASE: json.loads(r.payload) for r in payloads.payload_top_tags_by_lang(made["ticks"], made["lang"]).collect()}
    one = [{"tag": "#a", "count": 1}]
    assert messages[10][0] == {"topTags": one} and [x.get("lang") for x in messages[10]] == [None, "en"]
    assert [x["lang"] for x in messages[70]] == ["EN", "pt"]
    assert messages[70][1]["topTags"] == [{"tag": "#b,", "count": 1}, {"tag": "#é", "count": 1}]
    assert messages[200] == []


def test_text_report(made):
    report = payloads.text_report(made["lang"])
    assert sorted(_at(report, 10, "report")) == sorted([("null :\n (#a,1)",), ('en :\n (#a,2) (#A\u00a0x,1) (#b,,1) (#q"{}\\,1)',)])
    assert report.where(f"window_end = {BASE + 125}").isEmpty()


def test_names_and_blocks_match_exact_codes(spark, made):
    names = spark.createDataFrame([("en", "English", "live"), ("pt", "Portuguese", "live"), ("de", "German", "live")], "lang string, lang_name string, status string")
    named = languages.language_names(made["lang"], names)
    assert set(_at(named, 70, "lang", "lang_name", "rank", "tag", "cnt")) == {("pt", "Portuguese", 1, "#b,", 1), ("pt", "Portuguese", 2, "#é", 1)}
    assert {r.lang for r in named.collect()} == {"en", "pt"}
    blocked = spark.createDataFrame([("en",), ("en",), (None,), (" pt",)], "lang string")
    left = languages.blocked_languages(made["lang"], blocked)
    assert {r.lang for r in left.collect()} == {None, "EN", "pt"}


def test_ranked_lists(made):
    lists = ranking.ranked_lists(made["global"], made["lang"])
    got = {(scope, lang): [tuple(x) for x in tags] for scope, lang, tags in _at(lists, 70, "scope", "lang", "top_tags")}
    assert got == {("global", None): [("#b,", 1), ("#c", 1), ("#é", 1)], ("lang", "EN"): [("#c", 1)], ("lang", "pt"): [("#b,", 1), ("#é", 1)]}
    assert ("lang", None) in {(r.scope, r.lang) for r in lists.where(f"window_end = {BASE + 10}").collect()}


def test_tick_buckets(made):
    got = sorted((r.bucket_end - BASE, r.n_rows, r.n_tags) for r in counts.tick_buckets(made["posts"]).collect())
    assert got == [(5, 2, 5), (10, 1, 1), (65, 2, 3), (205, 1, 0)]


def test_latest_boards(made):
    def shown(second):
        rows = boards.boards_from_posts(made["posts"], BASE + second).collect()
        return sorted((r.scope, r.lang or "", r.window_end - BASE, r["rank"], r.tag, r.cnt) for r in rows)

    # The last window with the posts of the first seconds in English ends at 60.
    english = [("lang", "en", 60, i, tag, n) for i, (tag, n) in enumerate([("#a", 2), ("#A\u00a0x", 1), ("#b,", 1), ('#q"{}\\', 1)], 1)]
    stale = [("lang", "", 65, 1, "#a", 1), *english]
    assert shown(125) == sorted([*stale, ("lang", "EN", 120, 1, "#c", 1), ("lang", "pt", 120, 1, "#b,", 1), ("lang", "pt", 120, 2, "#é", 1)])
    assert [r for r in shown(60) if r[0] == "global"][0] == ("global", "", 60, 1, "#a", 3)
