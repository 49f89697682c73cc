"""Window edges, pane arithmetic and rankings on hand-built posts."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import BASE, posts, rel
from tagwave.operators import counts, ranking


def test_window_edges(spark):
    df = posts(spark, [(0, "en", "#a"), (4.999, "en", "#a"), (5, "en", "#b"), (60, "en", "#a")])
    got = {(rel(r.window_end), r.tag): r.cnt for r in counts.tag_counts(df).collect()}
    assert got[(5, "#a")] == 2 and (5, "#b") not in got
    for end in range(10, 61, 5):
        assert got[(end, "#a")] == 2 and got[(end, "#b")] == 1
    assert got[(65, "#a")] == 1 and got[(65, "#b")] == 1
    for end in range(70, 121, 5):
        assert got[(end, "#a")] == 1 and (end, "#b") not in got
    assert max(e for e, _ in got) == 120 and min(e for e, _ in got) == 5


def test_each_occurrence_lies_in_twelve_windows(spark):
    df = posts(spark, [(t * 1.7, "en", "#x #y #x") for t in range(40)])
    total = sum(r.cnt for r in counts.tag_counts(df).collect())
    assert total == 12 * 3 * 40


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.floats(0, 400, allow_nan=False), st.sampled_from(["en", "es", None]),
                          st.lists(st.sampled_from(["#a", "#b", "#C", "x", "#"]), max_size=4)),
                min_size=1, max_size=30))
def test_panes_equal_brute_force(spark, rows):
    df = posts(spark, [(sec, lang, " ".join(words)) for sec, lang, words in rows])
    expected = Counter()
    for sec, lang, words in rows:
        micros = round((BASE + sec) * 1_000_000)
        pane = micros // 5_000_000
        for w in words:
            if w.startswith("#"):
                for i in range(1, 13):
                    expected[((pane + i) * 5, lang, w)] += 1
    got = Counter({(r.window_end, r.lang, r.tag): r.cnt for r in counts.lang_tag_counts(df).collect()})
    assert got == expected
    glob = Counter({(r.window_end, r.tag): r.cnt for r in counts.tag_counts(df).collect()})
    summed = Counter()
    for (end, _, tag), n in expected.items():
        summed[(end, tag)] += n
    assert glob == summed


def test_ties_and_null_language(spark):
    text = " ".join(["#z"] * 3 + [f"#t{i:02d}" for i in range(1, 12)])
    df = posts(spark, [(1, "en", text), (2, None, "#n #n")])
    by_lang = counts.lang_tag_counts(df)
    top_l = ranking.top_tags_by_lang(by_lang).where(f"window_end = {BASE + 5}")
    en = [r.tag for r in top_l.where("lang = 'en'").orderBy("rank").collect()]
    assert en == ["#z"] + [f"#t{i:02d}" for i in range(1, 10)]
    nul = [r.tag for r in top_l.where("lang is null").orderBy("rank").collect()]
    assert nul == ["#n"]
    top_g = ranking.top_tags(counts.global_from_lang_counts(by_lang)).where(f"window_end = {BASE + 5}")
    assert [r.tag for r in top_g.orderBy("rank").collect()] == ["#z", "#n"] + [f"#t{i:02d}" for i in range(1, 9)]
    assert [r.rank for r in top_g.orderBy("rank").collect()] == list(range(1, 11))


def test_sample_leaderboard(spark):
    # Language counts of five tags, one post per occurrence, all in one bucket.
    # Made-up tags: #tea and #rain tie in all languages together, #jazz leads in one only.
    sample = {
        "#jazz": {"en": 6, "fr": 1},
        "#tea": {"en": 2, "ja": 2, "fr": 1},
        "#rain": {"ja": 4, "en": 1},
        "#chess": {"de": 1},
    }
    rows = [(0, lang, tag) for tag, langs in sample.items() for lang, n in langs.items() for _ in range(n)]
    df = posts(spark, rows)
    by_lang = counts.lang_tag_counts(df)
    top_g = ranking.top_tags(counts.global_from_lang_counts(by_lang)).where(f"window_end = {BASE + 5}")
    assert [(r.tag, r.cnt) for r in top_g.orderBy("rank").collect()] == [
        ("#jazz", 7), ("#rain", 5), ("#tea", 5), ("#chess", 1)]
    en = ranking.top_tags_by_lang(by_lang).where(f"window_end = {BASE + 5} and lang = 'en'")
    assert [r.cnt for r in en.orderBy("rank").collect()] == [6, 2, 1]
    per_tag = ranking.top_langs_by_tag(top_g, by_lang).collect()
    for tag, langs in sample.items():
        assert {r.lang: r.cnt for r in per_tag if r.tag == tag} == langs


def test_rankings_ignore_partitioning(spark):
    from helpers import data_dir
    from tagwave.sources.tables import read_tweets

    tweets = read_tweets(spark, data_dir("sf0.001"))
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            top = ranking.top_tags_by_lang(counts.lang_tag_counts(tweets))
            results.append(Counter(tuple(r) for r in top.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] and results[0]


def test_tag_bursts_split_on_quiet_gaps(spark):
    from tagwave.operators.bursts import tag_bursts

    rows = [(0, "en", "#a"), (59.999, "en", "#a #a"), (119.999, "en", "#a"), (200, "en", "#a"),
            (200, "en", "#a"), (3, "es", "#b")]
    got = sorted((r.tag, r.burst_start.timestamp() - BASE, r.n_occurrences, r.peak_pane_cnt)
                 for r in tag_bursts(posts(spark, rows)).collect())
    # 59.999 s after the first tag continues the burst; exactly 60 s later starts a new one.
    assert [(t, round(s, 3), n, p) for t, s, n, p in got] == [
        ("#a", 0.0, 3, 2), ("#a", 119.999, 1, 1), ("#a", 200.0, 2, 2), ("#b", 3.0, 1, 1)]
