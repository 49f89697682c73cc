"""The rows that can reach a board, compared with the counts of all tags; the panes are made up."""

import random

from pyspark.sql import functions as F

from tagwave.operators import counts, leaders, ranking


def _boards(rows, k):
    tagged = rows.where("tag is not null").select("window_end", "lang", "tag", "cnt")
    top = ranking.top_tags(counts.global_from_lang_counts(tagged), k)
    return [sorted(map(str, board.collect())) for board in (top, ranking.top_tags_by_lang(tagged, k), rows.where("tag is null").select("window_end", "lang", "cnt"))]


def test_leaders_give_the_boards_of_all_counts(spark, monkeypatch):
    monkeypatch.setattr(leaders, "GROUP_ROWS", 300)  # so that tags are dealt to several groups
    rng, k = random.Random(5), 3
    names = [f"#{c}{i}" for i in range(15) for c in "aZé"]
    rows = [(1000 + rng.choice([rng.randrange(60), 7]), rng.choice(["en", "ja", "de", None]), rng.choice(names), rng.choice([1, 1, 2, 5])) for _ in range(1500)]
    rows += [(1000 + p, None, None, 50) for p in range(0, 90, 2)]
    panes = spark.createDataFrame(rows, "pane long, lang string, tag string, cnt long")
    everything = counts.panes_to_windows(panes, 20, 5, ["lang", "tag"]).where("window_end <= 5400")
    for after in (None, 5100):
        expected = everything if after is None else everything.where(F.col("window_end") > after)
        got = leaders.window_leaders(panes, after, 5400, 20, 5, k).persist()
        assert _boards(got, k) == _boards(expected, k)
        totals = {r[0]: r[1] for r in expected.where("tag is not null").groupBy("window_end").sum("cnt").collect()}
        assert totals == {r[0]: r[1] for r in got.where("tag is not null").groupBy("window_end").agg(F.sum(F.col("cnt") + F.col("others"))).collect()}
        assert got.count() < expected.count() / 2
