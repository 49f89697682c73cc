"""Physical plans: pruned scans, group limits before shuffles, no Python in the hot path."""

from helpers import data_dir
from tagwave.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_tags_plan(spark):
    plan = _plan(jobs.top_tags(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan
    assert "ReadSchema: struct<received_at:timestamp,text:string>" in plan
    assert "Python" not in plan


def test_top_tags_by_lang_plan(spark):
    plan = _plan(jobs.top_tags_by_lang(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan
    assert "ReadSchema: struct<received_at:timestamp,lang:string,text:string>" in plan
    assert "Python" not in plan


def test_lookup_joins_are_broadcast(spark):
    plan = _plan(jobs.language_names(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_one_shuffle_after_partial_aggregation(spark):
    plan = _plan(jobs.tag_counts(spark, data_dir("sf0.001")))
    initial = plan.split("== Initial Plan ==")[-1]
    assert "partial_count" in initial
    assert initial.count("Exchange hashpartitioning") == 1


def test_approximate_counts_shuffle_no_window_rows(spark):
    plan = _plan(jobs.approx_tag_counts(spark, data_dir("sf0.001"))).split("== Initial Plan ==")[-1]
    assert plan.index("posexplode") < plan.index("Exchange")
    assert "window_end" not in plan[plan.index("Exchange"):]
