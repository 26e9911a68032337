"""The physical plans keep the shape chosen for large data: per-task limits before shuffles,
pruned scans, broadcast joins for the small sides, and no nested-loop or cartesian joins."""

from forumlens.plans import period_stats as ps
from forumlens.plans import text_stats as ts
from forumlens.plans import activity as ac


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _no_pair_joins(plan: str):
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_ranked_posts_limit_before_shuffle(spark, sf001):
    plan = plan_of(ps.posts_highest_comment_count(spark, sf001, 5))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan
    assert "BroadcastHashJoin" in plan
    _no_pair_joins(plan)


def test_user_totals_prune_columns_and_push_filters(spark, sf001):
    plan = plan_of(ps.users_most_comments(spark, sf001))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "comments.parquet" in line]
    assert scans and all("content" not in line for line in scans)
    assert "Not(EqualTo(username,))" in plan
    _no_pair_joins(plan)


def test_word_stats_aggregate_partially_and_broadcast_stop_words(spark, sf001):
    plan = plan_of(ts.comment_word_stats_frame(spark, sf001))
    assert plan.count("HashAggregate") >= 2
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    _no_pair_joins(plan)


def test_latency_median_from_histograms(spark, sf001):
    plan = plan_of(ac.comment_latency(spark, sf001))
    assert "percentile" not in plan.lower() and "collect_list" not in plan
    _no_pair_joins(plan)
