"""The report of one period against the statistics that it gathers."""

import pytest

from forumlens.plans import period_stats, text_stats, threads
from forumlens.plans.period_report import period_report
from forumlens.sources.tables import load_tables

LABELS = {
    "comment_words": ("word", "nentry"), "title_words": ("word", "nentry"), "top_websites": ("website", "link_count"),
    "users_most_comments": ("username", "comment_count"), "users_most_posts": ("username", "post_count"),
    "users_most_words": ("username", "word_count"), "comments_highest_word_count": ("id", "total_word_count"),
    "posts_highest_comment_count": ("id", "comment_count"), "posts_highest_point_count": ("id", "point_count"),
    "top_posts": ("id", "feed_rank"),
}
AVERAGES = ("average_comment_count", "average_point_count", "average_comment_tree_depth", "average_comment_word_count")


@pytest.fixture(scope="module")
def single_statistics(spark, sf0001):
    """Rows of the statistics for all periods, as (period, statistic, position, label, value)."""
    rows = set()
    for name, (label, value) in LABELS.items():
        query = getattr(period_stats, name, None) or getattr(text_stats, name)
        rows |= {(r["period"], name, r["position"], str(r[label]), r[value]) for r in query(spark, sf0001, n=5).collect()}
    for name in AVERAGES:
        rows |= {(r["period"], name, 1, None, r["average"]) for r in getattr(period_stats, name)(spark, sf0001).collect()}
    rows |= {(r["period"], "deepest_comment_tree", 1, str(r["comment_id"]), r["deepest_level"])
             for r in threads.deepest_comment_tree(spark, sf0001).collect()}
    return rows


@pytest.mark.parametrize("period", ["hour", "day", "week", "all"])
def test_equals_the_single_statistics(spark, sf0001, single_statistics, period):
    found = {tuple(r) for r in period_report(spark, sf0001, period, 5).collect()}
    types = {r for r in found if r[0] == "post_types"}
    assert found - types == {r[1:] for r in single_statistics if r[0] == period}
    counts = period_stats.post_types(spark, sf0001).where(f"period = '{period}'").collect()
    assert {r[2:] for r in types} == {(r["type"], r["type_count"]) for r in counts}
    assert [r[3] for r in sorted(types, key=lambda r: r[1])] == sorted((r["type_count"] for r in counts), reverse=True)


def test_refuses_other_periods_and_counts(spark, sf0001):
    for wrong in ({"period": "month"}, {"period": ""}, {"n": 0}, {"n": 101}, {"n": 2.0}, {"n": True}):
        with pytest.raises(ValueError):
            period_report(spark, sf0001, **wrong)


def test_default_lengths_and_pushed_period(spark, sf0001):
    from forumlens.plans.period_report import period_observations
    counts = {r["statistic"]: r["count"] for r in period_report(spark, sf0001).groupBy("statistic").count().collect()}
    assert len(counts) == 16 and counts.pop("top_posts") == 3 and counts.pop("post_types") > 1 and set(counts.values()) == {1}
    posts, _ = period_observations(load_tables(spark, sf0001), "hour")
    plan = posts._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(feed_id), EqualTo(feed_id," in plan
