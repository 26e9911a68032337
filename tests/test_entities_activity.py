import pytest

from forumlens.plans import activity as ac
from forumlens.plans import entities as en
from tests.oracle import assert_same

CASES = [
    (en.latest_posts, en.LATEST_POSTS_SQL),
    (en.latest_comments, en.LATEST_COMMENTS_SQL),
    (en.post_feed_history, en.POST_FEED_HISTORY_SQL),
    (en.comment_feed_history, en.COMMENT_FEED_HISTORY_SQL),
    (en.post_comments_ordered, en.POST_COMMENTS_ORDERED_SQL),
    (en.post_trajectory, en.POST_TRAJECTORY_SQL),
    (en.time_to_listing, en.TIME_TO_LISTING_SQL),
    (en.rank_changes, en.RANK_CHANGES_SQL),
    (ac.snapshot_summary, ac.SNAPSHOT_SUMMARY_SQL),
    (ac.website_engagement, ac.WEBSITE_ENGAGEMENT_SQL),
    (ac.type_engagement, ac.TYPE_ENGAGEMENT_SQL),
    (ac.user_daily_activity, ac.USER_DAILY_ACTIVITY_SQL),
    (ac.comment_latency, ac.COMMENT_LATENCY_SQL),
    (ac.user_profiles, ac.USER_PROFILES_SQL),
    (ac.thread_shape, ac.THREAD_SHAPE_SQL),
    (ac.post_type_audit, ac.POST_TYPE_AUDIT_SQL),
    (ac.link_host_counts, ac.LINK_HOST_COUNTS_SQL),
    (ac.word_count_audit, ac.WORD_COUNT_AUDIT_SQL),
    (ac.user_rollup_per_feed, ac.USER_ROLLUP_PER_FEED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)


def test_lookup_post_returns_latest_observation(spark, sf001):
    latest = {r["id"]: r for r in en.latest_posts(spark, sf001).collect()}
    some_id = sorted(latest)[len(latest) // 2]
    rows = en.lookup_post(spark, sf001, some_id).collect()
    assert len(rows) == 1 and rows[0].asDict() == latest[some_id].asDict()
    assert en.lookup_post(spark, sf001, -1).count() == 0
    assert en.lookup_post(spark, sf001).count() == 1


def test_lookup_comment_returns_latest_observation(spark, sf001):
    latest = {r["id"]: r for r in en.latest_comments(spark, sf001).collect()}
    some_id = sorted(latest)[len(latest) // 3]
    rows = en.lookup_comment(spark, sf001, some_id).collect()
    assert len(rows) == 1 and rows[0].asDict() == latest[some_id].asDict()
    assert en.lookup_comment(spark, sf001, -5).count() == 0
    assert en.lookup_comment(spark, sf001).count() == 1


@pytest.mark.parametrize("query,sql", [(en.thread_comment_sequence, en.THREAD_COMMENT_SEQUENCE_SQL),
                                       (en.post_velocity, en.POST_VELOCITY_SQL)],
                         ids=["thread_comment_sequence", "post_velocity"])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_added_queries_match_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)
