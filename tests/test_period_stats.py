import pytest

from forumlens.plans import period_stats as ps
from tests.oracle import assert_same

CASES = [
    (ps.average_comment_count, ps.AVERAGE_COMMENT_COUNT_SQL),
    (ps.average_point_count, ps.AVERAGE_POINT_COUNT_SQL),
    (ps.average_comment_tree_depth, ps.AVERAGE_COMMENT_TREE_DEPTH_SQL),
    (ps.average_comment_word_count, ps.AVERAGE_COMMENT_WORD_COUNT_SQL),
    (ps.posts_highest_comment_count, ps.POSTS_HIGHEST_COMMENT_COUNT_SQL),
    (ps.posts_highest_point_count, ps.POSTS_HIGHEST_POINT_COUNT_SQL),
    (ps.top_posts, ps.TOP_POSTS_SQL),
    (ps.post_types, ps.POST_TYPES_SQL),
    (ps.top_websites, ps.TOP_WEBSITES_SQL),
    (ps.users_most_posts, ps.USERS_MOST_POSTS_SQL),
    (ps.users_most_comments, ps.USERS_MOST_COMMENTS_SQL),
    (ps.users_most_words, ps.USERS_MOST_WORDS_SQL),
    (ps.comments_highest_word_count, ps.COMMENTS_HIGHEST_WORD_COUNT_SQL),
    (ps.snapshot_scope_rows, ps.SNAPSHOT_SCOPES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)
