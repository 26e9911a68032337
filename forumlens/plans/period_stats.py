"""The period statistics: averages, ranked posts, comments and users, post types, websites.

Every statistic returns one DataFrame holding all four periods (``hour``, ``day``, ``week``,
``all``), tagged in a ``period`` column.  The shape of each plan is the same: entities joined
to their observations restricted to a period's feeds, reduced to one row per entity, then
aggregated or ranked.  ``all`` never joins the feeds: over all time every entity counts,
observed or not, and the comment averages count each comment once instead of once per
snapshot it was seen in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.numeric import rounded_mean
from forumlens.operators.ranking import one_per_key, top_n_per_group
from forumlens.operators.scope import (
    check_count, entities_by_period, period_frame, snapshot_scopes, with_all_period,
    scoped_observations,
)
from forumlens.plans.oracle_sql import SCOPES_CTE, rounded_mean_sql
from forumlens.sources.tables import ForumTables, load_tables

POST_COLUMNS = ("id", "created", "link", "title", "type", "username", "website")
RANKED_POST_COLUMNS = ("period", "position", *POST_COLUMNS, "comment_count", "feed_rank", "point_count")


# ---------------------------------------------------------------------------------------------
# Averages

def _average_by_period(spark: SparkSession, tagged: DataFrame, value: str) -> DataFrame:
    sums = tagged.groupBy("period").agg(F.sum(value).alias("__s"), F.count(F.lit(1)).alias("__n"))
    return (period_frame(spark).join(sums, "period", "left")
            .select("period", rounded_mean(F.col("__s"), F.col("__n")).alias("average")))


def average_observed_post_metric(t: ForumTables, metric: str, as_of=None) -> DataFrame:
    """Rounded mean of a feed_posts metric over distinct observations in each period."""
    obs = t.feed_posts.distinct()
    tagged = with_all_period(obs, snapshot_scopes(t.feeds, as_of))
    return _average_by_period(t.spark, tagged, metric)


def average_comment_metric(t: ForumTables, metric: str, as_of=None) -> DataFrame:
    """Rounded mean of a comment column: per comment over all time, per (comment, feed) pair
    (distinct observations joined to comments) in the scoped periods."""
    comments = t.comments.select("id", metric)
    scoped = scoped_observations(t.feed_comments.select("comment_id", "feed_id").distinct(),
                                 snapshot_scopes(t.feeds, as_of))
    pairs = scoped.join(comments, scoped["comment_id"] == comments["id"]).select("period", metric)
    tagged = comments.select(F.lit("all").alias("period"), metric).unionByName(pairs)
    return _average_by_period(t.spark, tagged, metric)


def average_comment_count(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Average comment count over post observations, for each period."""
    return average_observed_post_metric(load_tables(spark, data_dir), "comment_count", as_of)


def average_point_count(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Average points over post observations, for each period."""
    return average_observed_post_metric(load_tables(spark, data_dir), "point_count", as_of)


def average_comment_tree_depth(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Average comment level: per comment over all time, per observation in scoped periods."""
    return average_comment_metric(load_tables(spark, data_dir), "level", as_of)


def average_comment_word_count(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Average stored word count of comments, weighted by observations in scoped periods."""
    return average_comment_metric(load_tables(spark, data_dir), "total_word_count", as_of)


# ---------------------------------------------------------------------------------------------
# Posts ranked at their best observation

def best_post_observations(t: ForumTables, order, as_of=None) -> DataFrame:
    """Per (period, post) the observation first in ``order``, joined to the post (orphan
    observations drop out)."""
    obs = t.feed_posts.select("feed_id", "post_id", "comment_count", "feed_rank", "point_count")
    tagged = with_all_period(obs, snapshot_scopes(t.feeds, as_of))
    best = one_per_key(tagged, ["period", "post_id"], [*order, F.col("feed_id").desc()])
    posts = t.posts.select(*POST_COLUMNS)
    return best.join(posts, best["post_id"] == posts["id"]).drop("post_id", "feed_id")


def ranked_posts(t: ForumTables, order, n: int, as_of=None) -> DataFrame:
    best = best_post_observations(t, order, as_of)
    top = top_n_per_group(best, ["period"], [*order, F.col("id")], n)
    return top.select(*RANKED_POST_COLUMNS)


def posts_highest_comment_count(spark: SparkSession, data_dir: str, n: int = 1, as_of=None) -> DataFrame:
    """Posts with the most comments, each at its observation with the most comments."""
    check_count(n)
    return ranked_posts(load_tables(spark, data_dir), [F.col("comment_count").desc()], n, as_of)


def posts_highest_point_count(spark: SparkSession, data_dir: str, n: int = 1, as_of=None) -> DataFrame:
    """Posts with the most points, each at its best-scoring observation."""
    check_count(n)
    return ranked_posts(load_tables(spark, data_dir), [F.col("point_count").desc()], n, as_of)


def top_posts(spark: SparkSession, data_dir: str, n: int = 3, as_of=None) -> DataFrame:
    """Best-ranked posts: each post at its best listing position, by rank then points."""
    check_count(n)
    order = [F.col("feed_rank").asc(), F.col("point_count").desc()]
    return ranked_posts(load_tables(spark, data_dir), order, n, as_of)


# ---------------------------------------------------------------------------------------------
# Counts over posts and comments seen in a period

def posts_by_period(t: ForumTables, as_of=None) -> DataFrame:
    return entities_by_period(t.posts, t.feed_posts, snapshot_scopes(t.feeds, as_of), "id", "post_id")


def comments_by_period(t: ForumTables, as_of=None) -> DataFrame:
    return entities_by_period(t.comments, t.feed_comments, snapshot_scopes(t.feeds, as_of),
                              "id", "comment_id")


def _filled(col: str):
    return F.col(col).isNotNull() & (F.col(col) != "")


def post_types(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Number of posts of each type, for each period (no limit)."""
    t = load_tables(spark, data_dir)
    return (posts_by_period(t, as_of)
            .groupBy("period", "type").agg(F.count(F.lit(1)).alias("type_count")))


def top_websites(spark: SparkSession, data_dir: str, n: int = 1, as_of=None) -> DataFrame:
    """Websites with the most posts, for each period; website is the exact stored string."""
    check_count(n)
    t = load_tables(spark, data_dir)
    counts = (posts_by_period(t, as_of).filter(_filled("website"))
              .groupBy("period", "website").agg(F.count(F.lit(1)).alias("link_count")))
    top = top_n_per_group(counts, ["period"], [F.col("link_count").desc(), F.col("website")], n)
    return top.select("period", "position", "website", "link_count")


def users_most_posts(spark: SparkSession, data_dir: str, n: int = 1, as_of=None) -> DataFrame:
    """Users who submitted the most posts, for each period."""
    check_count(n)
    t = load_tables(spark, data_dir)
    counts = (posts_by_period(t, as_of).filter(_filled("username"))
              .groupBy("period", "username").agg(F.count(F.lit(1)).alias("post_count")))
    top = top_n_per_group(counts, ["period"], [F.col("post_count").desc(), F.col("username")], n)
    return top.select("period", "position", "username", "post_count")


def comment_user_totals(t: ForumTables, as_of=None) -> DataFrame:
    """Per (period, username): comment_count and word_count over comments counted once each."""
    return (comments_by_period(t, as_of).filter(_filled("username"))
            .groupBy("period", "username")
            .agg(F.count(F.lit(1)).alias("comment_count"),
                 F.sum("total_word_count").cast("bigint").alias("word_count")))


def users_most_comments(spark: SparkSession, data_dir: str, n: int = 1, as_of=None) -> DataFrame:
    """Users who wrote the most comments, with their word totals, for each period."""
    check_count(n)
    totals = comment_user_totals(load_tables(spark, data_dir), as_of)
    order = [F.col("comment_count").desc(), F.col("word_count").desc(), F.col("username")]
    return (top_n_per_group(totals, ["period"], order, n)
            .select("period", "position", "username", "comment_count", "word_count"))


def users_most_words(spark: SparkSession, data_dir: str, n: int = 1, as_of=None) -> DataFrame:
    """Users whose comments hold the most words, for each period."""
    check_count(n)
    totals = comment_user_totals(load_tables(spark, data_dir), as_of)
    order = [F.col("word_count").desc(), F.col("comment_count").desc(), F.col("username")]
    return (top_n_per_group(totals, ["period"], order, n)
            .select("period", "position", "username", "comment_count", "word_count"))


def comments_highest_word_count(spark: SparkSession, data_dir: str, n: int = 1, as_of=None) -> DataFrame:
    """Longest comments by stored word count, for each period (each comment once)."""
    check_count(n)
    t = load_tables(spark, data_dir)
    top = top_n_per_group(comments_by_period(t, as_of), ["period"],
                          [F.col("total_word_count").desc(), F.col("id")], n)
    return top.select("period", "position", "id", "content", "created", "level", "parent_comment",
                      "post_id", "username", "total_word_count")


def snapshot_scope_rows(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The snapshots that make up the latest-snapshot, last-day and last-week periods."""
    return snapshot_scopes(load_tables(spark, data_dir).feeds, as_of)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each statistic returns.

def _avg_post_sql(metric: str) -> str:
    return f"""WITH {SCOPES_CTE},
obs AS (SELECT DISTINCT * FROM feed_posts),
tagged AS (
    SELECT 'all' AS period, {metric} AS v FROM obs
    UNION ALL SELECT s.period, o.{metric} FROM obs o JOIN scopes s ON o.feed_id = s.feed_id),
agg AS (SELECT period, sum(v) AS s, count(*) AS c FROM tagged GROUP BY period)
SELECT p.period, {rounded_mean_sql('a.s', 'a.c')} AS average
FROM periods p LEFT JOIN agg a ON a.period = p.period"""


def _avg_comment_sql(metric: str) -> str:
    return f"""WITH {SCOPES_CTE},
obs AS (SELECT DISTINCT comment_id, feed_id FROM feed_comments),
tagged AS (
    SELECT 'all' AS period, {metric} AS v FROM comments
    UNION ALL SELECT s.period, c.{metric} FROM obs o JOIN scopes s ON o.feed_id = s.feed_id
              JOIN comments c ON c.id = o.comment_id),
agg AS (SELECT period, sum(v) AS s, count(*) AS c FROM tagged GROUP BY period)
SELECT p.period, {rounded_mean_sql('a.s', 'a.c')} AS average
FROM periods p LEFT JOIN agg a ON a.period = p.period"""


AVERAGE_COMMENT_COUNT_SQL = _avg_post_sql("comment_count")
AVERAGE_POINT_COUNT_SQL = _avg_post_sql("point_count")
AVERAGE_COMMENT_TREE_DEPTH_SQL = _avg_comment_sql("level")
AVERAGE_COMMENT_WORD_COUNT_SQL = _avg_comment_sql("total_word_count")


def _ranked_posts_sql(order: str, n: int) -> str:
    return f"""WITH {SCOPES_CTE},
tagged AS (
    SELECT 'all' AS period, * FROM feed_posts
    UNION ALL SELECT s.period, o.* FROM feed_posts o JOIN scopes s ON o.feed_id = s.feed_id),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY period, post_id ORDER BY {order}, feed_id DESC) AS rn
        FROM tagged) WHERE rn = 1),
joined AS (
    SELECT b.period, p.id, p.created, p.link, p.title, p.type, p.username, p.website,
           b.comment_count, b.feed_rank, b.point_count
    FROM best b JOIN posts p ON p.id = b.post_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY {order}, id) AS position FROM joined)
SELECT period, CAST(position AS INT) AS position, id, created, link, title, type, username, website,
       comment_count, feed_rank, point_count
FROM ranked WHERE position <= {n}"""


POSTS_HIGHEST_COMMENT_COUNT_SQL = _ranked_posts_sql("comment_count DESC", 1)
POSTS_HIGHEST_POINT_COUNT_SQL = _ranked_posts_sql("point_count DESC", 1)
TOP_POSTS_SQL = _ranked_posts_sql("feed_rank ASC, point_count DESC", 3)


def _entities_sql(table: str, obs: str, obs_key: str) -> str:
    return f"""seen AS (SELECT DISTINCT s.period, o.{obs_key} AS id FROM {obs} o
                JOIN scopes s ON o.feed_id = s.feed_id),
ent AS (SELECT 'all' AS period, e.* FROM {table} e
        UNION ALL SELECT v.period, e.* FROM {table} e JOIN seen v ON v.id = e.id)"""


POST_TYPES_SQL = f"""WITH {SCOPES_CTE}, {_entities_sql('posts', 'feed_posts', 'post_id')}
SELECT period, type, count(*) AS type_count FROM ent GROUP BY period, type"""

TOP_WEBSITES_SQL = f"""WITH {SCOPES_CTE}, {_entities_sql('posts', 'feed_posts', 'post_id')},
agg AS (SELECT period, website, count(*) AS link_count FROM ent
        WHERE website IS NOT NULL AND website <> '' GROUP BY period, website),
ranked AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY link_count DESC, website) AS position FROM agg)
SELECT period, CAST(position AS INT) AS position, website, link_count FROM ranked WHERE position <= 1"""

USERS_MOST_POSTS_SQL = f"""WITH {SCOPES_CTE}, {_entities_sql('posts', 'feed_posts', 'post_id')},
agg AS (SELECT period, username, count(*) AS post_count FROM ent
        WHERE username IS NOT NULL AND username <> '' GROUP BY period, username),
ranked AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY post_count DESC, username) AS position FROM agg)
SELECT period, CAST(position AS INT) AS position, username, post_count FROM ranked WHERE position <= 1"""


def _users_comments_sql(order: str) -> str:
    return f"""WITH {SCOPES_CTE}, {_entities_sql('comments', 'feed_comments', 'comment_id')},
agg AS (SELECT period, username, count(*) AS comment_count, CAST(sum(total_word_count) AS BIGINT) AS word_count
        FROM ent WHERE username IS NOT NULL AND username <> '' GROUP BY period, username),
ranked AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY {order}, username) AS position FROM agg)
SELECT period, CAST(position AS INT) AS position, username, comment_count, word_count
FROM ranked WHERE position <= 1"""


USERS_MOST_COMMENTS_SQL = _users_comments_sql("comment_count DESC, word_count DESC")
USERS_MOST_WORDS_SQL = _users_comments_sql("word_count DESC, comment_count DESC")

COMMENTS_HIGHEST_WORD_COUNT_SQL = f"""WITH {SCOPES_CTE}, {_entities_sql('comments', 'feed_comments', 'comment_id')},
ranked AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY total_word_count DESC, id) AS position FROM ent)
SELECT period, CAST(position AS INT) AS position, id, content, created, level, parent_comment, post_id,
       username, total_word_count
FROM ranked WHERE position <= 1"""

SNAPSHOT_SCOPES_SQL = f"""WITH {SCOPES_CTE}
SELECT s.period, s.feed_id, f.created FROM scopes s JOIN feeds f ON f.feed_id = s.feed_id"""
