"""Engagement and activity reports: per snapshot, website, type, user, day and thread.

All are grouped aggregations with map-side partial aggregation, so a hot key (the site with
8% of posts, the heaviest users, the mega-thread) only ever moves one partial row per map task.
Exact medians are taken from per-key histograms rather than from collected value lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.functions.timefmt import utc_date, whole_minutes_between
from forumlens.plans.entities import latest_post_observation
from forumlens.sources.tables import ForumTables, load_tables


def snapshot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: posts shown with their point and comment totals, and comments seen."""
    t = load_tables(spark, data_dir)
    posts = (t.feed_posts.distinct().groupBy("feed_id")
             .agg(F.countDistinct("post_id").alias("n_posts"),
                  F.sum("point_count").cast("bigint").alias("points_sum"),
                  F.sum("comment_count").cast("bigint").alias("comments_sum"),
                  F.max("point_count").alias("best_point_count")))
    seen = (t.feed_comments.select("feed_id", "comment_id").distinct()
            .groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_comments_seen")))
    return (t.feeds.join(posts, "feed_id", "left").join(seen, "feed_id", "left")
            .select("feed_id", "created",
                    F.coalesce("n_posts", F.lit(0)).alias("n_posts"),
                    F.coalesce("points_sum", F.lit(0)).cast("bigint").alias("points_sum"),
                    F.coalesce("comments_sum", F.lit(0)).cast("bigint").alias("comments_sum"),
                    "best_point_count",
                    F.coalesce("n_comments_seen", F.lit(0)).alias("n_comments_seen")))


def posts_at_latest_observation(t: ForumTables) -> DataFrame:
    obs = latest_post_observation(t.feed_posts)
    posts = t.posts.select("id", "type", "website")
    return posts.join(obs, posts["id"] == obs["post_id"])


def website_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per website: observed posts and their points and comments at the latest observation."""
    latest = posts_at_latest_observation(load_tables(spark, data_dir))
    return (latest.filter(F.col("website").isNotNull() & (F.col("website") != ""))
            .groupBy("website")
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.sum("point_count").cast("bigint").alias("points_sum"),
                 F.sum("comment_count").cast("bigint").alias("comments_sum"))
            .withColumn("avg_points", F.col("points_sum") / F.col("n_posts")))


def type_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post type: mean points and comments of observed posts at their latest observation."""
    latest = posts_at_latest_observation(load_tables(spark, data_dir))
    return (latest.groupBy("type")
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.avg("point_count").alias("avg_points"),
                 F.avg("comment_count").alias("avg_comments"),
                 F.max("point_count").alias("max_points")))


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments, words and threads per user per UTC day of writing."""
    t = load_tables(spark, data_dir)
    return (t.comments.filter(F.col("username").isNotNull() & (F.col("username") != ""))
            .groupBy("username", utc_date(F.col("created")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_comments"),
                 F.sum("total_word_count").cast("bigint").alias("word_count"),
                 F.countDistinct("post_id").alias("n_threads")))


def comment_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: comments, lower median and maximum delay (whole minutes) after posting.

    The median comes from a histogram per post (count per delay minute) with a running sum,
    so even the mega-thread is reduced map-side before it is ordered.
    """
    t = load_tables(spark, data_dir)
    posts = t.posts.select(F.col("id").alias("post_id"), F.col("created").alias("posted"))
    delays = (t.comments.select("post_id", "created").join(posts, "post_id")
              .select("post_id", whole_minutes_between(F.col("posted"), F.col("created")).alias("delay")))
    hist = delays.groupBy("post_id", "delay").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("post_id").orderBy("delay")
    cum = hist.select("post_id", "delay",
                      F.sum("k").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
                      F.sum("k").over(Window.partitionBy("post_id")).alias("n"))
    return (cum.groupBy("post_id")
            .agg(F.max("n").alias("n_comments"),
                 F.min(F.when(F.col("cum") * 2 >= F.col("n"), F.col("delay"))).alias("median_delay"),
                 F.max("delay").alias("max_delay")))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: posts, comments, threads joined, first and last activity."""
    t = load_tables(spark, data_dir)
    named = F.col("username").isNotNull() & (F.col("username") != "")
    posts = t.posts.filter(named).select("username", "created", F.lit(1).alias("is_post"),
                                         F.lit(None).cast("bigint").alias("thread"))
    comments = t.comments.filter(named).select("username", "created", F.lit(0).alias("is_post"),
                                               F.col("post_id").alias("thread"))
    return (posts.unionByName(comments).groupBy("username")
            .agg(F.sum("is_post").cast("bigint").alias("n_posts"),
                 F.sum(1 - F.col("is_post")).cast("bigint").alias("n_comments"),
                 F.countDistinct("thread").alias("threads_joined"),
                 F.min("created").alias("first_active"),
                 F.max("created").alias("last_active")))


def thread_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post_id in comments: size, depth, roots, detached replies and distinct users."""
    t = load_tables(spark, data_dir)
    return (t.comments.groupBy("post_id")
            .agg(F.count(F.lit(1)).alias("n_comments"),
                 F.max("level").alias("max_level"),
                 F.count(F.when(F.col("level") == 0, 1)).alias("n_roots"),
                 F.count(F.when((F.col("level") > 0) & F.col("parent_comment").isNull(), 1)).alias("n_detached"),
                 F.countDistinct(F.when(F.col("username") != "", F.col("username"))).alias("n_users")))


def post_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose stored type disagrees with the title rule."""
    t = load_tables(spark, data_dir)
    title = F.col("title")
    rule = (F.when(F.col("type") == "job", "job")
            .when(title.contains("Show HN:"), "show")
            .when(title.contains("Ask HN:"), "ask")
            .otherwise("article"))
    return (t.posts.select("id", "title", "type", rule.alias("rule_type"))
            .filter(~F.col("type").eqNullSafe(F.col("rule_type"))))


def link_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per normalised host of their http(s) link."""
    from forumlens.functions.text import link_host

    t = load_tables(spark, data_dir)
    return (t.posts.select(link_host(F.col("link")).alias("host")).filter(F.col("host").isNotNull())
            .groupBy("host").agg(F.count(F.lit(1)).alias("post_count")))


def word_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments whose stored word count disagrees with the white-space tokens of content."""
    from forumlens.functions.text import whitespace_word_count

    t = load_tables(spark, data_dir)
    return (t.comments.select("id", F.col("total_word_count").alias("stored"),
                              whitespace_word_count(F.col("content")).alias("computed"))
            .filter((F.col("stored") != 0) & (F.col("stored") != F.col("computed"))))


def user_rollup_frame(t: ForumTables) -> DataFrame:
    obs = t.feed_comments.distinct()
    comments = t.comments.select("id", "username", "total_word_count")
    return (obs.join(comments, obs["comment_id"] == comments["id"])
            .filter(F.col("username").isNotNull() & (F.col("username") != ""))
            .groupBy("feed_id", "username")
            .agg(F.count(F.lit(1)).alias("comment_count"),
                 F.sum("total_word_count").cast("bigint").alias("word_count")))


def user_rollup_per_feed(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Per snapshot and user: comments on display and their words, written partitioned by feed.

    Small feeds share a task and a large one is spread over several, so files keep to the session's advisory partition size.
    """
    from forumlens.session import scratch_path

    path = out_path or scratch_path(spark, "user_rollup_per_feed")
    (user_rollup_frame(load_tables(spark, data_dir))
     .hint("rebalance", "feed_id").write.mode("errorifexists").partitionBy("feed_id").parquet(path))
    return spark.read.parquet(path).select(F.col("feed_id").cast("bigint"), "username", "comment_count",
                                           "word_count")


SNAPSHOT_SUMMARY_SQL = """
WITH p AS (SELECT feed_id, count(DISTINCT post_id) AS n_posts, CAST(sum(point_count) AS BIGINT) AS points_sum,
                  CAST(sum(comment_count) AS BIGINT) AS comments_sum, max(point_count) AS best_point_count
           FROM (SELECT DISTINCT * FROM feed_posts) GROUP BY feed_id),
c AS (SELECT feed_id, count(DISTINCT comment_id) AS n_comments_seen FROM feed_comments GROUP BY feed_id)
SELECT f.feed_id, f.created, coalesce(p.n_posts, 0) AS n_posts, coalesce(p.points_sum, 0) AS points_sum,
       coalesce(p.comments_sum, 0) AS comments_sum, p.best_point_count, coalesce(c.n_comments_seen, 0) AS n_comments_seen
FROM feeds f LEFT JOIN p ON p.feed_id = f.feed_id LEFT JOIN c ON c.feed_id = f.feed_id"""

_LATEST_OBS = """(SELECT * FROM feed_posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY feed_id DESC) = 1)"""

WEBSITE_ENGAGEMENT_SQL = f"""
SELECT p.website, count(*) AS n_posts, CAST(sum(o.point_count) AS BIGINT) AS points_sum,
       CAST(sum(o.comment_count) AS BIGINT) AS comments_sum, sum(o.point_count) / count(*) AS avg_points
FROM posts p JOIN {_LATEST_OBS} o ON o.post_id = p.id
WHERE p.website IS NOT NULL AND p.website <> '' GROUP BY p.website"""

TYPE_ENGAGEMENT_SQL = f"""
SELECT p.type, count(*) AS n_posts, avg(o.point_count) AS avg_points, avg(o.comment_count) AS avg_comments,
       max(o.point_count) AS max_points
FROM posts p JOIN {_LATEST_OBS} o ON o.post_id = p.id GROUP BY p.type"""

USER_DAILY_ACTIVITY_SQL = """
SELECT username, CAST(created AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_comments,
       CAST(sum(total_word_count) AS BIGINT) AS word_count, count(DISTINCT post_id) AS n_threads
FROM comments WHERE username <> '' GROUP BY 1, 2"""

COMMENT_LATENCY_SQL = """
WITH d AS (SELECT c.post_id, CAST(floor((epoch_us(c.created) - epoch_us(p.created)) / 60000000) AS BIGINT) AS delay
           FROM comments c JOIN posts p ON p.id = c.post_id)
SELECT post_id, count(*) AS n_comments, quantile_disc(delay, 0.5) AS median_delay, max(delay) AS max_delay
FROM d GROUP BY post_id"""

USER_PROFILES_SQL = """
WITH a AS (SELECT username, created, 1 AS is_post, CAST(NULL AS BIGINT) AS thread FROM posts
           WHERE username IS NOT NULL AND username <> ''
           UNION ALL SELECT username, created, 0, post_id FROM comments WHERE username IS NOT NULL AND username <> '')
SELECT username, CAST(sum(is_post) AS BIGINT) AS n_posts, CAST(sum(1 - is_post) AS BIGINT) AS n_comments,
       count(DISTINCT thread) AS threads_joined, min(created) AS first_active, max(created) AS last_active
FROM a GROUP BY username"""

THREAD_SHAPE_SQL = """
SELECT post_id, count(*) AS n_comments, max(level) AS max_level,
       count(*) FILTER (WHERE level = 0) AS n_roots,
       count(*) FILTER (WHERE level > 0 AND parent_comment IS NULL) AS n_detached,
       count(DISTINCT username) FILTER (WHERE username <> '') AS n_users
FROM comments GROUP BY post_id"""

POST_TYPE_AUDIT_SQL = """
SELECT * FROM (
  SELECT id, title, type,
         CASE WHEN type = 'job' THEN 'job' WHEN contains(title, 'Show HN:') THEN 'show'
              WHEN contains(title, 'Ask HN:') THEN 'ask' ELSE 'article' END AS rule_type
  FROM posts) WHERE type IS DISTINCT FROM rule_type"""

LINK_HOST_COUNTS_SQL = """
WITH h AS (
  SELECT regexp_replace(lower(regexp_replace(regexp_extract(link, '^[hH][tT][tT][pP][sS]?://([^/?#]*)', 1), ':[^:]*$', '')),
                        '^www\\.', '') AS host
  FROM posts WHERE regexp_matches(link, '^[hH][tT][tT][pP][sS]?://'))
SELECT host, count(*) AS post_count FROM h GROUP BY host"""

WORD_COUNT_AUDIT_SQL = """
SELECT * FROM (
  SELECT id, total_word_count AS stored,
         CAST(len(regexp_extract_all(content, '[^\\s\\x{85}\\p{Z}\\x{1c}-\\x{1f}]+')) AS INT) AS computed
  FROM comments) WHERE stored <> 0 AND stored <> computed"""

USER_ROLLUP_PER_FEED_SQL = """
SELECT o.feed_id, c.username, count(*) AS comment_count, CAST(sum(c.total_word_count) AS BIGINT) AS word_count
FROM (SELECT DISTINCT * FROM feed_comments) o JOIN comments c ON c.id = o.comment_id
WHERE c.username IS NOT NULL AND c.username <> '' GROUP BY o.feed_id, c.username"""
