"""Entities at their latest observation, lookups and observation histories.

Entity columns are written once; metrics are re-observed in every snapshot.  The current
version of a post or comment is therefore its row joined to the observation with the
greatest feed_id.  Per-entity groups here are bounded by the number of snapshots (the feeds
table does not grow with the data), so windows and collected histories stay small per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators.ranking import one_per_key
from forumlens.session import scratch_path
from forumlens.sources.tables import ForumTables, load_tables

POST_COLUMNS = ("id", "created", "link", "title", "type", "username", "website")
COMMENT_COLUMNS = ("id", "content", "created", "level", "parent_comment", "post_id", "username")


def latest_post_observation(feed_posts: DataFrame) -> DataFrame:
    """Per post_id the observation with the greatest feed_id (repeats are equal rows)."""
    return one_per_key(feed_posts, ["post_id"], [F.col("feed_id").desc()])


def latest_comment_observation(feed_comments: DataFrame) -> DataFrame:
    """Per comment_id the observation with the greatest feed_id (lowest rank on a conflict)."""
    return one_per_key(feed_comments, ["comment_id"], [F.col("feed_id").desc(), F.col("feed_rank")])


def latest_posts_frame(t: ForumTables) -> DataFrame:
    obs = latest_post_observation(t.feed_posts)
    posts = t.posts.select(*POST_COLUMNS)
    return (posts.join(obs, posts["id"] == obs["post_id"])
            .select(*POST_COLUMNS, "comment_count", "feed_rank", "point_count", "feed_id"))


def latest_comments_frame(t: ForumTables) -> DataFrame:
    obs = latest_comment_observation(t.feed_comments)
    comments = t.comments.select(*COMMENT_COLUMNS)
    return (comments.join(obs, comments["id"] == obs["comment_id"])
            .select(*COMMENT_COLUMNS, "feed_rank", "feed_id"))


def save_keyed_by_id(df: DataFrame, path: str, key: str = "id") -> None:
    """Write ``df`` as a Parquet table clustered by ``key``: rows with one key share a file and
    files hold sorted keys, so point lookups prune by Parquet min/max statistics."""
    (df.repartitionByRange(key).sortWithinPartitions(key)
       .write.mode("errorifexists").parquet(path))


def latest_posts(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Current version of every observed post, written as a table keyed by post id.

    The table goes to ``out_path`` (default: a fresh folder below the checkpoint root) and
    the written table is returned.
    """
    path = out_path or scratch_path(spark, "latest_posts")
    save_keyed_by_id(latest_posts_frame(load_tables(spark, data_dir)), path)
    return spark.read.parquet(path)


def latest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every observed comment with its latest page rank."""
    return latest_comments_frame(load_tables(spark, data_dir))


def lookup_post(spark: SparkSession, data_dir: str, post_id: int | None = None) -> DataFrame:
    """One post with the metrics of its latest observation (no row if absent or unobserved).

    Without ``post_id`` the headline is looked up: the rank-1 post of the latest snapshot.
    """
    t = load_tables(spark, data_dir)
    if post_id is None:
        latest_feed = t.feeds.select(F.max(F.struct("created", "feed_id"))["feed_id"]).scalar()
        target = (t.feed_posts.filter(F.col("feed_id") == latest_feed)
                  .select(F.min(F.struct("feed_rank", "post_id"))["post_id"]).scalar())
    else:
        target = F.lit(post_id).cast("bigint")
    posts = t.posts.filter(F.col("id") == target).select(*POST_COLUMNS)
    obs = latest_post_observation(t.feed_posts.filter(F.col("post_id") == target))
    return (posts.join(obs, posts["id"] == obs["post_id"])
            .select(*POST_COLUMNS, "comment_count", "feed_rank", "point_count", "feed_id"))


def lookup_comment(spark: SparkSession, data_dir: str, comment_id: int | None = None) -> DataFrame:
    """One comment with the page rank of its latest observation.

    Without ``comment_id`` the most recently observed comment (greatest feed_id, then id) is
    looked up.
    """
    t = load_tables(spark, data_dir)
    if comment_id is None:
        target = t.feed_comments.select(F.max(F.struct("feed_id", "comment_id"))["comment_id"]).scalar()
    else:
        target = F.lit(comment_id).cast("bigint")
    comments = t.comments.filter(F.col("id") == target).select(*COMMENT_COLUMNS)
    obs = latest_comment_observation(t.feed_comments.filter(F.col("comment_id") == target))
    return (comments.join(obs, comments["id"] == obs["comment_id"])
            .select(*COMMENT_COLUMNS, "feed_rank", "feed_id"))


def post_feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each post, its distinct observations ordered by snapshot."""
    t = load_tables(spark, data_dir)
    obs = t.feed_posts.distinct().join(t.posts.select(F.col("id").alias("post_id")), "post_id", "left_semi")
    return (obs.groupBy("post_id")
            .agg(F.sort_array(F.collect_list(F.struct("feed_id", "feed_rank", "point_count",
                                                      "comment_count"))).alias("history"))
            .select("post_id", F.size("history").cast("bigint").alias("n_observations"), "history"))


def comment_feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each comment, the snapshots it was seen in and its rank there."""
    t = load_tables(spark, data_dir)
    obs = (t.feed_comments.distinct()
           .join(t.comments.select(F.col("id").alias("comment_id")), "comment_id", "left_semi"))
    return (obs.groupBy("comment_id")
            .agg(F.sort_array(F.collect_list(F.struct("feed_id", "feed_rank"))).alias("history"))
            .select("comment_id", F.size("history").cast("bigint").alias("n_observations"), "history"))


def post_comments_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each post with comments, the ids of its comments in order of creation."""
    t = load_tables(spark, data_dir)
    comments = t.comments.select("post_id", "created", "id").join(
        t.posts.select(F.col("id").alias("post_id")), "post_id", "left_semi")
    return (comments.groupBy("post_id")
            .agg(F.sort_array(F.collect_list(F.struct("created", "id"))).alias("__c"))
            .select("post_id", F.size("__c").cast("bigint").alias("n_comments"),
                    F.transform("__c", lambda c: c["id"]).alias("comment_ids")))


def timed_observations(t: ForumTables) -> DataFrame:
    """Distinct post observations with their snapshot time (observations without a feed drop)."""
    return t.feed_posts.distinct().join(t.feeds, "feed_id")


def post_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post, how rank, points and comments evolved across its snapshots."""
    obs = timed_observations(load_tables(spark, data_dir))
    when = F.struct("created", "feed_id")
    return (obs.groupBy("post_id")
            .agg(F.count(F.lit(1)).alias("n_observations"),
                 F.min("created").alias("first_seen"),
                 F.max("created").alias("last_seen"),
                 F.min("feed_rank").alias("best_rank"),
                 F.max("point_count").alias("peak_points"),
                 F.max("comment_count").alias("peak_comments"),
                 (F.max_by("point_count", when) - F.min_by("point_count", when)).alias("points_gained")))


def time_to_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after posting each post first appeared in a snapshot."""
    t = load_tables(spark, data_dir)
    first = (timed_observations(t).groupBy("post_id")
             .agg(F.min(F.struct("created", "feed_id")).alias("__first")))
    posts = t.posts.select("id", "type", F.col("created").alias("posted"))
    return (posts.join(first, posts["id"] == first["post_id"])
            .select(F.col("id").alias("post_id"), "type",
                    F.col("__first.feed_id").alias("first_feed_id"),
                    F.col("__first.created").alias("first_seen"),
                    (F.floor((F.unix_micros("__first.created") - F.unix_micros("posted")) / 60_000_000)
                     .cast("bigint").alias("minutes_to_listing"))))


def rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every post observation, rank and points change since the previous observation."""
    from pyspark.sql import Window

    obs = timed_observations(load_tables(spark, data_dir))
    w = Window.partitionBy("post_id").orderBy("created", "feed_id")
    return obs.select(
        "post_id", "feed_id", "feed_rank",
        F.lag("feed_id").over(w).alias("prev_feed_id"),
        (F.col("feed_rank") - F.lag("feed_rank").over(w)).alias("rank_delta"),
        (F.col("point_count") - F.lag("point_count").over(w)).alias("points_delta"))


LATEST_POSTS_SQL = """
SELECT p.id, p.created, p.link, p.title, p.type, p.username, p.website,
       o.comment_count, o.feed_rank, o.point_count, o.feed_id
FROM posts p JOIN (SELECT * FROM feed_posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY feed_id DESC) = 1) o
  ON o.post_id = p.id"""

LATEST_COMMENTS_SQL = """
SELECT c.id, c.content, c.created, c.level, c.parent_comment, c.post_id, c.username, o.feed_rank, o.feed_id
FROM comments c JOIN (SELECT * FROM feed_comments
                      QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY feed_id DESC, feed_rank) = 1) o
  ON o.comment_id = c.id"""

POST_FEED_HISTORY_SQL = """
SELECT post_id, count(*) AS n_observations,
       list({'feed_id': feed_id, 'feed_rank': feed_rank, 'point_count': point_count, 'comment_count': comment_count}
            ORDER BY feed_id, feed_rank, point_count, comment_count) AS history
FROM (SELECT DISTINCT * FROM feed_posts) o WHERE post_id IN (SELECT id FROM posts) GROUP BY post_id"""

COMMENT_FEED_HISTORY_SQL = """
SELECT comment_id, count(*) AS n_observations,
       list({'feed_id': feed_id, 'feed_rank': feed_rank} ORDER BY feed_id, feed_rank) AS history
FROM (SELECT DISTINCT * FROM feed_comments) o WHERE comment_id IN (SELECT id FROM comments) GROUP BY comment_id"""

POST_TRAJECTORY_SQL = """
WITH o AS (SELECT DISTINCT fp.*, f.created FROM feed_posts fp JOIN feeds f ON f.feed_id = fp.feed_id)
SELECT post_id, count(*) AS n_observations, min(created) AS first_seen, max(created) AS last_seen,
       min(feed_rank) AS best_rank, max(point_count) AS peak_points, max(comment_count) AS peak_comments,
       arg_max(point_count, (created, feed_id)) - arg_min(point_count, (created, feed_id)) AS points_gained
FROM o GROUP BY post_id"""

TIME_TO_LISTING_SQL = """
WITH o AS (SELECT DISTINCT fp.feed_id, fp.post_id, f.created FROM feed_posts fp JOIN feeds f ON f.feed_id = fp.feed_id),
first AS (SELECT post_id, arg_min(feed_id, (created, feed_id)) AS first_feed_id, min(created) AS first_seen
          FROM o GROUP BY post_id)
SELECT p.id AS post_id, p.type, f.first_feed_id, f.first_seen,
       CAST(floor((epoch_us(f.first_seen) - epoch_us(p.created)) / 60000000) AS BIGINT) AS minutes_to_listing
FROM posts p JOIN first f ON f.post_id = p.id"""

RANK_CHANGES_SQL = """
WITH o AS (SELECT DISTINCT fp.*, f.created FROM feed_posts fp JOIN feeds f ON f.feed_id = fp.feed_id)
SELECT post_id, feed_id, feed_rank,
       lag(feed_id) OVER w AS prev_feed_id,
       feed_rank - lag(feed_rank) OVER w AS rank_delta,
       point_count - lag(point_count) OVER w AS points_delta
FROM o WINDOW w AS (PARTITION BY post_id ORDER BY created, feed_id)"""

POST_COMMENTS_ORDERED_SQL = """
SELECT post_id, count(*) AS n_comments, list(id ORDER BY created, id) AS comment_ids
FROM comments WHERE post_id IN (SELECT id FROM posts) GROUP BY post_id"""


def thread_comment_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment of an existing post with its 1-based place in the thread's order of
    creation (created, then id): the row form of post_comments_ordered, for threads of any size.

    Rows are range-partitioned on (post_id, created, id), so a huge thread is spread over
    several tasks; each task numbers its own rows of a thread, and a prefix sum over the
    per-task counts of that thread (one row per task) gives each task's offset.
    """
    from pyspark.sql import Window

    from forumlens.session import checkpoint_root

    checkpoint_root(spark)
    t = load_tables(spark, data_dir)
    # The task number of a row depends on sampled range bounds, so the numbered rows are
    # checkpointed: a recomputation after a lost executor cannot move a row to another task.
    rows = (t.comments.select("post_id", "id", "created")
            .join(t.posts.select(F.col("id").alias("post_id")), "post_id", "left_semi")
            .repartitionByRange("post_id", "created", "id")
            .withColumn("__part", F.spark_partition_id())
            .checkpoint())
    local = rows.withColumn("__local", F.row_number().over(
        Window.partitionBy("__part", "post_id").orderBy("created", "id")))
    counts = rows.groupBy("post_id", "__part").agg(F.count(F.lit(1)).alias("__k"))
    before = Window.partitionBy("post_id").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("post_id", "__part", F.coalesce(F.sum("__k").over(before), F.lit(0)).alias("__off"))
    return (local.join(offsets, ["post_id", "__part"])
            .select("post_id", F.col("id").alias("comment_id"), "created",
                    (F.col("__off") + F.col("__local")).cast("bigint").alias("seq")))


def post_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every distinct post observation after the first: points and comments gained per
    hour since the post's previous observation (snapshots ordered by created, then feed_id)."""
    from pyspark.sql import Window

    obs = timed_observations(load_tables(spark, data_dir))
    w = Window.partitionBy("post_id").orderBy("created", "feed_id")
    hours = (F.unix_micros("created") - F.unix_micros(F.lag("created").over(w))) / F.lit(3_600_000_000)
    return (obs.select("post_id", "feed_id", "created",
                       (F.col("point_count") - F.lag("point_count").over(w)).alias("points_gained"),
                       (F.col("comment_count") - F.lag("comment_count").over(w)).alias("comments_gained"),
                       hours.alias("hours"))
            .filter(F.col("hours").isNotNull())
            .select("post_id", "feed_id", "created", "points_gained", "comments_gained", "hours",
                    F.when(F.col("hours") > 0, F.col("points_gained") / F.col("hours")).alias("points_per_hour"),
                    F.when(F.col("hours") > 0, F.col("comments_gained") / F.col("hours")).alias("comments_per_hour")))


THREAD_COMMENT_SEQUENCE_SQL = """
SELECT post_id, id AS comment_id, created, row_number() OVER (PARTITION BY post_id ORDER BY created, id) AS seq
FROM comments WHERE post_id IN (SELECT id FROM posts)"""

POST_VELOCITY_SQL = """
WITH o AS (SELECT DISTINCT fp.*, f.created FROM feed_posts fp JOIN feeds f ON f.feed_id = fp.feed_id),
d AS (SELECT post_id, feed_id, created, point_count - lag(point_count) OVER w AS points_gained,
             comment_count - lag(comment_count) OVER w AS comments_gained,
             (epoch_us(created) - epoch_us(lag(created) OVER w)) / 3600000000 AS hours
      FROM o WINDOW w AS (PARTITION BY post_id ORDER BY created, feed_id))
SELECT post_id, feed_id, created, points_gained, comments_gained, hours,
       CASE WHEN hours > 0 THEN points_gained / hours END AS points_per_hour,
       CASE WHEN hours > 0 THEN comments_gained / hours END AS comments_per_hour
FROM d WHERE hours IS NOT NULL"""
