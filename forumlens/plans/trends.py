"""Posts on the rise: the fastest gains of points, and a forecast of how many a new post will reach."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.operators.ranking import one_per_key, top_n_per_group
from forumlens.operators.scope import check_count, snapshot_scopes, with_all_period
from forumlens.sources.tables import ForumTables, load_tables

# Earlier posts teach the forecast once they have been watched for so long, in groups of at least so many.
WATCHED_DAYS = 2
GROUP_POSTS = 10
# A post that is younger counts as this old when its pace is taken.
LEAST_HOURS = 0.5


def known_observations(t: ForumTables) -> DataFrame:
    """Distinct observations of existing posts, with the time of their snapshot."""
    return t.feed_posts.distinct().join(t.feeds, "feed_id").join(t.posts.select(F.col("id").alias("post_id"), "title", F.col("created").alias("posted")), "post_id")


def rising_posts(spark: SparkSession, data_dir: str, n: int = 1, as_of=None) -> DataFrame:
    """Per period, the ``n`` posts that gained the most points per hour between two snapshots in a row.

    A gain counts in the periods of its later snapshot, and each post once with its fastest one.
    """
    check_count(n)
    t = load_tables(spark, data_dir)
    history = Window.partitionBy("post_id").orderBy("created", "feed_id")
    before = F.lag(F.struct("feed_id", "created", "point_count")).over(history)
    gains = known_observations(t).withColumn("before", before).where("before is not null and created > before.created").select(
        F.col("post_id").alias("id"), "title", F.col("before.feed_id").alias("prev_feed_id"), "feed_id",
        (F.col("point_count") - F.col("before.point_count")).cast("long").alias("points_gained"),
        ((F.unix_micros("created") - F.unix_micros("before.created")) / F.lit(3_600_000_000)).alias("hours"))
    gains = gains.withColumn("points_per_hour", F.col("points_gained") / F.col("hours"))
    tagged = with_all_period(gains, snapshot_scopes(t.feeds, as_of))
    fastest = one_per_key(tagged, ["period", "id"], [F.desc("points_per_hour"), F.desc("feed_id")])
    return top_n_per_group(fastest, ["period"], [F.desc("points_per_hour"), F.col("id")], n).select(
        "period", "position", "id", "title", "prev_feed_id", "feed_id", "points_gained", "points_per_hour")


def score_forecast(spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """For posts first seen at or after ``cutoff`` (a week before the last snapshot by default): the points that they had then,
    those that they are forecast to reach, and those that they reached.

    The best sign of what a post will gain is its pace, the points per hour since it was posted.  The forecast adds as many hours
    of that pace as the median post added that began at about the same pace (or any post, where fewer than ``GROUP_POSTS`` did).
    Only snapshots before the cutoff are learnt from, and nothing is used that was seen of a post after its first observation.
    """
    t = load_tables(spark, data_dir)
    limit = F.lit(cutoff).cast("timestamp") if cutoff else t.feeds.select(F.max("created") - F.make_dt_interval(F.lit(7))).scalar()
    age = (F.unix_micros("first.created") - F.unix_micros("first.posted")) / F.lit(3_600_000_000)
    posts = known_observations(t).groupBy("post_id").agg(
        F.min(F.struct("created", "feed_id", "point_count", "posted")).alias("first"), F.max("point_count").alias("most"),
        F.max(F.when(F.col("created") < limit, F.col("point_count"))).alias("most_early")).select(
        "post_id", "first.created", F.col("first.point_count").alias("first_points"), "most", "most_early",
        F.greatest(F.lit(1.0), F.col("first.point_count") / F.greatest(age, F.lit(LEAST_HOURS))).alias("pace"))
    posts = posts.withColumn("about", F.floor(2 * F.log2("pace")))
    known = posts.where(F.col("created") < limit - F.make_dt_interval(F.lit(WATCHED_DAYS)))
    hours = F.percentile_approx((F.col("most_early") - F.col("first_points")) / F.col("pace"), F.lit(0.5), F.lit(10_000))
    alike = known.groupBy("about").agg(hours.alias("hours"), F.count("*").alias("n")).where(F.col("n") >= GROUP_POSTS)
    any_post = known.agg(hours).first()[0] or 0.0
    gain = F.col("pace") * F.coalesce("hours", F.lit(any_post))
    return posts.where(F.col("created") >= limit).join(alike, "about", "left").select(
        "post_id", "first_points", F.greatest(F.lit(0.0), F.col("first_points") + gain).alias("predicted_points"),
        F.col("most").alias("actual_points"))
