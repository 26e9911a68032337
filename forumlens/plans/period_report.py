"""All statistics of one period in one table.

The period's snapshots are looked up first, so that only their observations are read.  Posts and comments are then reduced once
each, to rows that hold all that the statistics need, and written; the statistics read these small tables instead of joining
observations again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.numeric import rounded_mean
from forumlens.functions.text import TITLE_NOISE_WORDS
from forumlens.operators.ranking import top_n_per_group
from forumlens.operators.scope import check_count, check_period, snapshot_scopes
from forumlens.operators.words import word_entries, word_stats
from forumlens.plans.text_stats import MIN_WORD_LENGTH
from forumlens.session import scratch_path
from forumlens.sources.tables import ForumTables, load_tables

TOP_POSTS = 3


def period_observations(t: ForumTables, period: str, as_of=None) -> tuple[DataFrame, DataFrame]:
    """Distinct post and comment observations of the period's snapshots; for ``all``, every one.

    The feeds table has one row per crawl, so the driver can hold a week's ids and filter the scans by them.
    """
    posts, comments = t.feed_posts, t.feed_comments.select("comment_id", "feed_id")
    if period != "all":
        feeds = [r["feed_id"] for r in snapshot_scopes(t.feeds, as_of, (period,)).select("feed_id").collect()]
        posts, comments = (df.where(F.col("feed_id").isin(feeds)) for df in (posts, comments))
    return posts.distinct(), comments.distinct()


def period_posts(t: ForumTables, observations: DataFrame, period: str) -> DataFrame:
    """Posts seen in the period (all posts for ``all``), each with its most comments, most points and best rank."""
    best = observations.groupBy("post_id").agg(
        F.max("comment_count").alias("comment_count"), F.max("point_count").alias("point_count"),
        F.min(F.struct("feed_rank", (-F.col("point_count")).alias("less_points"))).alias("best"))
    posts = t.posts.select("id", "title", "type", "username", "website")
    return posts.join(best, posts["id"] == best["post_id"], "left" if period == "all" else "inner").drop("post_id")


def period_comments(t: ForumTables, observations: DataFrame, period: str) -> DataFrame:
    """Comments seen in the period with the number of snapshots that they were seen in; for ``all``, every comment once."""
    comments = t.comments.select("id", "level", "username", "total_word_count")
    if period == "all":
        return comments.withColumn("seen", F.lit(1).cast("long"))
    seen = observations.groupBy("comment_id").agg(F.count("*").alias("seen"))
    return comments.join(seen, comments["id"] == seen["comment_id"]).drop("comment_id")


def _single(df: DataFrame, value) -> DataFrame:
    return df.agg(value.cast("long").alias("value")).select(F.lit(1).alias("position"), F.lit(None).cast("string").alias("label"), "value")


def _top(df: DataFrame, n: int, label: str, value: str, order) -> DataFrame:
    """The first ``n`` rows.  Every task keeps at most ``n`` rows of its own before they meet."""
    return top_n_per_group(df, [], [*order, F.col(label)], n).select(
        "position", F.col(label).cast("string").alias("label"), F.col(value).cast("long").alias("value"))


def _counted(df: DataFrame, key: str, n: int, order=("rows",)) -> DataFrame:
    """The values of ``key`` with the most ``rows`` or, of comments, ``words``."""
    words = F.sum("total_word_count") if "words" in order else F.lit(None)
    counts = df.where(F.col(key).isNotNull() & (F.col(key) != "")).groupBy(key).agg(F.count("*").alias("rows"), words.alias("words"))
    return _top(counts, n, key, order[0], [*map(F.desc, order)])


def _words(df: DataFrame, text: str, stop_words: DataFrame, n: int, drop=()) -> DataFrame:
    stats = word_stats(word_entries(df, F.col(text), [], stop_words, MIN_WORD_LENGTH, drop))
    return _top(stats, n, "word", "nentry", [F.desc("nentry"), F.desc("ndoc")])


def period_report(spark: SparkSession, data_dir: str, period: str = "day", n: int | None = None, as_of=None) -> DataFrame:
    """(statistic, position, label, value) of all sixteen statistics for one period.

    ``n`` is the length of ranked answers: 1 to 100, by default 3 for top_posts and 1 for the others.  An unknown period or
    another ``n`` is a ValueError.  Averages have no label; post types are all listed.
    """
    check_period(period)
    top = check_count(n) if n is not None else 1
    t, path = load_tables(spark, data_dir), scratch_path(spark, "period_report")
    post_obs, comment_obs = period_observations(t, period, as_of)
    period_posts(t, post_obs, period).write.parquet(f"{path}/posts")
    period_comments(t, comment_obs, period).write.parquet(f"{path}/comments")
    posts, comments = (spark.read.parquet(f"{path}/{name}") for name in ("posts", "comments"))
    observed = posts.where("best is not null")
    texts = t.comments.select("id", "content")
    if period != "all":
        texts = texts.join(comments.select("id"), "id", "left_semi")
    types = posts.groupBy("type").agg(F.count("*").alias("rows"))
    found = {
        "average_comment_count": _single(post_obs, rounded_mean(F.sum("comment_count"), F.count("*"))),
        "average_point_count": _single(post_obs, rounded_mean(F.sum("point_count"), F.count("*"))),
        "average_comment_tree_depth": _single(comments, rounded_mean(F.sum(F.col("level") * F.col("seen")), F.sum("seen"))),
        "average_comment_word_count": _single(comments, rounded_mean(F.sum(F.col("total_word_count") * F.col("seen")), F.sum("seen"))),
        "posts_highest_comment_count": _top(observed, top, "id", "comment_count", [F.desc("comment_count")]),
        "posts_highest_point_count": _top(observed, top, "id", "point_count", [F.desc("point_count")]),
        "top_posts": _top(observed.withColumn("feed_rank", F.col("best.feed_rank")), n or TOP_POSTS, "id", "feed_rank", [F.col("best")]),
        "post_types": _top(types, types.count() or 1, "type", "rows", [F.desc("rows")]),
        "top_websites": _counted(posts, "website", top),
        "users_most_posts": _counted(posts, "username", top),
        "users_most_comments": _counted(comments, "username", top, ("rows", "words")),
        "users_most_words": _counted(comments, "username", top, ("words", "rows")),
        "comments_highest_word_count": _top(comments, top, "id", "total_word_count", [F.desc("total_word_count")]),
        "deepest_comment_tree": _top(comments, 1, "id", "level", [F.desc("level")]),
        "comment_words": _words(texts, "content", t.stop_words, top),
        "title_words": _words(posts, "title", t.stop_words, top, TITLE_NOISE_WORDS),
    }
    return reduce(DataFrame.unionByName, (df.select(F.lit(name).alias("statistic"), "position", "label", "value") for name, df in found.items()))
