"""Users by the weight of the replies they draw, and by how long they stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.functions.timefmt import utc_date
from forumlens.session import scratch_path
from forumlens.sources.tables import load_tables

# The part of a user's influence that comes from those who reply to them; the rest is the same for all.
DAMPING = 0.85
MAX_STEPS = 1000


def reply_counts(comments: DataFrame) -> DataFrame:
    """(replier, author, replies): how often each user replied to each other one; unknown users don't count."""
    replies = comments.where("username != ''").select(F.col("username").alias("replier"), F.col("parent_comment").alias("id"))
    authors = comments.where("username != ''").select("id", F.col("username").alias("author"))
    return (replies.where("id is not null").join(authors, "id").where("replier != author")
            .groupBy("replier", "author").agg(F.count("*").alias("replies")))


def influence(replies: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """(username, influence, replies_received) for every user in ``replies``; influence sums up to 1.

    Influence is what a random reader has who follows replies from their writers to those they answer, and starts anew at any
    user with probability 1 - ``DAMPING`` or after someone who gave no reply.  Up to a factor that is the solution x of
    x = 1 + DAMPING * (what repliers pass on), in which every x is at least 1.  What the two sides differ by, summed over all
    users and divided by 1 - DAMPING, bounds the error of every x, so steps are repeated until that is below ``tolerance``.
    """
    spark, root = replies.sparkSession, scratch_path(replies.sparkSession, "user_influence")
    replies.write.parquet(f"{root}/replies")
    replies = spark.read.parquet(f"{root}/replies")
    given = replies.groupBy(F.col("replier").alias("username")).agg(F.sum("replies").alias("given"))
    received = replies.groupBy(F.col("author").alias("username")).agg(F.sum("replies").alias("received"))
    given.join(received, "username", "full").withColumn("x", F.lit(1.0)).write.parquet(f"{root}/0")
    for step in range(1, MAX_STEPS):
        state = spark.read.parquet(f"{root}/{step - 1}")
        users, x, passing = state.agg(F.count("*"), F.sum("x"), F.sum(F.when(F.col("given") > 0, F.col("x")))).first()
        if not users:
            break
        # Scaled so that both sides have the same sum; then differences even out quickly.
        scale = users / (x - DAMPING * (passing or 0.0))
        shares = state.where("given > 0").select(F.col("username").alias("replier"), (F.col("x") * scale / F.col("given")).alias("each"))
        passed = replies.join(shares, "replier").groupBy(F.col("author").alias("username")).agg(
            F.sum(F.col("each") * F.col("replies")).alias("passed"))
        state.join(passed, "username", "left").select(
            "username", "given", "received", (1 + DAMPING * F.coalesce("passed", F.lit(0.0))).alias("x"),
            F.abs(1 + DAMPING * F.coalesce("passed", F.lit(0.0)) - F.col("x") * scale).alias("off")).write.parquet(f"{root}/{step}")
        # The new x is off by no more than DAMPING times as much as the old one.
        off = spark.read.parquet(f"{root}/{step}").agg(F.sum("off")).first()[0]
        if DAMPING * off / (1 - DAMPING) <= tolerance / 2:
            state = spark.read.parquet(f"{root}/{step}")
            break
    else:
        raise RuntimeError(f"influence did not settle within {MAX_STEPS} steps")
    total = state.agg(F.sum("x")).first()[0] or 1.0
    return state.select("username", (F.col("x") / total).alias("influence"), F.coalesce("received", F.lit(0)).alias("replies_received"))


def user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who gave or got replies, with the weight of the replies they draw: those of influential users count more."""
    return influence(reply_counts(load_tables(spark, data_dir).comments))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week in which users first appeared and week since then: how many of these users were active.

    Every task first reduces a user's posts and comments to the set of their weeks, which cannot outgrow the time covered.
    """
    t = load_tables(spark, data_dir)
    active = t.posts.select("username", "created").unionByName(t.comments.select("username", "created")).where("username != ''")
    weeks = active.select("username", F.trunc(utc_date(F.col("created")), "week").alias("week")).groupBy("username").agg(
        F.collect_set("week").alias("weeks"))
    counts = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")).groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(F.count("*").alias("active_users"))
    # Nobody is missing in the first week of their cohort.
    size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "weeks_later", size.alias("cohort_size"), "active_users")


USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT username, CAST(date_trunc('week', created AT TIME ZONE 'UTC') AS DATE) AS week FROM (
        SELECT username, created FROM posts UNION ALL SELECT username, created FROM comments) WHERE username <> ''),
c AS (SELECT username, min(week) AS cohort_week FROM a GROUP BY username),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_later, cohort_size, count(*) AS active_users
FROM a JOIN c USING (username) JOIN s USING (cohort_week) GROUP BY ALL"""
