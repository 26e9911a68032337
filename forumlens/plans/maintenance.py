"""Keeping the stored tables healthy: integrity report, retention purge, cascading user purge
and dated backups.

Rewrites never touch the input folder: the rewritten tables go to an output folder (by default
a fresh one below the checkpoint root) and the job returns what it removed or wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators.tree import comment_nodes, with_replies
from forumlens.session import scratch_path
from forumlens.sources.tables import POST_TYPES, SCHEMAS, ForumTables, load_tables

BACKUP_TABLES = ("feeds", "posts", "comments", "feed_posts", "feed_comments", "raw_pages", "stop_words")


# ---------------------------------------------------------------------------------------------
# Integrity report

def _rule(name: str, count_col) -> F.Column:
    return F.struct(F.lit(name).alias("rule"), count_col.cast("bigint").alias("violations"))


def _observation_rules(obs: DataFrame, key: list[str], prefix: str) -> DataFrame:
    """Repeats (rows minus distinct rows) and key conflicts (distinct rows sharing their key
    with another distinct row), as two one-row scalar subqueries."""
    distinct = obs.distinct()
    rows = obs.select(F.count(F.lit(1))).scalar()
    distinct_rows = distinct.select(F.count(F.lit(1))).scalar()
    conflicts = (distinct.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
                 .select(F.coalesce(F.sum(F.when(F.col("__n") > 1, F.col("__n"))), F.lit(0))).scalar())
    return obs.sparkSession.range(1).select(F.inline(F.array(
        _rule(f"{prefix}_repeated", rows - distinct_rows),
        _rule(f"{prefix}_key_conflict", conflicts))))


def _orphans(rows: DataFrame, col: str, ref: DataFrame, ref_col: str, name: str) -> DataFrame:
    keys = ref.select(F.col(ref_col).alias("__ref")).distinct()
    missing = rows.join(keys, rows[col] == keys["__ref"], "left_anti")
    return missing.select(F.count(F.lit(1)).alias("n")).select(F.inline(F.array(_rule(name, F.col("n")))))


def integrity_frame(t: ForumTables) -> DataFrame:
    c = t.comments
    parents = c.select(F.col("id").alias("__pid"), F.col("level").alias("__plevel"))
    with_parent = c.join(parents, c["parent_comment"] == parents["__pid"], "left")
    comment_rules = with_parent.select(F.inline(F.array(
        _rule("comments_orphan_parent", F.count(F.when(F.col("parent_comment").isNotNull() & F.col("__pid").isNull(), 1))),
        _rule("comments_reply_without_parent", F.count(F.when((F.col("level") > 0) & F.col("parent_comment").isNull(), 1))),
        _rule("comments_level_mismatch", F.count(F.when(F.col("__pid").isNotNull() &
                                                        ~(F.col("__plevel") == F.col("level") - 1), 1))),
    )))
    bad_type = t.posts.select(F.inline(F.array(_rule(
        "posts_bad_type", F.count(F.when(~F.coalesce(F.col("type").isin(*POST_TYPES), F.lit(False)), 1))))))
    obs = t.feed_posts.distinct().select("feed_id", "post_id")
    early = (obs.join(t.feeds, "feed_id")
             .join(t.posts.select(F.col("id").alias("post_id"), F.col("created").alias("posted")), "post_id")
             .select(F.inline(F.array(_rule("observation_before_creation",
                                            F.count(F.when(F.col("created") < F.col("posted"), 1)))))))
    parts = [
        _observation_rules(t.feed_posts, ["feed_id", "post_id"], "feed_posts"),
        _observation_rules(t.feed_comments, ["comment_id", "feed_id"], "feed_comments"),
        _orphans(t.feed_posts, "post_id", t.posts, "id", "feed_posts_orphan_post"),
        _orphans(t.feed_posts, "feed_id", t.feeds, "feed_id", "feed_posts_orphan_feed"),
        _orphans(t.feed_comments, "comment_id", t.comments, "id", "feed_comments_orphan_comment"),
        _orphans(t.feed_comments, "feed_id", t.feeds, "feed_id", "feed_comments_orphan_feed"),
        _orphans(c, "post_id", t.posts, "id", "comments_orphan_post"),
        comment_rules, bad_type, early,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per data-quality rule with the number of offending rows (0 when clean)."""
    return integrity_frame(load_tables(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Retention and cascading purge

def _write_tables(tables: dict[str, DataFrame], out_root: str) -> None:
    for name, df in tables.items():
        df.select(*SCHEMAS[name].fieldNames()).write.mode("errorifexists").parquet(f"{out_root}/{name}")


def purge_old_snapshots(spark: SparkSession, data_dir: str, cutoff=None, out_root: str | None = None) -> DataFrame:
    """Drop snapshots created before ``cutoff`` with their observations (posts and comments
    stay).  The three rewritten tables go to ``out_root``; returns removed and kept counts.

    Without ``cutoff`` two weeks of snapshots are kept, counted back from the latest one.
    """
    t = load_tables(spark, data_dir)
    if cutoff is None:
        cut = t.feeds.select(F.max("created") - F.make_dt_interval(F.lit(14))).scalar()
    else:
        cut = F.lit(cutoff).cast("timestamp")
    removed = t.feeds.filter(F.col("created") < cut).select("feed_id")
    flagged = {
        "feeds": t.feeds.withColumn("__gone", F.col("created") < cut),
        "feed_posts": t.feed_posts.join(removed.withColumn("__gone", F.lit(True)), "feed_id", "left"),
        "feed_comments": t.feed_comments.join(removed.withColumn("__gone", F.lit(True)), "feed_id", "left"),
    }
    out_root = out_root or scratch_path(spark, "purge_old_snapshots")
    _write_tables({k: v.filter(~F.coalesce("__gone", F.lit(False))) for k, v in flagged.items()}, out_root)
    parts = [v.select(F.lit(k).alias("table_name"),
                      F.count(F.when(F.coalesce("__gone", F.lit(False)), 1)).cast("bigint").alias("rows_removed"),
                      F.count(F.when(~F.coalesce("__gone", F.lit(False)), 1)).cast("bigint").alias("rows_kept"))
             for k, v in flagged.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def purge_user_cascade(spark: SparkSession, data_dir: str, username: str | None = None,
                       out_root: str | None = None) -> DataFrame:
    """Delete a user's posts and comments with everything hanging off them, as cascading
    foreign keys would: comments of removed posts, replies to removed comments at any depth,
    and observations of removed entities.  Returns (kind, id) per removed entity and writes
    the four rewritten tables to ``out_root``.

    Without ``username`` the user with the most comments is purged.
    """
    t = load_tables(spark, data_dir)
    if username is None:
        user = (t.comments.filter(F.col("username") != "").groupBy("username").count()
                .select(F.max_by("username", F.struct("count", F.col("username")))).scalar())
    else:
        user = F.lit(username)
    posts_gone = t.posts.filter(F.col("username") == user).select("id")
    direct = (t.comments.filter(F.col("username") == user).select("id")
              .unionByName(t.comments.join(posts_gone.select(F.col("id").alias("post_id")), "post_id", "left_semi")
                           .select("id")))
    comments_gone = with_replies(comment_nodes(t.comments), direct)
    removed = (posts_gone.select(F.lit("post").alias("kind"), "id")
               .unionByName(comments_gone.select(F.lit("comment").alias("kind"), "id")))
    out_root = out_root or scratch_path(spark, "purge_user_cascade")
    removed.write.mode("errorifexists").parquet(f"{out_root}/_removed")
    removed = spark.read.parquet(f"{out_root}/_removed")
    gone_posts = removed.filter(F.col("kind") == "post").select("id")
    gone_comments = removed.filter(F.col("kind") == "comment").select("id")
    _write_tables({
        "posts": t.posts.join(gone_posts, "id", "left_anti"),
        "comments": t.comments.join(gone_comments, "id", "left_anti"),
        "feed_posts": t.feed_posts.join(gone_posts.select(F.col("id").alias("post_id")), "post_id", "left_anti"),
        "feed_comments": t.feed_comments.join(gone_comments.select(F.col("id").alias("comment_id")),
                                              "comment_id", "left_anti"),
    }, out_root)
    return removed


# ---------------------------------------------------------------------------------------------
# Backups

def backup_export(spark: SparkSession, data_dir: str, root: str | None = None, ts: str | None = None) -> DataFrame:
    """Write every table in full under ``<root>/<ts>/<table>`` and a row-count manifest next to
    them; returns the manifest (table_name, row_count of the written copy)."""
    ts = ts or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    root = (root or scratch_path(spark, "backups")).rstrip("/")
    t = load_tables(spark, data_dir)
    counts = []
    for name in BACKUP_TABLES:
        path = f"{root}/{ts}/{name}"
        t.table(name).write.mode("errorifexists").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    manifest = spark.createDataFrame(counts, "table_name string, row_count bigint")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{root}/{ts}/_manifest")
    return manifest


INTEGRITY_REPORT_SQL = """
WITH fp AS (SELECT DISTINCT * FROM feed_posts), fc AS (SELECT DISTINCT * FROM feed_comments),
fpk AS (SELECT count(*) AS n FROM fp GROUP BY feed_id, post_id), fck AS (SELECT count(*) AS n FROM fc GROUP BY comment_id, feed_id)
SELECT 'feed_posts_repeated' AS rule, (SELECT count(*) FROM feed_posts) - (SELECT count(*) FROM fp) AS violations
UNION ALL SELECT 'feed_comments_repeated', (SELECT count(*) FROM feed_comments) - (SELECT count(*) FROM fc)
UNION ALL SELECT 'feed_posts_key_conflict', (SELECT coalesce(sum(n), 0) FROM fpk WHERE n > 1)
UNION ALL SELECT 'feed_comments_key_conflict', (SELECT coalesce(sum(n), 0) FROM fck WHERE n > 1)
UNION ALL SELECT 'feed_posts_orphan_post', (SELECT count(*) FROM feed_posts WHERE post_id NOT IN (SELECT id FROM posts))
UNION ALL SELECT 'feed_posts_orphan_feed', (SELECT count(*) FROM feed_posts WHERE feed_id NOT IN (SELECT feed_id FROM feeds))
UNION ALL SELECT 'feed_comments_orphan_comment', (SELECT count(*) FROM feed_comments WHERE comment_id NOT IN (SELECT id FROM comments))
UNION ALL SELECT 'feed_comments_orphan_feed', (SELECT count(*) FROM feed_comments WHERE feed_id NOT IN (SELECT feed_id FROM feeds))
UNION ALL SELECT 'comments_orphan_post', (SELECT count(*) FROM comments WHERE post_id NOT IN (SELECT id FROM posts))
UNION ALL SELECT 'comments_orphan_parent', (SELECT count(*) FROM comments WHERE parent_comment IS NOT NULL
                                            AND parent_comment NOT IN (SELECT id FROM comments))
UNION ALL SELECT 'comments_reply_without_parent', (SELECT count(*) FROM comments WHERE level > 0 AND parent_comment IS NULL)
UNION ALL SELECT 'comments_level_mismatch', (SELECT count(*) FROM comments c JOIN comments p ON p.id = c.parent_comment
                                             WHERE p.level IS DISTINCT FROM c.level - 1)
UNION ALL SELECT 'posts_bad_type', (SELECT count(*) FROM posts WHERE coalesce(type NOT IN ('article', 'ask', 'job', 'show'), true))
UNION ALL SELECT 'observation_before_creation', (SELECT count(*) FROM (SELECT DISTINCT feed_id, post_id FROM feed_posts) o
                                                 JOIN feeds f ON f.feed_id = o.feed_id JOIN posts p ON p.id = o.post_id
                                                 WHERE f.created < p.created)"""
