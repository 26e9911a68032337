"""Thread structure queries: ancestor chains, subtree sizes, the deepest reply chain of each
period, and whole threads rendered as nested JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.operators.ranking import one_per_key
from forumlens.operators.scope import snapshot_scopes
from forumlens.operators.tree import chain_ends, chains_to, comment_nodes, subtree_sizes, walk_paths
from forumlens.plans.period_stats import comments_by_period
from forumlens.session import checkpoint_root
from forumlens.sources.tables import load_tables


def ancestor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every comment: root of its reply chain, number of parent links, and whether the
    chain ends at a proper top-level comment."""
    return chain_ends(comment_nodes(load_tables(spark, data_dir).comments))


def comment_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every comment: replies below it at any depth, and the depth of its subtree."""
    return subtree_sizes(comment_nodes(load_tables(spark, data_dir).comments))


def deepest_comment_tree(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per period: the deepest comment, its post, and its reply chain from the top down.

    Walks run only over the threads of the chosen comments (at most four posts); if a chain
    leaves those threads, the walk is redone over the whole comments table.
    """
    t = load_tables(spark, data_dir)
    deepest = one_per_key(comments_by_period(t, as_of).select("period", "id", "level", "post_id"),
                          ["period"], [F.col("level").desc(), F.col("id")])
    deepest = deepest.checkpoint()
    posts_of = deepest.select("post_id").distinct()
    leaves = deepest.select("id").distinct()
    chains = chains_to(comment_nodes(t.comments.join(posts_of, "post_id", "left_semi")), leaves).checkpoint()
    above = (chains.select(F.col("chain")[0].alias("id")).join(t.comments, "id").select(F.col("parent_comment").alias("id"))
             .join(t.comments, "id").join(posts_of, "post_id", "left_anti"))
    if not above.isEmpty():
        chains = chains_to(comment_nodes(t.comments), leaves)
    chains = chains.withColumnRenamed("id", "comment_id")
    latest_obs = one_per_key(t.feed_posts, ["post_id"], [F.col("feed_id").desc()])
    scoped_obs = one_per_key(
        t.feed_posts.join(snapshot_scopes(t.feeds, as_of).select("period", "feed_id"), "feed_id"),
        ["period", "post_id"], [F.col("feed_id").desc()])
    obs = (latest_obs.withColumn("period", F.lit("all")).unionByName(scoped_obs)
           .select("period", "post_id", "comment_count", "feed_rank", "point_count"))
    posts = t.posts.select(F.col("id").alias("post_id"), "created", "link", "title", "type", "username")
    return (deepest.select("period", F.col("level").alias("deepest_level"), F.col("id").alias("comment_id"), "post_id")
            .join(chains, "comment_id")
            .join(posts, "post_id", "left")
            .join(obs, ["period", "post_id"], "left")
            .select("period", "deepest_level", "comment_id", "chain", "post_id", "created", "link", "title",
                    "type", "username", "comment_count", "feed_rank", "point_count"))


def _thread_forest(comments: DataFrame) -> DataFrame:
    """Walks over the edges that stay within a post, with cycles broken at their smallest id,
    so every comment of a thread sits in a proper forest.

    A comment lies on a cycle itself, rather than below one, if its walk ends at a reply to it.
    """
    own = comments.select("id", "post_id", "level", "parent_comment")
    par = own.select(F.col("id").alias("__pid"), F.col("post_id").alias("__ppost"))
    edges = (own.join(par, own["parent_comment"] == par["__pid"], "left")
             .select("id", "post_id", "level",
                     F.when(F.col("__ppost") == F.col("post_id"), F.col("parent_comment")).alias("parent")))
    first = walk_paths(edges.select("id", "parent", "level"))
    back = edges.select(F.col("id").alias("__last"), F.col("parent").alias("__cut"))
    closers = (first.filter((F.col("end_reason") == "revisit") & (F.array_min("path") == F.col("id")))
               .join(back, (F.element_at("path", -1) == F.col("__last")) & (F.col("id") == F.col("__cut")))
               .select("__cut"))
    acyclic = (edges.join(closers, edges["id"] == closers["__cut"], "left")
               .select("id", F.when(F.col("__cut").isNull(), F.col("parent")).alias("parent"), "level"))
    if closers.isEmpty():
        return first.join(edges.select("id", "post_id"), "id")
    return walk_paths(acyclic).join(edges.select("id", "post_id"), "id")


def thread_json(spark: SparkSession, data_dir: str, post_id: int | None = None) -> DataFrame:
    """Whole threads as nested JSON, one piece per comment: a post's pieces, joined in order of
    ``position`` (from 1), are the array of its top-level comments, each with its replies nested
    under ``replies``, siblings in order of creation then id.

    Comments are laid out in depth-first order by sorting on the chain of (created, id) pairs
    from the top-level comment down.  A piece closes as many objects as the depth falls from the
    comment before, and opens the comment's own.  Rows are range-partitioned in that order, so a
    huge thread is spread over several tasks; each task numbers its own rows of a thread, and one
    summary row per task and thread carries the count and the last depth on to the next task.
    """
    checkpoint_root(spark)
    t = load_tables(spark, data_dir)
    comments = t.comments if post_id is None else t.comments.filter(F.col("post_id") == post_id)
    forest = _thread_forest(comments)
    order_key = comments.select(F.col("id").alias("k_id"), F.struct("created", "id").alias("k"))
    steps = forest.select("id", "post_id", F.posexplode(F.reverse("path")).alias("pos", "node"))
    keys = (steps.join(order_key, steps["node"] == order_key["k_id"])
            .groupBy("id", "post_id").agg(F.sort_array(F.collect_list(F.struct("pos", "k"))).alias("__k"))
            .select("id", "post_id", F.transform("__k", lambda e: e["k"]).alias("sort_key"),
                    (F.size("__k") - 1).alias("depth")))
    body = F.to_json(F.struct("id", "username", "created", "level", "content"))
    # The task number of a row depends on sampled range bounds, so the rows are checkpointed with it.
    rows = (keys.join(comments.select("id", "created", "username", "content", "level"), "id")
            .select("post_id", "sort_key", "depth", body.alias("body"))
            .repartitionByRange("post_id", "sort_key")
            .withColumn("part", F.spark_partition_id())
            .checkpoint())
    parts = rows.groupBy("post_id", "part").agg(F.count(F.lit(1)).alias("n"), F.max_by("depth", "sort_key").alias("last_depth"))
    by_part = Window.partitionBy("post_id").orderBy("part")
    carried = parts.select(
        "post_id", "part", F.coalesce(F.sum("n").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lag("last_depth").over(by_part).alias("depth_before"), F.lead("part").over(by_part).isNull().alias("last_part"))
    in_part = Window.partitionBy("post_id", "part").orderBy("sort_key")
    placed = (rows.withColumn("place", F.row_number().over(in_part))
              .withColumn("own_before", F.lag("depth").over(in_part))
              .withColumn("last_row", F.lead("depth").over(in_part).isNull())
              .join(carried, ["post_id", "part"])
              .withColumn("prev_depth", F.coalesce("own_before", "depth_before")))
    closes = (F.when(F.col("prev_depth").isNull(), "[").when(F.col("depth") > F.col("prev_depth"), "")
              .otherwise(F.concat(F.expr("repeat(']}', prev_depth - depth + 1)"), F.lit(","))))
    opened = F.concat(F.expr("substring(body, 1, length(body) - 1)"), F.lit(',"replies":['))
    end = F.when(F.col("last_row") & F.col("last_part"), F.concat(F.expr("repeat(']}', depth + 1)"), F.lit("]"))).otherwise("")
    return placed.select("post_id", (F.col("before") + F.col("place")).cast("bigint").alias("position"),
                         F.concat(closes, opened, end).alias("piece"))


def chain_tree_json(chains: DataFrame, comments: DataFrame) -> DataFrame:
    """(period, comment_tree): each period's reply chain as nested JSON, folded from the leaf
    outward so the top-level comment holds its reply under ``child_comment``, and so on down.

    A chain is bounded by the depth of the thread, so gathering one chain's comments is small.
    """
    from forumlens.functions.timefmt import http_date

    steps = chains.select("period", F.posexplode("chain").alias("pos", "cid"))
    detail = comments.select(F.col("id").alias("cid"), "content", http_date(F.col("created")).alias("created"),
                             "username")
    nodes = steps.join(detail, "cid").select(
        "period", "pos", F.to_json(F.struct(F.col("cid").alias("id"), "content", "created", "username")).alias("j"))
    folded = F.aggregate(
        F.reverse(F.transform("__nodes", lambda e: e["j"])), F.lit(None).cast("string"),
        lambda acc, j: F.concat(F.substring(j, F.lit(1), F.length(j) - 1),
                                F.when(acc.isNull(), F.lit("")).otherwise(F.concat(F.lit(',"child_comment":'), acc)),
                                F.lit("}")))
    return (nodes.groupBy("period").agg(F.sort_array(F.collect_list(F.struct("pos", "j"))).alias("__nodes"))
            .select("period", folded.alias("comment_tree")))
