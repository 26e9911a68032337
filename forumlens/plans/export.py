"""Publishing statistics as JSON documents, and serving four of them from pre-aggregated JSON
files when the tables cannot be reached.

Documents render timestamps as HTTP dates (``Sat, 21 Apr 2018 20:34:06 GMT``).  Every document
holds at most 100 ranked rows (or one row per post type), so gathering a document's rows is
bounded whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.functions.timefmt import http_date
from forumlens.operators.scope import PERIODS, check_count, check_period
from forumlens.plans import period_stats as ps
from forumlens.plans import text_stats as ts
from forumlens.plans import threads as th
from forumlens.session import scratch_path

# The statistics published per period, with the size of ranked answers in the documents.
RANKED_SIZE = 100
FALLBACK_STATS = ("comment_words", "post_types", "posts_highest_comment_count", "users_most_comments")


def statistic_builders(n: int = RANKED_SIZE) -> dict:
    """Name -> function of (spark, data_dir) building that statistic for all periods.

    Builders rather than frames, since some statistics (the deepest chain) run jobs while
    they are built and should only run when asked for.
    """
    return {
        "average_comment_count": ps.average_comment_count,
        "average_comment_tree_depth": ps.average_comment_tree_depth,
        "average_comment_word_count": ps.average_comment_word_count,
        "average_point_count": ps.average_point_count,
        "comments_highest_word_count": lambda s, d: ps.comments_highest_word_count(s, d, n),
        "comment_words": lambda s, d: ts.comment_words(s, d, n),
        "deepest_comment_tree": _deepest_with_tree,
        "posts_highest_comment_count": lambda s, d: ps.posts_highest_comment_count(s, d, n),
        "posts_highest_point_count": lambda s, d: ps.posts_highest_point_count(s, d, n),
        "post_types": ps.post_types,
        "title_words": lambda s, d: ts.title_words(s, d, n),
        "top_posts": lambda s, d: ps.top_posts(s, d, n),
        "top_websites": lambda s, d: ps.top_websites(s, d, n),
        "users_most_comments": lambda s, d: ps.users_most_comments(s, d, n),
        "users_most_posts": lambda s, d: ps.users_most_posts(s, d, n),
        "users_most_words": lambda s, d: ps.users_most_words(s, d, n),
    }


def _deepest_with_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deepest chain of each period with the chain rendered as nested JSON as well."""
    from forumlens.sources.tables import load_tables

    deepest = th.deepest_comment_tree(spark, data_dir)
    trees = th.chain_tree_json(deepest.select("period", "chain"), load_tables(spark, data_dir).comments)
    return deepest.join(trees, "period", "left")


def _render(df: DataFrame) -> DataFrame:
    """Timestamps as HTTP dates, everything else as is."""
    cols = [http_date(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def _documents(name: str, df: DataFrame) -> DataFrame:
    body = _render(df)
    fields = [c for c in body.columns if c != "period"]
    order = "position" if "position" in fields else fields[0]
    return (body.groupBy("period")
            .agg(F.sort_array(F.collect_list(F.struct(F.col(order).alias("__o"), F.struct(*fields).alias("r"))))
                 .alias("__rows"))
            .select(F.lit(name).alias("statistic"), "period",
                    F.to_json(F.transform("__rows", lambda e: e["r"])).alias("document")))


def stats_documents(spark: SparkSession, data_dir: str, n: int = RANKED_SIZE) -> DataFrame:
    docs = [_documents(name, build(spark, data_dir)) for name, build in statistic_builders(n).items()]
    out = docs[0]
    for d in docs[1:]:
        out = out.unionByName(d)
    return out


def stats_json_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Every statistic for every period as a JSON document, written partitioned by statistic;
    returns (statistic, period, document)."""
    path = out_path or scratch_path(spark, "stats_json_export")
    stats_documents(spark, data_dir).write.mode("errorifexists").partitionBy("statistic").parquet(path)
    return spark.read.parquet(path).select("statistic", "period", "document")


def write_precomputed(spark: SparkSession, data_dir: str, folder: str, n: int = RANKED_SIZE) -> None:
    """Write ``<folder>/<period>_<stat>.json`` (a JSON array per file, best first) for the four
    statistics that can be served without tables."""
    builders = statistic_builders(n)
    for stat in FALLBACK_STATS:
        docs = _documents(stat, builders[stat](spark, data_dir)).select("period", "document").cache()
        for period in PERIODS:
            (docs.filter(F.col("period") == period).select(F.col("document").alias("value"))
             .coalesce(1).write.mode("overwrite").text(f"{folder}/{period}_{stat}.json"))
        docs.unpersist()


def serve_precomputed(spark: SparkSession, folder: str, period: str, stat: str, count: int = 1) -> DataFrame:
    """Answer ``stat`` for ``period`` from the pre-aggregated files; ranked answers are cut to
    ``count`` rows in file order, post types are returned whole."""
    check_period(period)
    if stat not in FALLBACK_STATS:
        raise ValueError(f"no pre-aggregated file for {stat!r}")
    rows = (spark.read.option("multiLine", True).json(f"{folder}/{period}_{stat}.json")
            .withColumn("__i", F.monotonically_increasing_id()))
    if stat != "post_types":
        check_count(count)
        rows = rows.orderBy("__i").limit(count)
    return rows.drop("__i")


def precomputed_stats_fallback(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Pre-aggregate the four fallback statistics to JSON files, then serve every period of
    each from the files alone; returns (period, statistic, position, row as JSON)."""
    folder = folder or scratch_path(spark, "precomputed_stats")
    write_precomputed(spark, data_dir, folder)
    parts = []
    for stat in FALLBACK_STATS:
        for period in PERIODS:
            served = serve_precomputed(spark, folder, period, stat, RANKED_SIZE)
            parts.append(served.select(F.lit(period).alias("period"), F.lit(stat).alias("statistic"),
                                       F.to_json(F.struct(*served.columns)).alias("row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
