"""Streaming jobs over the forum's tables and raw pages.

Every job reads its input as a stream (``source`` is the folder its files land in), keeps its
progress in a checkpoint folder and writes epoch-versioned results, so it can be stopped and
restarted without losing or doubling anything.  Each ``run_*`` function processes what is
available and returns the result table as it stands; the ``stream_*`` functions run a job over
the tables of a data folder from scratch and return its result.

* Keyed results (latest version per post, first version per post or page, word counts per hour)
  are merged into a table with one row per key, batch by batch.
* Observations may repeat, also in later batches, but count once, so the distinct ones are kept
  in an epoch store.  Hourly statistics recompute the hours that a micro-batch touched; trailing
  windows are put together from stored sums per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.functions.timefmt import MICROS_PER_HOUR, utc_hour
from forumlens.operators.extract import extract_posts
from forumlens.operators.ranking import one_per_key
from forumlens.operators.words import word_entries, word_stats
from forumlens.plans.text_stats import MIN_WORD_LENGTH
from forumlens.session import scratch_path
from forumlens.sources.tables import read_table
from forumlens.streaming.store import EpochStore, KeyedTable, run_until_done, table_stream

OBSERVATION_STORE = T.StructType([
    T.StructField("feed_id", T.LongType()), T.StructField("post_id", T.LongType()),
    T.StructField("comment_count", T.IntegerType()), T.StructField("feed_rank", T.IntegerType()),
    T.StructField("point_count", T.IntegerType()), T.StructField("created", T.TimestampType()),
    T.StructField("hour", T.TimestampType()), T.StructField("hour_key", T.LongType()),
])


def _hour_key(hour):
    """Hours since the epoch: the store's partition key (an integer folder name)."""
    return F.floor(F.unix_micros(hour) / MICROS_PER_HOUR).cast("bigint")


def _hours(n: int):
    return F.make_dt_interval(F.lit(0), F.lit(n))


# ---------------------------------------------------------------------------------------------
# Observation statistics: hourly tumbling windows and trailing day / week windows

def _observation_store(spark: SparkSession, state_root: str) -> EpochStore:
    return EpochStore(spark, f"{state_root}/observations", OBSERVATION_STORE, ("hour_key",))


def _store_new_observations(batch: DataFrame, feeds: DataFrame, store: EpochStore, epoch: int):
    """Append this batch's observations not seen before (repeats count once).

    Returns (new rows, hour keys of the batch).  The store is partitioned by hour and the anti
    join reads only the partitions of the hours this batch holds: the batch's distinct hour
    keys (a handful per micro-batch, at most the hours it spans) become a partition filter.
    """
    timed = (batch.dropDuplicates(["feed_id", "post_id"])
             .join(feeds, "feed_id")
             .withColumn("hour", utc_hour(F.col("created")))
             .withColumn("hour_key", _hour_key(F.col("hour"))))
    keys = sorted(r[0] for r in timed.select("hour_key").distinct().collect())
    seen = store.before(epoch).filter(F.col("hour_key").isin(keys))
    fresh = timed.join(seen.select("feed_id", "post_id"), ["feed_id", "post_id"], "left_anti")
    store.put(fresh, epoch)
    return store.read().filter(F.col("epoch") == epoch), keys


def _hourly_stats(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(F.col("hour").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n_observations"),
                 F.countDistinct("post_id").alias("n_posts"),
                 F.sum("point_count").cast("bigint").alias("points_sum"),
                 F.sum("comment_count").cast("bigint").alias("comments_sum"))
            .select("window_start", (F.col("window_start") + _hours(1)).alias("window_end"),
                    "n_observations", "n_posts", "points_sum", "comments_sum",
                    (F.col("points_sum") / F.col("n_observations")).alias("avg_points")))


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("n_observations", T.LongType()), T.StructField("n_posts", T.LongType()),
    T.StructField("points_sum", T.LongType()), T.StructField("comments_sum", T.LongType()),
    T.StructField("avg_points", T.DoubleType()),
])

HOUR_SUMS = T.StructType([
    T.StructField("hour", T.TimestampType()), T.StructField("n_observations", T.LongType()),
    T.StructField("points_sum", T.LongType()), T.StructField("comments_sum", T.LongType()),
])


def run_hourly_post_stats(spark: SparkSession, source: str, feeds: DataFrame, state_root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly statistics of post observations (feeds.created clock hours)."""
    store = _observation_store(spark, state_root)
    results = EpochStore(spark, f"{state_root}/results", HOURLY_SCHEMA)

    def handle(batch: DataFrame, epoch: int) -> None:
        fresh, keys = _store_new_observations(batch, feeds, store, epoch)
        touched = fresh.select("hour_key").distinct()
        rows = store.upto(epoch).filter(F.col("hour_key").isin(keys)).join(touched, "hour_key", "left_semi")
        results.put(_hourly_stats(rows), epoch)

    run_until_done(table_stream(spark, source, "feed_posts", max_files_per_trigger),
                   f"{state_root}/checkpoint", handle)
    return results.latest(["window_start"])


def trailing_stats(hours: DataFrame, span_hours: int) -> DataFrame:
    """Statistics over [e - span, e) for every whole hour e, from the sums of each clock hour (columns of ``HOUR_SUMS``)."""
    ends = hours.select("*", F.explode(F.sequence(F.lit(1), F.lit(span_hours))).alias("k")).withColumn(
        "window_end", F.col("hour") + F.make_dt_interval(F.lit(0), F.col("k")))
    sums = ends.groupBy("window_end").agg(*(F.sum(c).alias(c) for c in ("n_observations", "points_sum", "comments_sum")))
    return sums.select((F.col("window_end") - _hours(span_hours)).alias("window_start"), "window_end",
                       "n_observations", "points_sum", "comments_sum",
                       (F.col("points_sum") / F.col("n_observations")).alias("avg_points"),
                       (F.col("comments_sum") / F.col("n_observations")).alias("avg_comments"))


def run_trailing_post_stats(spark: SparkSession, source: str, feeds: DataFrame, state_root: str, span_hours: int,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Statistics over [e - span, e) for every whole hour e, advancing hour by hour.

    A micro-batch only adds its observations to the stored sums of their clock hours.  Windows are put together from those sums,
    one row per hour, when the result is read.  Of earlier observations only the keys in the same hours are looked at, since an
    observation that is repeated counts once.
    """
    store = _observation_store(spark, state_root)
    sums = ("n_observations", "points_sum", "comments_sum")
    hours = KeyedTable(spark, f"{state_root}/hours", HOUR_SUMS, ["hour"],
                       lambda rows: rows.groupBy("hour").agg(*(F.sum(c).alias(c) for c in sums)), buckets=1)

    def handle(batch: DataFrame, epoch: int) -> None:
        fresh, _ = _store_new_observations(batch, feeds, store, epoch)
        hours.upsert(fresh.groupBy("hour").agg(
            F.count(F.lit(1)).alias("n_observations"), F.sum("point_count").alias("points_sum"),
            F.sum("comment_count").alias("comments_sum")), epoch)

    run_until_done(table_stream(spark, source, "feed_posts", max_files_per_trigger),
                   f"{state_root}/checkpoint", handle)
    return trailing_stats(hours.read(), span_hours)


# ---------------------------------------------------------------------------------------------
# Tables with one row per key

def _upserted(stream: DataFrame, state_root: str, schema: T.StructType, keys: list[str], rows, merge) -> DataFrame:
    """The table that results from merging ``rows`` of each micro-batch of ``stream``."""
    table = KeyedTable(stream.sparkSession, f"{state_root}/results", schema, keys, merge)
    run_until_done(stream, f"{state_root}/checkpoint", lambda batch, epoch: table.upsert(rows(batch), epoch))
    return table.read()


LATEST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()), T.StructField("feed_id", T.LongType()),
    T.StructField("comment_count", T.IntegerType()), T.StructField("feed_rank", T.IntegerType()),
    T.StructField("point_count", T.IntegerType()),
])


def run_latest_post_version(spark: SparkSession, source: str, state_root: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Per post id the observation with the greatest feed_id, however late it arrives."""
    newest = [F.desc(c) for c in ("feed_id", "comment_count", "feed_rank", "point_count")]
    return _upserted(table_stream(spark, source, "feed_posts", max_files_per_trigger), state_root, LATEST_SCHEMA, ["post_id"],
                     lambda batch: batch, lambda rows: one_per_key(rows, ["post_id"], newest))


WORD_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("word", T.StringType()),
    T.StructField("ndoc", T.LongType()), T.StructField("nentry", T.LongType()),
])


def run_comment_word_counts(spark: SparkSession, source: str, stop_words: DataFrame, state_root: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Per clock hour of writing and word: comments holding the word and its occurrences."""
    keys = ["window_start", "word"]

    def counts(batch: DataFrame) -> DataFrame:
        hours = batch.select(utc_hour(F.col("created")).alias("window_start"), "content")
        return word_stats(word_entries(hours, F.col("content"), ["window_start"], stop_words, MIN_WORD_LENGTH), ["window_start"])

    return _upserted(table_stream(spark, source, "comments", max_files_per_trigger), state_root, WORD_SCHEMA, keys, counts,
                     lambda rows: rows.groupBy(*keys).agg(F.sum("ndoc").alias("ndoc"), F.sum("nentry").alias("nentry")))


DEDUPE_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("crawl_hour", T.TimestampType()),
    T.StructField("page_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
])


def run_dedupe_pages(spark: SparkSession, source: str, state_root: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Per (url, crawl hour) the earliest fetch, then smallest page_id, even if it came late."""
    out = _upserted(table_stream(spark, source, "raw_pages", max_files_per_trigger), state_root, DEDUPE_SCHEMA, ["url", "crawl_hour"],
                    lambda batch: batch.select("url", utc_hour(F.col("fetched_at")).alias("crawl_hour"), "page_id", "fetched_at"),
                    lambda rows: one_per_key(rows, ["url", "crawl_hour"], [F.col("fetched_at"), F.col("page_id")]))
    return out.select("page_id", "url", "crawl_hour", "fetched_at")


NEW_POST_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("first_fetch", T.TimestampType()),
    T.StructField("first_page", T.LongType()), T.StructField("created", T.TimestampType()),
    T.StructField("link", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("username", T.StringType()),
    T.StructField("website", T.StringType()),
])


def run_new_posts(spark: SparkSession, source: str, posts: DataFrame, state_root: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """First listing version of every post the posts table lacks (earliest fetch wins), truncated pages included."""
    def rows(batch: DataFrame) -> DataFrame:
        fresh = extract_posts(batch).join(posts.select(F.col("id").alias("post_id")), "post_id", "left_anti")
        return fresh.withColumnsRenamed({"post_id": "id", "fetched_at": "first_fetch", "page_id": "first_page"})

    out = _upserted(table_stream(spark, source, "raw_pages", max_files_per_trigger), state_root, NEW_POST_SCHEMA, ["id"], rows,
                    lambda found: one_per_key(found, ["id"], [F.col("first_fetch"), F.col("first_page")]))
    return out.select("id", "created", "link", "title", "type", "username", "website")


# ---------------------------------------------------------------------------------------------
# Named queries over a data folder

def _run_root(spark: SparkSession, job: str) -> str:
    return scratch_path(spark, job)


def stream_hourly_post_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly tumbling-window statistics of post observations, streamed in."""
    return run_hourly_post_stats(spark, data_dir, read_table(spark, data_dir, "feeds"),
                                 _run_root(spark, "stream_hourly_post_stats"))


def stream_trailing_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-hour statistics of post observations, advancing hour by hour."""
    return run_trailing_post_stats(spark, data_dir, read_table(spark, data_dir, "feeds"),
                                   _run_root(spark, "stream_trailing_day_stats"), 24)


def stream_trailing_week_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7-day statistics of post observations, advancing hour by hour."""
    return run_trailing_post_stats(spark, data_dir, read_table(spark, data_dir, "feeds"),
                                   _run_root(spark, "stream_trailing_week_stats"), 24 * 7)


def stream_latest_post_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest observation of every post id, kept up to date as observations stream in."""
    return run_latest_post_version(spark, data_dir, _run_root(spark, "stream_latest_post_version"))


def stream_comment_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts of comments per hour of writing."""
    return run_comment_word_counts(spark, data_dir, read_table(spark, data_dir, "stop_words"),
                                   _run_root(spark, "stream_comment_word_counts"))


def stream_dedupe_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pages without re-fetched copies within a crawl."""
    return run_dedupe_pages(spark, data_dir, _run_root(spark, "stream_dedupe_pages"))


def stream_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First version of every new post, from the raw page stream."""
    return run_new_posts(spark, data_dir, read_table(spark, data_dir, "posts"),
                         _run_root(spark, "stream_new_posts"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB): the results once the whole table has been consumed.

_TIMED_OBS = """obs AS (SELECT DISTINCT o.feed_id, o.post_id, o.comment_count, o.point_count, f.created,
                       time_bucket(INTERVAL 1 HOUR, f.created) AS hour
                FROM feed_posts o JOIN feeds f ON f.feed_id = o.feed_id)"""

STREAM_HOURLY_POST_STATS_SQL = f"""WITH {_TIMED_OBS}
SELECT hour AS window_start, hour + INTERVAL 1 HOUR AS window_end, count(*) AS n_observations,
       count(DISTINCT post_id) AS n_posts, CAST(sum(point_count) AS BIGINT) AS points_sum,
       CAST(sum(comment_count) AS BIGINT) AS comments_sum, sum(point_count) / count(*) AS avg_points
FROM obs GROUP BY hour"""


def _trailing_sql(hours: int) -> str:
    return f"""WITH {_TIMED_OBS},
ends AS (SELECT DISTINCT hour + k * INTERVAL 1 HOUR AS window_end FROM obs, range(1, {hours + 1}) t(k))
SELECT e.window_end - INTERVAL {hours} HOUR AS window_start, e.window_end, count(*) AS n_observations,
       CAST(sum(point_count) AS BIGINT) AS points_sum, CAST(sum(comment_count) AS BIGINT) AS comments_sum,
       sum(point_count) / count(*) AS avg_points, sum(comment_count) / count(*) AS avg_comments
FROM ends e JOIN obs o ON o.created >= e.window_end - INTERVAL {hours} HOUR AND o.created < e.window_end
GROUP BY e.window_end"""


STREAM_TRAILING_DAY_STATS_SQL = _trailing_sql(24)
STREAM_TRAILING_WEEK_STATS_SQL = _trailing_sql(24 * 7)

STREAM_LATEST_POST_VERSION_SQL = """
SELECT post_id, feed_id, comment_count, feed_rank, point_count FROM (SELECT DISTINCT * FROM feed_posts)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY feed_id DESC, comment_count DESC, feed_rank DESC,
                                                   point_count DESC) = 1"""

STREAM_COMMENT_WORD_COUNTS_SQL = """
WITH toks AS (
    SELECT id, time_bucket(INTERVAL 1 HOUR, created) AS window_start, w AS word FROM (
        SELECT id, created, unnest(regexp_extract_all(lower(content), '[\\p{L}\\p{N}]+')) AS w FROM comments)
    WHERE length(w) > 1 AND w NOT IN (SELECT word FROM stop_words)),
per_doc AS (SELECT window_start, id, word, count(*) AS n FROM toks GROUP BY ALL)
SELECT window_start, word, count(*) AS ndoc, CAST(sum(n) AS BIGINT) AS nentry FROM per_doc GROUP BY ALL"""

STREAM_DEDUPE_PAGES_SQL = """
SELECT page_id, url, time_bucket(INTERVAL 1 HOUR, fetched_at) AS crawl_hour, fetched_at FROM raw_pages
QUALIFY row_number() OVER (PARTITION BY url, time_bucket(INTERVAL 1 HOUR, fetched_at) ORDER BY fetched_at, page_id) = 1"""
