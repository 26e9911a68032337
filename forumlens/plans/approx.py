"""Approximate statistics: distinct users by HyperLogLog++ sketches, quantiles by Greenwald-
Khanna summaries (``percentile_approx``), and heavy-hitter words by a two-pass candidate scheme.

Heavy hitters: a word holding at least a fraction phi of all kept tokens holds at least phi of
the tokens of some partition (otherwise its total would be smaller).  Each task therefore
proposes the words above phi of its own tokens, from counts it keeps only for its own rows;
the candidates (at most 1/phi per task) are then counted exactly, so every reported word is
above the threshold and no word above it is missed, without a full word-frequency table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.timefmt import utc_date
from forumlens.operators.scope import snapshot_scopes, with_all_period
from forumlens.operators.words import word_entries
from forumlens.plans.text_stats import MIN_WORD_LENGTH
from forumlens.sources.tables import load_tables

QUANTILES = (0.5, 0.9, 0.99)
# Relative accuracy of percentile_approx: rank error at most 1/accuracy of the values.
QUANTILE_ACCURACY = 10_000
# Target relative standard deviation of the distinct-count sketches.
DISTINCT_RSD_USERS = 0.01
DISTINCT_RSD_THREAD = 0.02
# Words holding at least this fraction of all kept tokens are reported.
HEAVY_HITTER_SHARE = 0.001


def _named(col: str):
    return F.when((F.col(col).isNotNull()) & (F.col(col) != ""), F.col(col))


def approx_distinct_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct commenters (usernames other than '') of every thread."""
    c = load_tables(spark, data_dir).comments
    return c.groupBy("post_id").agg(
        F.approx_count_distinct(_named("username"), DISTINCT_RSD_THREAD).cast("bigint").alias("commenters"))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct commenting users per UTC day."""
    c = load_tables(spark, data_dir).comments.filter(_named("username").isNotNull())
    return c.groupBy(utc_date(F.col("created")).alias("day")).agg(
        F.approx_count_distinct("username", DISTINCT_RSD_USERS).cast("bigint").alias("users"))


def approx_point_quantiles(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Estimated quantiles of points and comment counts over distinct observations, per period."""
    t = load_tables(spark, data_dir)
    tagged = with_all_period(t.feed_posts.distinct(), snapshot_scopes(t.feeds, as_of))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = tagged.groupBy("period").agg(
        F.percentile_approx("point_count", qs, QUANTILE_ACCURACY).alias("point_count"),
        F.percentile_approx("comment_count", qs, QUANTILE_ACCURACY).alias("comment_count"))
    rows = []
    for metric in ("point_count", "comment_count"):
        for i, q in enumerate(QUANTILES):
            rows.append(agg.select("period", F.lit(metric).alias("metric"), F.lit(q).alias("q"),
                                   F.element_at(metric, i + 1).cast("int").alias("value")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _local_heavy_words(share: float):
    """Per task: the words at or above ``share`` of the task's own tokens."""
    def propose(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        parts = [pa.Table.from_batches([batch]) for batch in batches if batch.num_rows]
        if not parts:
            return
        table = pa.concat_tables(parts).group_by("word").aggregate([("e", "sum")])
        keep = table.filter(pc.greater_equal(table["e_sum"], share * pc.sum(table["e_sum"]).as_py()))
        yield pa.RecordBatch.from_arrays([keep["word"].combine_chunks()], names=["word"])
    return propose


def approx_frequent_words(spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Words holding at least ``share`` of all kept comment tokens, with their counts."""
    t = load_tables(spark, data_dir)
    tokens = word_entries(t.comments, F.col("content"), [], t.stop_words, MIN_WORD_LENGTH).select("word", "e")
    candidates = tokens.mapInArrow(_local_heavy_words(share), "word string").distinct()
    total = tokens.select(F.sum("e")).scalar()
    counted = tokens.join(candidates, "word", "left_semi").groupBy("word").agg(F.sum("e").alias("nentry_estimate"))
    return counted.filter(F.col("nentry_estimate") >= F.lit(share) * total)
