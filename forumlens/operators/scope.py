"""Time periods as sets of snapshots.

A period is not a time predicate on entities but a set of feeds:

* ``hour``: the single feed with the greatest (created, feed_id), however old;
* ``day`` / ``week``: feeds created at or after ``as_of`` minus 1 / 7 days, or the hour feed
  when none qualify (only possible with an explicit ``as_of``);
* ``all``: no restriction at all (statistics skip the feed join entirely).

``as_of`` defaults to the greatest ``feeds.created``.  The feeds table is small and does not
grow with the data (one row per crawl), so scopes are tiny DataFrames; the planner broadcasts
them into the observation joins by their size estimate and falls back to a shuffle join above
its broadcast threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PERIODS = ("hour", "day", "week", "all")
SCOPED_PERIODS = ("hour", "day", "week")
PERIOD_DAYS = {"day": 1, "week": 7}


def check_period(period: str) -> str:
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; expected one of {', '.join(PERIODS)}")
    return period


def check_count(n: int, low: int = 1, high: int = 100) -> int:
    """Validate the size of a ranked answer (1..100)."""
    if isinstance(n, bool) or not isinstance(n, int) or not low <= n <= high:
        raise ValueError(f"count must be an integer in {low}..{high}, got {n!r}")
    return n


def _as_of_literal(as_of) -> Column | None:
    if as_of is None:
        return None
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, (dt.datetime, str)):
        return F.lit(as_of).cast("timestamp")
    raise TypeError(f"as_of must be a timestamp, got {type(as_of).__name__}")


def snapshot_scopes(feeds: DataFrame, as_of=None, periods=SCOPED_PERIODS) -> DataFrame:
    """Rows (period, feed_id, created) for the scoped periods; ``all`` has no rows.

    One pass over the feeds table: a window over all feeds (a few thousand rows at most, the
    table does not grow with the data) gives the greatest created and the latest feed, and
    each feed is tagged with every period it belongs to.
    """
    everything = Window.partitionBy()
    bounds = feeds.select(
        "feed_id", "created",
        F.max("created").over(everything).alias("__max_created"),
        F.max(F.struct("created", "feed_id")).over(everything).alias("__latest"))
    as_of_col = _as_of_literal(as_of)
    if as_of_col is None:
        as_of_col = F.col("__max_created")
    is_latest = F.struct("created", "feed_id") == F.col("__latest")
    tags = []
    for period in periods:
        check_period(period)
        if period == "all":
            continue
        if period == "hour":
            cond = is_latest
        else:
            cutoff = as_of_col - F.make_dt_interval(F.lit(PERIOD_DAYS[period]))
            cond = (F.col("created") >= cutoff) | ((F.col("__max_created") < cutoff) & is_latest)
        tags.append(F.when(cond, F.lit(period)))
    return (bounds.select(F.explode(F.array_compact(F.array(*tags))).alias("period"), "feed_id", "created"))


def period_frame(spark: SparkSession, periods=PERIODS) -> DataFrame:
    """A small fixed frame with one row per period name (to keep empty periods in results)."""
    return spark.createDataFrame([(p,) for p in periods], "period string")


def scoped_observations(obs: DataFrame, scopes: DataFrame, feed_col: str = "feed_id") -> DataFrame:
    """Observations of the scoped periods, tagged with ``period`` (a row per period it falls in)."""
    scope = scopes.select("period", F.col("feed_id").alias("__scope_feed"))
    return obs.join(scope, obs[feed_col] == scope["__scope_feed"]).drop("__scope_feed")


def with_all_period(obs: DataFrame, scopes: DataFrame, feed_col: str = "feed_id") -> DataFrame:
    """Observations tagged with every period they belong to, ``all`` included (no join for all)."""
    scoped = scoped_observations(obs, scopes, feed_col)
    return obs.withColumn("period", F.lit("all")).unionByName(scoped)


def entities_by_period(entities: DataFrame, obs: DataFrame, scopes: DataFrame,
                       entity_key: str, obs_key: str) -> DataFrame:
    """Entities tagged with period: every entity for ``all``; for a scoped period, each entity
    that has at least one observation in that period's feeds, once.

    The scoped part is a join against distinct (period, id) pairs of the scoped observations,
    which are few next to the entity table; the ``all`` part needs no join at all.
    """
    seen = (scoped_observations(obs.select(obs_key, "feed_id"), scopes)
            .select("period", F.col(obs_key).alias("__seen_id"))
            .distinct())
    scoped = entities.join(seen, entities[entity_key] == seen["__seen_id"]).drop("__seen_id")
    return entities.withColumn("period", F.lit("all")).unionByName(scoped)
