"""Operators on small frames built here: rounding, periods, ranking, hosts, word counts."""

import datetime as dt

from pyspark.sql import functions as F

from forumlens.functions.numeric import rounded_mean
from forumlens.functions.text import link_host, whitespace_word_count
from forumlens.functions.timefmt import http_date, utc_date, utc_hour
from forumlens.operators.ranking import top_n_per_group
from forumlens.operators.scope import snapshot_scopes


def test_rounded_mean_half_to_even(spark):
    groups = [("a", [2, 3]), ("b", [3, 4]), ("c", [1, 2, 2, 2]), ("d", [-2, -3]), ("e", [-3, -4]),
              ("f", [7]), ("g", [2**40 + 1, 2**40 + 2]), ("h", [1, 1, 1, 2])]
    rows = [(k, v) for k, vs in groups for v in vs]
    df = spark.createDataFrame(rows, "k string, v bigint")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(
        rounded_mean(F.sum("v"), F.count("v")).alias("m")).collect()}
    assert got == {"a": 2, "b": 4, "c": 2, "d": -2, "e": -4, "f": 7, "g": 2**40 + 2, "h": 1}
    empty = df.filter("false").agg(rounded_mean(F.sum("v"), F.count("v")).alias("m")).first()["m"]
    assert empty is None


def _feeds(spark, rows):
    return spark.createDataFrame(rows, "feed_id bigint, created timestamp")


def test_scopes_with_equal_times_clock_skew_and_fallback(spark):
    t0 = dt.datetime(2026, 3, 1, 12, 0)
    feeds = _feeds(spark, [
        (1, t0 - dt.timedelta(days=10)), (2, t0 - dt.timedelta(days=3)), (3, t0 - dt.timedelta(hours=5)),
        (4, t0), (5, t0),                           # two snapshots share one time
        (6, t0 - dt.timedelta(hours=1)),            # larger id, earlier time (clock skew)
    ])
    got = {}
    for r in snapshot_scopes(feeds).collect():
        got.setdefault(r["period"], set()).add(r["feed_id"])
    assert got == {"hour": {5}, "day": {3, 4, 5, 6}, "week": {2, 3, 4, 5, 6}}
    later = snapshot_scopes(feeds, as_of=t0 + dt.timedelta(days=30)).collect()
    assert sorted((r["period"], r["feed_id"]) for r in later) == [("day", 5), ("hour", 5), ("week", 5)]


def test_top_n_keeps_n_per_group(spark):
    df = spark.createDataFrame([("x", i, i % 3) for i in range(50)] + [("y", 1, 1)], "g string, id int, v int")
    got = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 4).collect()
    assert sorted((r["g"], r["position"], r["id"]) for r in got) == [
        ("x", 1, 2), ("x", 2, 5), ("x", 3, 8), ("x", 4, 11), ("y", 1, 1)]


def test_hosts_and_word_counts(spark):
    rows = [("https://www.CodeHub.example:8080/a?b#c",), ("HTTP://sub.site.example",), ("item?id=5",),
            ("ftp://x.example/",), ("https://www.www.two.example/",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "link string").select(link_host(F.col("link"))).collect()]
    assert got == ["codehub.example", "sub.site.example", None, None, "www.two.example", None]
    texts = [("  a  b\tc\n",), ("one two three",), ("",), (None,), ("x​y",)]
    counts = [r[0] for r in spark.createDataFrame(texts, "t string").select(whitespace_word_count(F.col("t"))).collect()]
    assert counts == [3, 3, 0, 0, 1]


def test_time_helpers(spark):
    ts = dt.datetime(2018, 4, 21, 20, 34, 6, 123456)
    row = spark.createDataFrame([(ts,)], "t timestamp").select(
        http_date(F.col("t")).alias("h"), utc_hour(F.col("t")).alias("u"), utc_date(F.col("t")).alias("d")).first()
    assert row["h"] == "Sat, 21 Apr 2018 20:34:06 GMT"
    assert row["u"] == dt.datetime(2018, 4, 21, 20, 0) and row["d"] == dt.date(2018, 4, 21)
