"""Influence, retention, rising posts and forecasts, on made-up replies and the given tables."""

import datetime as dt
import random

import numpy as np
import pytest

from forumlens.plans import trends, users
from forumlens.sources.tables import SCHEMAS, load_tables, read_table
from tests.oracle import assert_same


def solved(replies):
    names = sorted({u for a, b, _ in replies for u in (a, b)})
    share = np.zeros((len(names),) * 2)
    for a, b, n in replies:
        share[names.index(b), names.index(a)] += n
    out = share.sum(axis=0)
    share = np.where(out > 0, share / np.maximum(out, 1), 1 / len(names))
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - .85 * share, np.full(len(names), .15 / len(names)))))


def test_influence_equals_dense_solution(spark):
    chance = random.Random(4)
    replies = {(a, b): chance.randrange(1, 9) for a, b in ((f"u{chance.randrange(60)}", f"u{int(chance.random() ** 3 * 60)}") for _ in range(150)) if a != b}
    replies = [(a, b, n) for (a, b), n in replies.items()] + [("x", "y", 1), ("y", "x", 1)]
    found = {r["username"]: r for r in users.influence(spark.createDataFrame(replies, "replier string, author string, replies long")).collect()}
    assert {u: r["influence"] for u, r in found.items()} == pytest.approx(solved(replies), rel=0.01)
    assert sum(r["influence"] for r in found.values()) == pytest.approx(1)
    assert found["x"]["replies_received"] == 1


def test_who_replies_to_whom(spark):
    rows = [(1, "ann", None), (2, "bob", 1), (3, "ann", 1), (4, "", 1), (5, "bob", 4), (6, "bob", 1), (7, "cy", 99), (8, None, 1), (9, "ann", 2)]
    comments = spark.createDataFrame(rows, "id long, username string, parent_comment long")
    assert {tuple(r) for r in users.reply_counts(comments).collect()} == {("bob", "ann", 2), ("ann", "bob", 1)}
    assert users.influence(users.reply_counts(comments.limit(0))).collect() == []


def test_retention(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert_same(users.user_retention(spark, folder), folder, users.USER_RETENTION_SQL)


def test_rising_posts_by_hand(spark, tmp_path):
    start = dt.datetime(2024, 1, 10)
    tables = {
        "feeds": [(i, start + dt.timedelta(hours=h)) for i, h in enumerate([0, 10, 200, 201, 201])],
        "posts": [(i, start, "l", f"t{i}", "ask", "u", "w") for i in (1, 2)],
        "feed_posts": [(0, 1, 0, 1, 5), (1, 1, 0, 1, 105), (1, 1, 0, 1, 105), (2, 1, 0, 1, 100), (2, 2, 0, 1, 0), (3, 2, 0, 1, 7), (4, 2, 0, 1, 900),
                       (0, 3, 0, 1, 0), (1, 3, 0, 1, 999)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {(r["period"], r["id"]): tuple(r[4:]) for r in trends.rising_posts(spark, str(tmp_path), 5).collect()}
    assert found == {("all", 1): (0, 1, 100, 10.0), ("all", 2): (2, 3, 7, 7.0), ("day", 1): (1, 2, -5, -5 / 190), ("day", 2): (2, 3, 7, 7.0),
                     ("week", 1): (1, 2, -5, -5 / 190), ("week", 2): (2, 3, 7, 7.0)}


def test_forecast_learns_from_the_past_alone(spark, sf001, tmp_path):
    found = {r["post_id"]: r for r in trends.score_forecast(spark, sf001).collect()}
    error = sum(abs(r["predicted_points"] - r["actual_points"]) for r in found.values())
    assert found and error <= 0.85 * sum(abs(r["first_points"] - r["actual_points"]) for r in found.values())
    # Without what was observed of these posts later, the forecasts are the same.
    t = load_tables(spark, sf001)
    first = t.feed_posts.join(t.feeds, "feed_id").groupBy("post_id").agg({"created": "min"}).toDF("post_id", "begin")
    timed = t.feed_posts.join(t.feeds, "feed_id").join(first, "post_id")
    limit = t.feeds.agg({"created": "max"}).first()[0] - dt.timedelta(days=7)
    timed.where((timed["begin"] < limit) | (timed["created"] == timed["begin"])).select(*t.feed_posts.columns).write.parquet(f"{tmp_path}/feed_posts.parquet")
    for name in ("feeds", "posts"):
        read_table(spark, sf001, name).write.parquet(f"{tmp_path}/{name}.parquet")
    again = {r["post_id"]: r["predicted_points"] for r in trends.score_forecast(spark, str(tmp_path)).collect()}
    assert again == {i: r["predicted_points"] for i, r in found.items()}
