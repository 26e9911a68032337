from collections import defaultdict

import pytest

from forumlens.plans import approx as ap
from forumlens.plans.text_stats import comment_word_stats_frame
from forumlens.sources.tables import load_tables
from tests.oracle import duck_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_distinct_commenters_within_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = dict(duck_rows(data_dir, "SELECT post_id, count(DISTINCT username) FILTER (WHERE username <> '') "
                                     "FROM comments GROUP BY post_id"))
    got = {r["post_id"]: r["commenters"] for r in ap.approx_distinct_commenters(spark, data_dir).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[k] - v) for k, v in exact.items()]
    assert all(e <= 0.15 * exact[k] + 1 for e, k in zip(errs, exact))
    assert sum(e <= 0.05 * exact[k] + 1 for e, k in zip(errs, exact)) >= 0.95 * len(exact)


def test_daily_active_users_within_bounds(spark, sf001):
    exact = dict(duck_rows(sf001, "SELECT CAST(created AT TIME ZONE 'UTC' AS DATE), count(DISTINCT username) "
                                  "FROM comments WHERE username <> '' GROUP BY 1"))
    got = {r["day"]: r["users"] for r in ap.approx_daily_active_users(spark, sf001).collect()}
    assert set(got) == set(exact)
    rel = [abs(got[d] - v) / v for d, v in exact.items()]
    assert max(rel) <= 0.06 and sum(r <= 0.02 for r in rel) >= 0.95 * len(rel)


def test_point_quantiles_ranks(spark, sf001):
    from forumlens.operators.scope import snapshot_scopes, with_all_period
    t = load_tables(spark, sf001)
    tagged = with_all_period(t.feed_posts.distinct(), snapshot_scopes(t.feeds)).collect()
    values = defaultdict(list)
    for r in tagged:
        values[r["period"], "point_count"].append(r["point_count"])
        values[r["period"], "comment_count"].append(r["comment_count"])
    rows = ap.approx_point_quantiles(spark, sf001).collect()
    assert len(rows) == 4 * 2 * 3
    for r in rows:
        vals = sorted(values[r["period"], r["metric"]])
        m = len(vals)
        assert r["value"] in vals
        lo = sum(v < r["value"] for v in vals) + 1
        hi = sum(v <= r["value"] for v in vals)
        target = r["q"] * m
        assert lo - 0.01 * m <= target + 1 and hi + 0.01 * m >= target - 1


@pytest.mark.parametrize("which", ["sf0001", "sf001"])
def test_frequent_words_meet_thresholds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = {r["word"]: r["nentry"] for r in comment_word_stats_frame(spark, data_dir).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["nentry_estimate"] for r in ap.approx_frequent_words(spark, data_dir).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * total} <= set(got)
    assert all(exact[w] >= 0.0005 * total and abs(c - exact[w]) <= 0.0005 * total for w, c in got.items())
