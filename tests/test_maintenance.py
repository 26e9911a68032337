import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forumlens.plans import maintenance as mt
from forumlens.sources.tables import load_tables
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_integrity_report_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(mt.integrity_report(spark, data_dir), data_dir, mt.INTEGRITY_REPORT_SQL)


def test_odd_tables_show_violations(spark, odd_dir):
    report = {r["rule"]: r["violations"] for r in mt.integrity_report(spark, odd_dir).collect()}
    assert len(report) == 14 and report["feed_posts_repeated"] > 0


def test_purge_old_snapshots_counts(spark, sf001):
    t = load_tables(spark, sf001)
    created = sorted(r["created"] for r in t.feeds.collect())
    cutoff = created[len(created) // 2]
    out = tempfile.mkdtemp(prefix="purge-") + "/out"
    got = {r["table_name"]: (r["rows_removed"], r["rows_kept"])
           for r in mt.purge_old_snapshots(spark, sf001, cutoff, out).collect()}
    gone = {r["feed_id"] for r in t.feeds.filter(F.col("created") < F.lit(cutoff)).collect()}
    for name in ("feeds", "feed_posts", "feed_comments"):
        rows = t.table(name).collect()
        removed = sum(r["feed_id"] in gone for r in rows)
        assert got[name] == (removed, len(rows) - removed)
        assert spark.read.parquet(f"{out}/{name}").count() == len(rows) - removed


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_purge_user_cascade_against_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    t = load_tables(spark, data_dir)
    comments = t.comments.select("id", "parent_comment", "post_id", "username").collect()
    counts = Counter(c["username"] for c in comments if c["username"])
    user = max(counts.items(), key=lambda x: (x[1], x[0]))[0]
    posts = {r["id"] for r in t.posts.filter(F.col("username") == user).collect()}
    gone = {c["id"] for c in comments if c["username"] == user or c["post_id"] in posts}
    changed = True
    while changed:
        extra = {c["id"] for c in comments if c["parent_comment"] in gone} - gone
        changed = bool(extra)
        gone |= extra
    out = tempfile.mkdtemp(prefix="cascade-") + "/out"
    got = mt.purge_user_cascade(spark, data_dir, user, out).collect()
    assert {r["id"] for r in got if r["kind"] == "post"} == posts
    assert {r["id"] for r in got if r["kind"] == "comment"} == gone
    assert spark.read.parquet(f"{out}/comments").count() == len(comments) - len(gone)


def test_backup_round_trip(spark, sf0001):
    root = tempfile.mkdtemp(prefix="backup-")
    manifest = {r["table_name"]: r["row_count"] for r in mt.backup_export(spark, sf0001, root, "t1").collect()}
    t = load_tables(spark, sf0001)
    for name in mt.BACKUP_TABLES:
        original = sorted(map(tuple, t.table(name).collect()), key=repr)
        copy = sorted(map(tuple, spark.read.parquet(f"{root}/t1/{name}").collect()), key=repr)
        assert copy == original and manifest[name] == len(original)
