"""Catalog tables and restored backups, on made-up tables with broken references and on the given ones."""

import json
import random

import pytest

from forumlens.operators.tree import with_replies
from forumlens.plans import catalog, period_stats
from forumlens.plans.maintenance import backup_export
from forumlens.sources.tables import SCHEMAS, STORED_TABLES, ForumTables, read_table


def write_tables(spark, folder, **rows):
    for name in STORED_TABLES:
        fields = SCHEMAS[name].fieldNames()
        spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows.get(name, [])], SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def contents(spark, folder):
    return {name: sorted(map(repr, read_table(spark, folder, name).collect())) for name in STORED_TABLES}


def test_replies_at_any_depth(spark):
    chance = random.Random(2)
    parents = {i: chance.choice([None, i - 1, i - 1, i - 1, chance.randrange(400), 9999]) for i in range(400)}
    seeds = {5, 90, 9999}
    want = set(seeds)
    for i in parents:
        path, at = set(), i
        while at is not None and at not in path and at not in seeds:
            path.add(at)
            at = parents.get(at)
        if at in seeds:
            want.add(i)
    nodes = spark.createDataFrame(list(parents.items()), "id long, parent long")
    found = [r["id"] for r in with_replies(nodes, spark.createDataFrame([(s,) for s in seeds], "id long")).collect()]
    assert sorted(found) == sorted(want)


def test_rejects_what_refers_to_rejected_rows(spark, tmp_path):
    comments = [{"id": i, "post_id": p, "parent_comment": q} for i, p, q in [
        (1, 10, None), (2, 10, 1), (3, 11, None), (4, 10, 3), (5, 10, 4), (6, 10, 77), (7, 10, 8), (8, 10, 7), (9, 99, None)]]
    write_tables(
        spark, tmp_path, feeds=[{"feed_id": 1}, {"feed_id": 1}], posts=[{"id": 10, "type": "ask"}, {"id": 11, "type": "poll"}, {"id": 12}],
        comments=comments, feed_posts=[{"feed_id": f, "post_id": p} for f, p in [(1, 10), (1, 10), (2, 10), (1, 11)]],
        feed_comments=[{"feed_id": 1, "comment_id": c} for c in (1, 5, 7, 9)])
    found = {r[0]: tuple(r[1:]) for r in catalog.load_catalog_tables(spark, str(tmp_path), "checked_forum").collect()}
    assert found == {"feeds": (2, 1, 0, 1), "posts": (3, 0, 2, 1), "comments": (9, 0, 5, 4), "feed_posts": (4, 1, 2, 1), "feed_comments": (4, 0, 2, 2)}
    assert {r["id"] for r in spark.table("checked_forum.comments").collect()} == {1, 2, 7, 8}
    reasons = {json.loads(r["row"])["id"]: r["reason"] for r in spark.table("checked_forum.rejected_rows").where("table_name = 'comments'").collect()}
    assert reasons == {3: "no post", 9: "no post", 4: "no parent", 5: "no parent", 6: "no parent"}


def test_repeated_ids_and_missing_values(spark, tmp_path):
    comments = [{"id": i, "post_id": p, "parent_comment": q, "content": c} for i, p, q, c in [
        (1, 10, None, "a"), (1, 99, None, "b"), (2, 10, 1, None), (3, None, None, "c"), (None, 99, 77, "d"), (None, 10, 77, "e"),
        (None, 10, None, "f"), (4, 10, None, None), (4, 10, None, None), (4, 10, None, "g"), (5, 10, 4, ""), (6, 99, 77, "h")]]
    write_tables(spark, tmp_path, posts=[{"id": 10, "type": "ask"}, {"id": None, "type": "ask"}, {"id": 12, "type": None}], comments=comments)
    found = {r[0]: tuple(r[1:]) for r in catalog.load_catalog_tables(spark, str(tmp_path), "gaps_forum").collect()}
    nothing = (0, 0, 0, 0)
    assert found == {"feeds": nothing, "posts": (3, 0, 1, 2), "comments": (12, 1, 7, 4), "feed_posts": nothing, "feed_comments": nothing}
    rows = [json.loads(r["row"]) | {"why": r["reason"]} for r in spark.table("gaps_forum.rejected_rows").where("table_name = 'comments'").collect()]
    assert {(r.get("id"), r.get("content"), r["why"]) for r in rows} == {
        (1, "a", "no parent"), (1, "b", "no post"), (2, None, "no parent"), (3, "c", "no post"), (None, "d", "no post"),
        (None, "e", "no parent"), (6, "h", "no post")}


def test_every_table_is_taken_from_its_source_once(spark, odd_dir, monkeypatch):
    taken = []

    class Source(ForumTables):
        def __getattribute__(self, name):
            taken.extend([name] if name in STORED_TABLES else [])
            return super().__getattribute__(name)
    monkeypatch.setattr(catalog, "load_tables", Source)
    catalog.load_catalog_tables(spark, odd_dir, "once_forum")
    assert sorted(taken) == sorted(STORED_TABLES)


def test_loading_again_and_reading_by_name(spark, odd_dir, monkeypatch):
    first = catalog.load_catalog_tables(spark, odd_dir, "odd_forum").collect()
    before = contents(spark, "catalog:odd_forum")
    again = catalog.load_catalog_tables(spark, "catalog:odd_forum", "odd_forum_2").collect()
    assert all(r["rows_read"] == r["rows_repeated"] + r["rows_rejected"] + r["rows_kept"] for r in first)
    assert [(r["rows_read"], r["rows_kept"]) for r in again] == [(r["rows_kept"],) * 2 for r in first]
    assert period_stats.post_types(spark, "catalog:odd_forum").count() > 0

    def stop(*a):
        raise KeyboardInterrupt
    monkeypatch.setattr(catalog, "with_replies", stop)
    with pytest.raises(KeyboardInterrupt):
        catalog.load_catalog_tables(spark, odd_dir, "odd_forum")
    assert contents(spark, "catalog:odd_forum") == before


def test_restored_tables_equal_the_exported_ones(spark, odd_dir, tmp_path, monkeypatch):
    backup_export(spark, odd_dir, str(tmp_path), "night")
    target, export = str(tmp_path / "target"), str(tmp_path / "night")
    write_tables(spark, target, feeds=[{"feed_id": 7}])
    old = contents(spark, target)

    # A table with a row too few, and one that isn't there.
    for name, rows in (("few", read_table(spark, odd_dir, "feeds").limit(1)), ("none", None)):
        damaged = str(tmp_path / name)
        spark.read.json(f"{export}/_manifest").where("table_name = 'feeds'").write.json(f"{damaged}/_manifest")
        if rows is not None:
            rows.write.parquet(f"{damaged}/feeds")
        with pytest.raises(ValueError):
            catalog.restore_backup(spark, odd_dir, damaged, target)
        assert contents(spark, target) == old

    # Stopped while tables are switched, the job completes when it runs again.
    move, moves = catalog.Warehouse.move, []

    def stop_at_fourth(self, path, to):
        moves.append(path)
        if len(moves) == 4:
            raise KeyboardInterrupt
        move(self, path, to)
    monkeypatch.setattr(catalog.Warehouse, "move", stop_at_fourth)
    with pytest.raises(KeyboardInterrupt):
        catalog.restore_backup(spark, odd_dir, export, target)
    for _ in range(2):
        found = catalog.restore_backup(spark, odd_dir, export, target).collect()
        assert len(found) == 7 and all(r["rows_expected"] == r["rows_restored"] for r in found)
        assert contents(spark, target) == contents(spark, odd_dir)
