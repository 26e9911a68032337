import datetime as dt
import json
from collections import defaultdict

import pytest

from forumlens.operators.tree import chain_ends, chains_to, subtree_sizes, walk_paths
from forumlens.plans import threads as th
from forumlens.sources.tables import load_tables


def brute_walks(parent_of, level_of):
    out = {}
    for start in parent_of:
        path, seen, cur = [start], {start}, start
        reason = None
        while True:
            p = parent_of[cur]
            if p is None:
                reason = "root"
                break
            if p not in parent_of:
                reason = "missing"
                break
            if p in seen:
                reason = "revisit"
                break
            path.append(p)
            seen.add(p)
            cur = p
        intact = reason == "root" and level_of[path[-1]] == 0
        out[start] = (path, intact)
    return out


def brute_subtrees(walks):
    desc, height = defaultdict(int), defaultdict(int)
    for path, _ in walks.values():
        for dist, anc in enumerate(path[1:], start=1):
            desc[anc] += 1
            height[anc] = max(height[anc], dist)
    return {i: (desc[i], height[i]) for i in walks}


def _graph(spark, rows):
    return spark.createDataFrame(rows, "id bigint, parent bigint, level int")


def test_walks_on_built_graph(spark):
    # Made-up reply graph: a 150-deep chain, a two-cycle with a tail, a self-loop, a missing parent.
    rows = [(1, None, 0)] + [(i, i - 1, i - 1) for i in range(2, 152)]
    rows += [(500, 501, 1), (501, 500, 1), (502, 500, 2), (503, 502, 3)]
    rows += [(600, 600, 1), (700, 9999, 3), (701, 700, 4), (800, None, 2)]
    parent_of = {r[0]: r[1] for r in rows}
    level_of = {r[0]: r[2] for r in rows}
    want = brute_walks(parent_of, level_of)
    nodes = _graph(spark, rows)
    paths = {r["id"]: r["path"] for r in walk_paths(nodes).collect()}
    assert paths == {k: path for k, (path, _) in want.items()}
    leaves = spark.createDataFrame([(i,) for i in (151, 503, 600, 701, 1, 77)], "id long")
    chains = {r["id"]: r["chain"] for r in chains_to(nodes, leaves).collect()}
    assert chains == {i: want[i][0][::-1] for i in (151, 503, 600, 701, 1, 77)}
    summary = {r["id"]: (r["root_id"], r["hops"], r["intact"]) for r in chain_ends(nodes).collect()}
    assert summary == {k: (path[-1], len(path) - 1, intact) for k, (path, intact) in want.items()}
    assert summary[151] == (1, 150, True)
    assert summary[503] == (501, 3, False) and summary[600] == (600, 0, False)
    assert summary[701] == (700, 1, False) and summary[800] == (800, 0, False)
    sizes = {r["id"]: (r["descendants"], r["height"]) for r in subtree_sizes(nodes).collect()}
    assert sizes == brute_subtrees(want)
    assert sizes[1] == (150, 150) and sizes[500] == (3, 2) and sizes[501] == (3, 3)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_chains_and_subtrees_match_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    comments = load_tables(spark, data_dir).comments.select("id", "parent_comment", "level").collect()
    want = brute_walks({r["id"]: r["parent_comment"] for r in comments}, {r["id"]: r["level"] for r in comments})
    got = {r["id"]: (r["root_id"], r["hops"], r["intact"]) for r in th.ancestor_chains(spark, data_dir).collect()}
    assert got == {k: (p[-1], len(p) - 1, ok) for k, (p, ok) in want.items()}
    sizes = {r["id"]: (r["descendants"], r["height"]) for r in th.comment_subtree_sizes(spark, data_dir).collect()}
    assert sizes == brute_subtrees(want)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_deepest_comment_tree(spark, request, which):
    data_dir = request.getfixturevalue(which)
    t = load_tables(spark, data_dir)
    comments = {r["id"]: r for r in t.comments.collect()}
    rows = th.deepest_comment_tree(spark, data_dir).collect()
    assert sorted(r["period"] for r in rows) == ["all", "day", "hour", "week"]
    max_level = max(c["level"] for c in comments.values())
    for r in rows:
        chain = list(r["chain"])
        assert chain[-1] == r["comment_id"] and comments[r["comment_id"]]["level"] == r["deepest_level"]
        for parent, child in zip(chain, chain[1:]):
            assert comments[child]["parent_comment"] == parent
        top = comments[chain[0]]["parent_comment"]
        assert top is None or top not in comments or top in chain
        assert r["post_id"] == comments[r["comment_id"]]["post_id"]
    assert [r for r in rows if r["period"] == "all"][0]["deepest_level"] == max_level


def _threads_from_pieces(rows):
    """The parsed thread of each post; positions must run from 1 without gaps."""
    pieces = defaultdict(list)
    for r in rows:
        pieces[r["post_id"]].append((r["position"], r["piece"]))
    for post, found in pieces.items():
        found.sort()
        assert [position for position, _ in found] == list(range(1, len(found) + 1))
        yield post, json.loads("".join(piece for _, piece in found))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_thread_json_nests_every_reply_under_its_parent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    t = load_tables(spark, data_dir)
    comments = {r["id"]: r for r in t.comments.collect()}
    seen = {}

    def visit(items, parent, post):
        for item in items:
            seen[item["id"]] = (parent, post)
            visit(item["replies"], item["id"], post)

    for post, thread in _threads_from_pieces(th.thread_json(spark, data_dir).collect()):
        visit(thread, None, post)
    assert set(seen) == set(comments)
    for cid, (parent, post) in seen.items():
        c = comments[cid]
        assert post == c["post_id"]
        if parent is not None:
            assert c["parent_comment"] == parent
        else:
            p = c["parent_comment"]
            assert p is None or p not in comments or comments[p]["post_id"] != c["post_id"]


def test_thread_json_cuts_cycles_only_and_spreads_a_thread(spark, tmp_path):
    # Made-up thread: 500 and 501 reply to each other, 400 hangs on them; 300 other comments in chains of three.
    created = dt.datetime(2026, 1, 1)
    parents = {500: 501, 501: 500, 400: 500} | {i: i - 1 if i % 3 else None for i in range(1200, 1500)}
    rows = [(i, "Some words", created, 0, p, 7, 2, "someone") for i, p in parents.items()]
    columns = "id bigint, content string, created timestamp, level int, parent_comment bigint, post_id bigint, total_word_count int, username string"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/comments.parquet")
    kept = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = dict(_threads_from_pieces(th.thread_json(spark, str(tmp_path)).collect()))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", kept)
    seen = {}

    def visit(items, parent):
        for item in items:
            seen[item["id"]] = parent
            visit(item["replies"], item["id"])

    visit(found[7], None)
    assert seen == parents | {500: None}
