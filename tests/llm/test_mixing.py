"""Mixing sources: targets, least-cost flows against all flows, and the documents that are picked."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import product

import pytest

from forumlens.llm import mixing


def test_targets_reshare_what_exceeds_a_source():
    # 150 % of 100 words by 5:2:1:5 would give b 23; b can give 2 * 4, and the others share the rest by weight.
    found = mixing.source_targets({"a": 60, "b": 4, "c": 16, None: 20}, 100)
    assert found == {"b": 8, None: 40, "a": Fraction(102 * 5, 6), "c": Fraction(102, 6)}
    assert mixing.source_targets({}, 0) == {}
    assert mixing.source_targets({"a": 0}, 0) == {"a": 0}


def best_by_hand(patterns, quotas, repeats=2):
    """(words placed, repetitions) of the best of all flows."""
    arcs = [(p, s) for p in patterns for s in p]
    best = (0, 0)
    for words in product(*(range(min(repeats * patterns[p], quotas[s]) + 1) for p, s in arcs)):
        out, into = defaultdict(int), defaultdict(int)
        for (p, s), n in zip(arcs, words):
            out[p] += n
            into[s] += n
        if all(out[p] <= repeats * n for p, n in patterns.items()) and all(into[s] <= q for s, q in enumerate(quotas)):
            again = sum(max(0, out[p] - n * k) for p, n in patterns.items() for k in range(1, repeats))
            best = max(best, (sum(words), -again))
    return best


@pytest.mark.parametrize("seed", range(12))
def test_flow_is_the_cheapest_of_all(seed):
    chance = random.Random(seed)
    patterns = {p: chance.randrange(4) for p in chance.sample([(0,), (1,), (0, 1), (1, 2), (2,)], 3)}
    quotas = [chance.randrange(5) for _ in range(3)]
    flow = mixing.least_cost_flow(patterns, quotas)
    again = sum(max(0, flow[p] - n) for p, n in patterns.items())
    assert (sum(flow.values()), -again) == best_by_hand(patterns, quotas)


@pytest.mark.parametrize("group_rows", [4096, 20])
def test_mix_of_overlapping_sources(spark, monkeypatch, group_rows):
    """Made-up documents: one source with most of them, shared ones, repeated ids, nulls, and columns named like the mix's."""
    monkeypatch.setattr(mixing, "GROUP_ROWS", group_rows)
    chance = random.Random(5)
    sets = [["web"]] * 6 + [["books"], ["web", "books"], ["code", "code"], [None], [], None]
    rows = [(chance.choice([i, i // 2]), chance.choice(sets), chance.choice([0, 1, 7, 300, None]), "x", 1) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long, taken string, pattern int")
    found = mixing.mixed(docs, "sources", "size").collect()
    assert len(found) == len(rows)
    total = sum(r[2] or 0 for r in rows)
    taken, targets = 0, {}
    for row in found:
        doc, size = row["doc"], row["doc"]["size"] or 0
        assert 0 <= row["taken"] <= 2 * size
        taken += row["taken"]
        assert row["taken"] == 0 or doc["sources"]
        targets |= dict(zip(sorted(set(doc["sources"] or []), key=lambda s: (s is None, s or "")), row["targets"]))
    assert set(targets) == {"books", "code", "web", None}
    assert abs(taken - sum(targets.values())) <= len(targets) and abs(taken - 1.5 * total) <= len(targets)
    again = mixing.mixed(docs.repartition(7), "sources", "size").collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))


def test_given_documents_meet_their_targets(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        sources = {r["doc_id"]: r["source"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        per_source = defaultdict(list)
        for row in mixing.mixed_documents(spark, folder).collect():
            per_source[sources[row["doc_id"]]].append(row)
        assert sum(map(len, per_source.values())) == len(sources)
        for rows in per_source.values():
            assert {r["source_size"] for r in rows} == {sum(r["size"] for r in rows)}
            assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= 0.5


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, sources array<string>, size long")
    assert mixing.mixed(docs, "sources", "size").collect() == []
