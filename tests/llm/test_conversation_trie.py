"""The prefix trie of conversations against one that is built from rebuilt turns."""

import hashlib
import random
import re
import zlib

import pytest

from forumlens.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, owner string, depth int"


def trie_by_hand(rows, family=20, heads=4):
    turns = {}
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    members, children, ends = {}, {}, {}
    for c, own in turns.items():
        head = zlib.crc32(str(c).encode()) % heads
        path = tuple(turns.get(c - c % family, [])[:head] + own[head:])
        for d in range(len(path) + 1):
            members.setdefault(path[:d], set()).add(c)
            if d:
                children.setdefault(path[:d - 1], set()).add(path[:d])
        ends.setdefault(path, []).append(c)

    def below(node):
        yield node
        for child in children.get(node, ()):
            yield from below(child)

    out = []
    for node, inside in members.items():
        subtree = list(below(node))
        words = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in subtree if n)
        ids = ",".join(str(c) for c in sorted(ends.get(node, [])))
        out.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children.get(node, ())),
                    sum(n not in children for n in subtree), words, hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up_conversations(seed, convs=150):
    """Made-up turns: few different ones, so that conversations share beginnings by chance as well."""
    chance = random.Random(seed)
    rows = []
    for _ in range(convs):
        conv_id = chance.choice([chance.randrange(200), chance.randrange(10**12)])
        for turn in range(chance.choice([1, 2, 3, 6, 12])):
            rows.append((conv_id, None if chance.random() < .03 else turn, chance.choice(["user", "assistant", None]),
                         chance.choice(["Hello there", "yes", "", None, "a b c\td"]), "x", 1))
    rows += rows[:5] + [(None, 1, "user", "left out", "x", 1), (40, 2, "user", "long " * 20_000, "x", 1)]
    return rows


@pytest.mark.parametrize("block", [4096, 3])
def test_equals_trie_built_by_hand(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_trie, "BLOCK", block)
    monkeypatch.setattr(conversation_trie, "IDS_SHIFT", 3)
    rows = made_up_conversations(block)
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted((tuple(r) for r in found.collect()), key=repr) == trie_by_hand(rows)


def test_conversation_over_several_parts(spark):
    """A conversation with nearly all turns is cut by range partitions, and copies of it share all their nodes."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [(c, t, "user", f"turn {t % 7}") for c in (3, 23, 43) for t in range(300)]
        found = conversation_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
        assert sorted((tuple(r) for r in found.collect()), key=repr) == trie_by_hand(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_differing_turns_of_one_node_are_noticed(spark):
    turns = spark.createDataFrame([(1, "user", "a"), (2, "user", "b"), (3, "user", "a")], "turn_row long, role string, text string")

    def node(*rows):
        return spark.createDataFrame([(5, 1, r, min(rows), max(rows)) for r in rows],
                                     "owner long, depth long, turn_row long, first_turn long, last_turn long")

    assert conversation_trie._mixed_up(node(1, 2), turns)
    assert not conversation_trie._mixed_up(node(1, 3), turns)


def test_no_conversations(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_given_conversations(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    found = conversation_trie.shared_beginnings(spark, odd_dir)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == trie_by_hand(rows)
