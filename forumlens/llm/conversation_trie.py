"""A prefix trie over conversations that begin with the first turns of another one.

Conversations come in families of consecutive ids.  Each is rebuilt as the first turns of its family's base conversation,
followed by its own turns after as many.  What rebuilt conversations have in common at their beginning needs to be stored,
or computed by a model, only once; the trie tells where they part and how many words that saves.

No conversation is rebuilt as text.  A run of turns has a fingerprint: its length, and sums of the turns' hashes times powers
of a base modulo a prime.  The fingerprint of two runs in a row follows from theirs alone, so these form a monoid, and a
rebuilt beginning is the product of a base's head and a part of the conversation's own turns.  Rebuilt beginnings with equal
fingerprints are one node.  Nodes keep references to their last turns, and where these refer to different turns, the turns'
texts are compared; should two differ, all is fingerprinted again with another seed.

Every node belongs to the smallest conversation that passes it.  Since a conversation owns its path from some depth on, sums
over a node's subtree are sums over its members of what each of them owns further down, and need no walk through the trie.
"""

from __future__ import annotations

import hashlib
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.corpus import read_corpus, saved
from forumlens.llm.heavy import attached

FAMILY = 20
HEADS = 4
PRIME = (1 << 31) - 1
BASE = 1_103_515_245
LANES = ("s0", "s1", "s2", "s3")
# Sums along a conversation are made in blocks of so many turns, each in one task, and then over blocks.
BLOCK = 4096
# So many consecutive ids at most are joined to one piece of text.
IDS_SHIFT = 14


def _power(exponent: str, base: int = BASE) -> Column:
    """``base`` to the power of the SQL expression ``exponent`` (below 2^31) modulo the prime."""
    out = "1L"
    for bit in range(31):
        out = f"({out} * if(({exponent}) & {1 << bit} != 0, {pow(base, 1 << bit, PRIME)}L, 1L) % {PRIME})"
    return F.expr(out)


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Turns as (turn_row, conv_id, role, text), where ``turn_row`` grows with (conv_id, turn, role, text); null turns come
    first, null roles and texts are empty, and turns without conv_id are left out."""
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ranges = turns.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
    return saved(ranges.sortWithinPartitions("conv_id", "turn", "role", "text").select(
        F.monotonically_increasing_id().alias("turn_row"), "conv_id", "role", "text"), "conversations")


def _prefixes(turns: DataFrame, seed: int) -> DataFrame:
    """Per turn its place in the conversation (from 1), words, and fingerprint sums of the turns up to it."""
    digests = [F.xxhash64(F.lit(2 * seed + i), "role", "text") for i in range(2)]
    hashes = [F.shiftright(d, s).bitwiseAND(F.lit(PRIME)) for d in digests for s in (0, 31)]
    rows = turns.select("turn_row", "conv_id", F.shiftright("turn_row", 33).alias("part"),
                        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
                        *(h.alias(lane) for h, lane in zip(hashes, LANES)))
    here = Window.partitionBy("conv_id", "part").orderBy("turn_row")
    rows = rows.withColumn("place", F.row_number().over(here)).withColumn("power", _power("place - 1"))
    rows = rows.withColumns({lane: F.sum(F.col(lane) * F.col("power") % PRIME).over(here) % PRIME for lane in LANES})

    # Conversations cut by a border between parts: at most one for each border.
    ends = turns.groupBy(F.shiftright("turn_row", 33).alias("part")).agg(F.min("conv_id").alias("a"), F.max("conv_id").alias("b"))
    cut = ends.select(F.explode(F.array_distinct(F.array("a", "b"))).alias("conv_id")).groupBy("conv_id").count().where("count > 1")
    pieces = rows.join(F.broadcast(cut.select("conv_id")), "conv_id").groupBy("conv_id", "part").agg(
        F.max("place").alias("n"), *(F.max_by(lane, "place").alias(lane) for lane in LANES))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).withColumn("shift", _power("before"))
    carried = pieces.select("conv_id", "part", "before", "shift", *(
        F.coalesce(F.sum(F.col(lane) * F.col("shift") % PRIME).over(earlier) % PRIME, F.lit(0)).alias(f"{lane}_before")
        for lane in LANES))
    return rows.join(F.broadcast(carried), ["conv_id", "part"], "left").select(
        "turn_row", "conv_id", "words", (F.col("place") + F.coalesce("before", F.lit(0))).cast("long").alias("place"), *(
            ((F.coalesce(f"{lane}_before", F.lit(0)) + F.coalesce("shift", F.lit(1)) * F.col(lane)) % PRIME).alias(lane)
            for lane in LANES))


def _rebuilt(turns: DataFrame, family: int, heads: int) -> DataFrame:
    """Every beginning of every rebuilt conversation: conv_id, its ``length``, the beginning's ``depth`` and fingerprint
    (a, b), and its last turn's row and words."""
    head = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % heads).alias("head")
    own = turns.groupBy("conv_id").agg(F.max("place").alias("turns"), *(
        F.max(F.when(F.col("place") == head, F.col(lane))).alias(f"{lane}_own") for lane in LANES)).withColumn("head", head)
    tops = turns.where(F.col("place") < heads).groupBy(F.col("conv_id").alias("base")).agg(
        F.sort_array(F.collect_list(F.struct("place", "turn_row", "words", *LANES))).alias("tops"))
    # A base serves one family, so no base has many conversations.
    convs = (own.withColumn("base", F.col("conv_id") - F.col("conv_id") % family).join(tops, "base", "left")
             .withColumn("tops", F.slice(F.coalesce("tops", F.array()), F.lit(1), F.col("head").cast("int")))
             .withColumn("taken", F.size("tops").cast("long"))
             .withColumn("length", F.col("taken") + F.greatest(F.col("turns") - F.col("head"), F.lit(0))))
    convs = saved(convs.select("conv_id", "turns", "head", "taken", "length", "tops",
                               *(F.coalesce(f"{lane}_own", F.lit(0)).alias(f"{lane}_own") for lane in LANES)), "conversations")
    packed = [(F.shiftleft(x, 31) + F.col(y)).alias(name) for name, x, y in (("a", *LANES[:2]), ("b", *LANES[2:]))]
    result = ["conv_id", "length", "depth", "turn_row", "words", *packed]
    roots = convs.select("conv_id", "length", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("turn_row"),
                         F.lit(0).cast("long").alias("words"), *(F.lit(0).cast("long").alias(lane) for lane in LANES)).select(result)
    shared = convs.select("conv_id", "length", F.inline("tops")).withColumnRenamed("place", "depth").select(result)
    joint = convs.select("conv_id", "turns", "head", "taken", "length", F.try_element_at("tops", F.lit(-1)).alias("top"), *(
        f"{lane}_own" for lane in LANES))
    # The own turns' sums begin at power `head`; in the rebuilt conversation they begin at power `taken`.
    shift = _power("head - taken", pow(BASE, -1, PRIME))
    later = attached(turns, joint, ["conv_id"], "turns", turns.count()).where("place > head").withColumn("shift", shift)
    later = later.select("conv_id", "length", (F.col("place") - F.col("head") + F.col("taken")).alias("depth"), "turn_row", "words", *(
        ((F.coalesce(F.col("top")[lane], F.lit(0)) + (F.col(lane) - F.col(f"{lane}_own") + PRIME) % PRIME * F.col("shift"))
         % PRIME).alias(lane) for lane in LANES))
    return roots.unionByName(shared).unionByName(later.select(result))


def _mixed_up(paths: DataFrame, turns: DataFrame) -> bool:
    """Whether a node's references lead to turns that differ."""
    used = paths.where("first_turn < last_turn").select("owner", "depth", "turn_row").distinct()
    texts = used.join(turns, "turn_row").groupBy("owner", "depth").agg(F.collect_set(F.struct("role", "text")).alias("texts"))
    return not texts.where(F.size("texts") > 1).isEmpty()


def _joined_ids(ends: DataFrame) -> DataFrame:
    """(owner, depth, ends_sha256): the digest of a node's conv_ids in ascending order, joined by commas.

    Ids are joined in pieces first.  A digest has to read its text in order, so the pieces of a node pass through one
    task, but one after the other."""
    pieces = ends.groupBy("owner", "depth", F.shiftright("conv_id", IDS_SHIFT).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches):
        key, state = None, None
        for batch in batches:
            done = []
            for owner, depth, ids in zip(*(batch[c].to_pylist() for c in ("owner", "depth", "ids"))):
                if (owner, depth) == key:
                    state.update(b",")
                else:
                    if key is not None:
                        done.append((*key, state.hexdigest()))
                    key, state = (owner, depth), hashlib.sha256()
                state.update(ids.encode())
            yield digests(done)
        if key is not None:
            yield digests([(*key, state.hexdigest())])

    def digests(rows):
        owners, depths, shas = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), pa.array(depths, pa.int64()), pa.array(shas, pa.string())],
                                          ["owner", "depth", "ends_sha256"])

    return (pieces.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "piece")
            .mapInArrow(digest, "owner long, depth long, ends_sha256 string"))


def prefix_trie(conversations: DataFrame, family: int = FAMILY, heads: int = HEADS) -> DataFrame:
    """The nodes of the trie over rebuilt conversations (conv_id, turn, role, text), the textless root included.

    Conversation c takes the first crc32(c) % ``heads`` turns of conversation c - c % ``family``, or as many as that has, and
    goes on with its own turns after as many.  Per node: conv_id (its smallest member: a conversation that begins with the
    node's turns), depth (its turns), parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes in its
    subtree), saved_tokens (summed over the subtree: words of a node's last turn for each member but one) and ends_sha256 (a
    digest of the members that have no further turn).  An empty table has no nodes.

    Turns with the same number come in order of role and text, repeated ones as often as they are there.
    """
    turns = ordered_turns(conversations)
    for seed in count():
        rebuilt = saved(_rebuilt(saved(_prefixes(turns, seed), "conversations"), family, heads), "conversations")
        nodes = rebuilt.groupBy("depth", "a", "b").agg(
            F.count("*").alias("n_convs"), F.min("conv_id").alias("owner"), F.max("length").alias("deepest"),
            F.min("turn_row").alias("first_turn"), F.max("turn_row").alias("last_turn"))
        paths = saved(attached(rebuilt, nodes, ["depth", "a", "b"], "n_convs", rebuilt.count()).drop("a", "b"), "conversations")
        if not _mixed_up(paths, turns):
            break

    owned = F.col("conv_id") == F.col("owner")
    paths = paths.withColumn("block", F.expr(f"depth div {BLOCK}")).withColumn(
        "saving", F.when(owned, (F.col("n_convs") - 1) * F.col("words")).otherwise(0))
    all_blocks = Window.partitionBy("conv_id")
    deeper_blocks = all_blocks.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = paths.groupBy("conv_id", "block").agg(
        F.sum("saving").alias("saving"), F.min(F.when(owned, F.col("depth"))).alias("owns_from"),
        F.max(F.when(~owned, F.col("owner"))).alias("leaves"),
        F.max((owned & (F.col("depth") == F.col("deepest"))).cast("long")).alias("leaf"))
    # The owner of the node where a conversation leaves others' nodes is the greatest of them.
    blocks = blocks.select("conv_id", "block", F.coalesce(F.sum("saving").over(deeper_blocks), F.lit(0)).alias("deeper"),
                           F.min("owns_from").over(all_blocks).alias("owns_from"), F.max("leaves").over(all_blocks).alias("leaves"),
                           F.max("leaf").over(all_blocks).alias("leaf"))
    from_here = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth"))
    found = paths.withColumn("below", F.sum("saving").over(from_here)).join(blocks, ["conv_id", "block"]).groupBy("owner", "depth").agg(
        F.max(F.when(owned, F.when(F.col("depth") > F.col("owns_from"), F.col("conv_id")).otherwise(F.col("leaves")))).alias(
            "parent_conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if((F.col("depth") + 1 >= F.col("owns_from")) & (F.col("depth") < F.col("length"))).alias("n_children"),
        F.sum("leaf").alias("n_leaves"), F.sum(F.col("below") + F.col("deeper")).alias("saved_tokens"))
    ends = _joined_ids(paths.where("depth = length").select("owner", "depth", "conv_id"))
    return found.join(ends, ["owner", "depth"], "left").select(
        F.col("owner").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))


def shared_beginnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of all conversations of ``data_dir``."""
    return prefix_trie(read_corpus(spark, data_dir, "conversations"))
