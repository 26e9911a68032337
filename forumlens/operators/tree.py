"""Reply trees: where the chain above a comment ends, what hangs below it, and whole chains.

The walk of a comment follows ``parent`` and stops at a null parent, at a parent that is no node, or when it would revisit a
comment.  Chains run over a hundred levels deep, so nothing here joins once per level: every round joins the comments that are
still walking with the comments that they have reached, which doubles the distance.  A chain of depth d takes about log2(d)
rounds.  Each round is checkpointed to the shared checkpoint folder to cut lineage.

``chain_ends`` and ``subtree_sizes`` keep a few numbers per comment, however deep it lies.  ``walk_paths`` keeps whole chains: it
is for results that hold them anyway, and for comments on or below a circle of replies, which only damaged tables have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.session import checkpoint_root


def _first_shared_index(path, other):
    """1-based index of the first element of ``other`` that also occurs in ``path``."""
    idx = F.filter(F.sequence(F.lit(1), F.greatest(F.size(other), F.lit(1))),
                   lambda i: (i <= F.size(other)) & F.array_contains(path, F.element_at(other, i)))
    return F.element_at(idx, 1)


def walk_paths(nodes: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Upward walks of ``nodes`` (columns id, parent, level; ids unique).

    Returns (id, path, end_reason, end_level): ``path`` lists the comments reached, the comment
    itself first; ``end_reason`` is root, missing or revisit; ``end_level`` is the level of
    the last comment when the walk ended at a root.
    """
    checkpoint_root(nodes.sparkSession)
    known = nodes.select(F.col("id").alias("__pid"))
    start = nodes.join(known, nodes["parent"] == known["__pid"], "left")
    state = start.select(
        "id",
        F.array("id").alias("path"),
        F.when(F.col("__pid").isNotNull(), F.col("parent")).alias("next_id"),
        F.when(F.col("parent").isNull(), "root").when(F.col("__pid").isNull(), "missing").alias("end_reason"),
        F.when(F.col("parent").isNull(), F.col("level")).alias("end_level"),
    ).checkpoint()
    for _ in range(max_rounds):
        if state.filter(F.col("next_id").isNotNull()).isEmpty():
            return state.drop("next_id")
        done = state.filter(F.col("next_id").isNull())
        active = state.filter(F.col("next_id").isNotNull())
        target = state.select(F.col("id").alias("t_id"), F.col("path").alias("t_path"),
                              F.col("next_id").alias("t_next"), F.col("end_reason").alias("t_reason"),
                              F.col("end_level").alias("t_level"))
        joined = active.join(target, active["next_id"] == target["t_id"])
        overlap = F.arrays_overlap("path", "t_path")
        cut = F.slice("t_path", F.lit(1), _first_shared_index(F.col("path"), F.col("t_path")) - 1)
        stepped = joined.select(
            "id",
            F.when(overlap, F.concat("path", cut)).otherwise(F.concat("path", "t_path")).alias("path"),
            F.when(overlap, F.lit(None).cast("bigint")).otherwise(F.col("t_next")).alias("next_id"),
            F.when(overlap, F.lit("revisit")).otherwise(F.col("t_reason")).alias("end_reason"),
            F.when(overlap, F.lit(None).cast("int")).otherwise(F.col("t_level")).alias("end_level"),
        )
        state = done.unionByName(stepped).checkpoint()
    raise RuntimeError(f"walks did not finish within {max_rounds} doubling rounds")


def comment_nodes(comments: DataFrame) -> DataFrame:
    return comments.select("id", F.col("parent_comment").alias("parent"), "level")


def _parent_links(nodes: DataFrame) -> DataFrame:
    """(id, at) for every node whose parent is a node, too."""
    replies = nodes.where("parent is not null").select("id", F.col("parent").alias("at"))
    return replies.join(nodes.select(F.col("id").alias("at")), "at", "left_semi").select("id", "at")


def chain_ends(nodes: DataFrame) -> DataFrame:
    """(id, root_id, hops, intact) for each of ``nodes`` (id, parent, level; ids unique): the last comment that its walk reaches,
    the links followed, and whether the walk ended at a level-0 comment without a parent.

    Finished walks are written once and only looked up afterwards.  Comments without a parent never enter a join by parent.
    """
    checkpoint_root(nodes.sparkSession)
    walking = _parent_links(nodes).select("id", "at", F.lit(1).alias("hops")).checkpoint()
    ended = (nodes.join(walking.select("id"), "id", "left_anti")
             .select("id", F.col("id").alias("root_id"), F.lit(0).alias("hops"),
                     (F.col("parent").isNull() & F.coalesce(F.col("level") == 0, F.lit(False))).alias("intact")).checkpoint())
    left = walking.count()
    while left:
        reached = ended.select(F.col("id").alias("at"), "root_id", F.col("hops").alias("more"), "intact", F.lit(None).cast("long").alias("next"))
        further = walking.select(F.col("id").alias("at"), F.lit(None).cast("long").alias("root_id"), F.col("hops").alias("more"),
                                 F.lit(None).cast("boolean").alias("intact"), F.col("at").alias("next"))
        moved = (walking.join(reached.unionByName(further), "at")
                 .select("id", "root_id", (F.col("hops") + F.col("more")).alias("hops"), "intact", "next").checkpoint())
        still = moved.where("next is not null").select("id", F.col("next").alias("at"), "hops")
        before, left = left, still.count()
        if left == before:
            # Each round ends the walks nearest to an end, so these have none.
            circular = walk_paths(nodes.join(walking.select("id"), "id", "left_semi"))
            return ended.unionByName(circular.select(
                "id", F.element_at("path", -1).alias("root_id"), (F.size("path") - 1).alias("hops"), F.lit(False).alias("intact")))
        ended = ended.unionByName(moved.where("next is null").drop("next"))
        walking = still
    return ended


def subtree_sizes(nodes: DataFrame) -> DataFrame:
    """(id, descendants, height) for each of ``nodes`` (id, parent, level; ids unique).

    Before a round of distance d, every comment knows the size of its subtree down to depth d - 1.  It adds that to the ancestor d
    levels up, which then knows its own down to 2 d - 1.  Sums are formed within tasks first, so the root of a huge thread costs
    one row per task.  Comments on a circle of replies count each other once.
    """
    checkpoint_root(nodes.sparkSession)
    jumps = _parent_links(nodes).select("id", "at", F.lit(1).cast("long").alias("size"), F.lit(0).alias("height")).checkpoint()
    sizes = nodes.select("id", F.lit(0).cast("long").alias("size"), F.lit(0).alias("height"))
    distance, left = 1, jumps.count()
    while left:
        gained = (jumps.groupBy(F.col("at").alias("id"))
                  .agg(F.sum("size").alias("more"), (F.max("height") + distance).alias("reach")).checkpoint())
        sizes = sizes.unionByName(gained.select("id", F.col("more").alias("size"), F.col("reach").alias("height")))
        further = jumps.select(F.col("id").alias("at"), F.col("at").alias("next"))
        jumps = (jumps.join(further, "at").join(gained, "id", "left")
                 .select("id", F.col("next").alias("at"), (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"),
                         F.greatest("height", "reach").alias("height")).checkpoint())
        distance, before, left = 2 * distance, left, jumps.count()
        if left == before:
            # No chain ends between the two distances, so those that are left run in circles.
            circular = jumps.select("id")
            pairs = walk_paths(nodes.join(circular, "id", "left_semi")).select(F.posexplode("path").alias("height", "id"))
            sizes = (sizes.join(circular, "id", "left_anti")
                     .unionByName(pairs.select("id", (F.col("height") > 0).cast("long").alias("size"), "height")))
            break
    return sizes.groupBy("id").agg(F.sum("size").alias("descendants"), F.max("height").alias("height"))


def chains_to(nodes: DataFrame, leaves: DataFrame) -> DataFrame:
    """(id, chain) for each of a few ``leaves`` (id): the comments from the last one that its walk reaches down to the leaf.

    Of all other ``nodes`` only the ancestor at the current distance is kept.
    """
    checkpoint_root(nodes.sparkSession)
    jumps = _parent_links(nodes).checkpoint()
    steps = leaves.select(F.col("id").alias("leaf"), "id", F.lit(0).alias("hops")).distinct().checkpoint()
    distance = 1
    while True:
        above = steps.join(jumps, "id").select("leaf", F.col("at").alias("id"), (F.col("hops") + distance).alias("hops"))
        new = above.join(steps, ["leaf", "id"], "left_anti").groupBy("leaf", "id").agg(F.min("hops").alias("hops")).checkpoint()
        if new.isEmpty():
            break
        steps = steps.unionByName(new)
        jumps = jumps.join(jumps.select(F.col("id").alias("at"), F.col("at").alias("next")), "at").select("id", F.col("next").alias("at")).checkpoint()
        distance *= 2
    down = F.sort_array(F.collect_list(F.struct(-F.col("hops"), "id")))
    return steps.groupBy(F.col("leaf").alias("id")).agg(F.transform(down, lambda step: step["id"]).alias("chain"))


def with_replies(nodes: DataFrame, seeds: DataFrame) -> DataFrame:
    """Ids of ``seeds`` (column id) and of all ``nodes`` (id, parent; ids unique) that reply to them at any depth.

    A node that is not decided yet only remembers the ancestor it has reached, twice as far away each round.  Where that
    ancestor is decided, so is the node, and it is not looked at again.  Nodes that only lead around a circle are left when a
    round decides nothing.
    """
    checkpoint_root(nodes.sparkSession)
    found = seeds.select("id").distinct().checkpoint()
    undecided = nodes.where("parent is not null").select("id", F.col("parent").alias("at")).join(found, "id", "left_anti").checkpoint()
    left = undecided.count()
    while left:
        further = undecided.select(F.col("id").alias("at"), F.col("at").alias("next"))
        hit = found.select(F.col("id").alias("at"), F.lit(True).alias("hit"))
        moved = undecided.join(further, "at", "left").join(hit, "at", "left").checkpoint()
        found = found.unionByName(moved.where("hit").select("id")).checkpoint()
        undecided = moved.where("hit is null and next is not null").select("id", F.col("next").alias("at"))
        before, left = left, undecided.count()
        if left == before:
            break
    return found
