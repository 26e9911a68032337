"""Mixing sources to target weights, where documents can belong to several sources.

Documents with the same set of sources are alike for the mix, so they are added up by that pattern.  How many words each
pattern gives to each source is a flow: from patterns, which can be read once, twice and so on at growing cost, to sources,
which take as many words as their targets say.  The flow of least cost meets the targets with as few repetitions as possible.
Documents are then picked in an order that a seed determines: all of a pattern's documents as often as all fit, and once more
those that come first, the last of them only in part.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumlens.llm.corpus import read_corpus, saved

WEIGHTS = (5, 2, 1)
SHARE = Fraction(3, 2)
REPEATS = 2
SEED = 13
# Documents are put in order in groups of about so many.
GROUP_ROWS = 4096


def source_targets(sizes: dict, total: int, weights=WEIGHTS, share: Fraction = SHARE, repeats: int = REPEATS) -> dict:
    """Words to take of each source: ``share`` times ``total``, split by weight, but never more than ``repeats`` times a source.

    Sources in order of their names (None last) have ``weights`` in turn.  What exceeds a source's limit is split among the
    others by weight, until none exceeds it.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets, open_names, left = {}, names, Fraction(share) * total
    while open_names:
        unit = left / sum(weight[n] for n in open_names)
        full = [n for n in open_names if unit * weight[n] > repeats * sizes[n]]
        if not full:
            return targets | {n: unit * weight[n] for n in open_names}
        targets |= {n: Fraction(repeats * sizes[n]) for n in full}
        left -= sum(targets[n] for n in full)
        open_names = [n for n in open_names if n not in targets]
    return targets


def least_cost_flow(patterns: dict[tuple[int, ...], int], quotas: list[int], repeats: int = REPEATS) -> dict[tuple[int, ...], int]:
    """Words to take of each pattern, given as its sources' numbers with its size.

    The ``quotas`` of the sources are met as far as possible, and of all such flows this one has the least sum of words times
    the number of times that they were taken before.  Costs arise only where words leave a pattern, so the cheapest way to
    take more begins at a pattern that has been read least.  It ends at a source that is short, and on the way a source can
    trade a pattern's words for those of another pattern, which then go to another source.
    """
    taken = dict.fromkeys(patterns, 0)
    given = {(p, s): 0 for p in patterns for s in p}
    members: dict[int, list] = {}
    for p, s in given:
        members.setdefault(s, []).append(p)
    short = list(quotas)

    def way_from(start):
        """Patterns and sources in turn, from ``start`` to a source that is short; empty if there is none."""
        came, todo = {start: None}, [start]
        for p in todo:
            for s in p:
                if s in came:
                    continue
                came[s] = p
                if short[s] > 0:
                    way = [s]
                    while came[way[-1]] is not None:
                        way.append(came[way[-1]])
                    return way[::-1]
                for other in members[s]:
                    if other not in came and given[other, s] > 0:
                        came[other] = s
                        todo.append(other)
        return []

    for reading in range(1, repeats + 1):
        for start, size in patterns.items():
            while taken[start] < reading * size and (way := way_from(start)):
                gives = list(zip(way[::2], way[1::2]))
                trades = list(zip(way[2::2], way[1::2]))
                amount = min([reading * size - taken[start], short[way[-1]], *(given[t] for t in trades)])
                for g in gives:
                    given[g] += amount
                for t in trades:
                    given[t] -= amount
                taken[start] += amount
                short[way[-1]] -= amount
    return taken


def mixed(docs: DataFrame, sources: str, size: str, key: str = "doc_id", weights=WEIGHTS, share: Fraction = SHARE,
          repeats: int = REPEATS, seed: int = SEED) -> DataFrame:
    """``docs`` as ``doc`` (a struct of all columns), with ``taken``: how much of each document's ``size`` the mix takes, with
    repetitions; and for each of its sources, in order of their names, ``source_sizes`` and ``targets``.

    Column ``sources`` is an array of names, which may hold null; documents without any source are not taken, and a null size
    is 0.  ``key`` (rows with the same one are taken one after the other) and ``seed`` alone decide which documents come first.
    The driver sees one row for each set of sources that occurs.
    """
    spark = docs.sparkSession
    names = F.array_sort(F.array_distinct(F.coalesce(sources, F.array().cast("array<string>"))))
    rows = saved(docs.select(F.to_json(names).alias("pattern"), names.alias("names"), F.xxhash64(F.lit(seed), key).alias("place"),
                             F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"), F.struct("*").alias("doc")), "mixing")
    found = rows.groupBy("pattern").agg(F.first("names").alias("names"), F.sum("size").alias("size")).collect()
    sizes: dict = {}
    for row in found:
        for name in row["names"]:
            sizes[name] = sizes.get(name, 0) + row["size"]
    targets = source_targets(sizes, sum(r["size"] for r in found), weights, share, repeats)
    number = {name: i for i, name in enumerate(sizes)}
    patterns = {tuple(number[n] for n in r["names"]): r["size"] for r in found}
    flow = least_cost_flow(patterns, [round(targets[name]) for name in sizes], repeats)
    plan = []
    for row, (pattern, whole) in zip(found, patterns.items()):
        times, more = divmod(flow[pattern], whole) if whole else (0, 0)
        plan.append((row["pattern"], times, more, [sizes[n] for n in row["names"]], [float(targets[n]) for n in row["names"]]))
    plan = spark.createDataFrame(plan, "pattern string, times int, more long, source_sizes array<long>, targets array<double>")

    # Of each pattern, groups of documents are taken once more as long as they fit; only the first that doesn't is put in order.
    group = F.pmod("place", F.lit(rows.count() // GROUP_ROWS + 1))
    groups = rows.groupBy("pattern", group.alias("edge")).agg(F.sum("size").alias("size"))
    earlier = Window.partitionBy("pattern").orderBy("edge").rowsBetween(Window.unboundedPreceding, -1)
    edges = groups.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0))).join(F.broadcast(plan), "pattern").where(
        "before <= more and more < before + size").select("pattern", "edge", (F.col("more") - F.col("before")).alias("rest"))
    # The plan has a row for each pattern, which the driver has held already.
    planned = rows.join(F.broadcast(plan.join(edges, "pattern", "left")), "pattern").withColumn("group", group)
    in_order = Window.partitionBy("pattern").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    at_edge = planned.where("group = edge").withColumn("rest", F.col("rest") - F.coalesce(F.sum("size").over(in_order), F.lit(0)))
    result = ["doc", "source_sizes", "targets"]
    return at_edge.select(*result, (F.col("times") * F.col("size") + F.greatest(F.lit(0), F.least("rest", "size"))).alias("taken")).unionByName(
        planned.where("edge is null or group != edge").select(*result, (
            F.col("times") * F.col("size") + F.when(F.col("group") < F.col("edge"), F.col("size")).otherwise(0)).alias("taken")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's words and target."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", F.array("source").alias("sources"), words.alias("size"))
    return mixed(docs, "sources", "size").select(
        "doc.doc_id", "doc.size", F.col("source_sizes")[0].alias("source_size"), F.col("targets")[0].alias("target"), "taken")
