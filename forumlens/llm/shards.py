"""Cutting a corpus into shards of nearly equal size by histogram sort.

Rows are ordered by a key.  To find where one shard ends and the next begins, all partitions count the exact bytes
below a set of candidate keys; the candidates are then narrowed around each boundary until the bytes below it are
within the tolerance.  Only then are rows exchanged, once.  Every row also has a number that breaks ties, so a key
that very many rows share can be cut as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.llm.corpus import read_corpus, saved

SHARDS = 40
TOLERANCE = 0.001
PROBES = 16
# Shards are sorted in pieces of about so many rows.
PIECE_ROWS = 500_000
LEAST = -(1 << 63)


def _order_keys(key, row) -> np.ndarray:
    """Key and row number as 16 bytes that sort alike (as unsigned, most significant byte first); null comes first."""
    key = key.fill_null(LEAST).to_numpy(zero_copy_only=False).astype(np.int64)
    both = np.stack((key.view(np.uint64) ^ np.uint64(1 << 63), row.to_numpy(zero_copy_only=False).astype(np.uint64)), axis=1)
    return both.astype(">u8").view("S16").ravel()


def _places(order_keys: np.ndarray, bounds: list[int]) -> np.ndarray:
    """For each key, how many of the sorted ``bounds`` are not above it."""
    return np.searchsorted(np.frombuffer(b"".join(min(b, (1 << 128) - 1).to_bytes(16) for b in bounds), "S16"), order_keys, "right")


def _totals(rows: DataFrame, bounds: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows between neighbouring ``bounds``, those below the first and above the last included."""
    def count(batches):
        sums = np.zeros((2, len(bounds) + 1), np.int64)
        for batch in batches:
            place = _places(_order_keys(batch["key"], batch["row"]), bounds)
            np.add.at(sums[0], place, batch["size"].to_numpy())
            sums[1] += np.bincount(place, minlength=sums.shape[1])
        used = np.flatnonzero(sums[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[0, used]), pa.array(sums[1, used])], ["place", "size", "n"])

    counted = rows.select("key", "row", "size").mapInArrow(count, "place long, size long, n long")
    sums = np.zeros((2, len(bounds) + 1), np.int64)
    for place, size, n in counted.groupBy("place").agg(F.sum("size"), F.sum("n")).collect():
        sums[:, place] = size, n
    return sums[0], sums[1]


def find_splitters(rows: DataFrame, parts: int, tolerance: float = TOLERANCE) -> list[int]:
    """``parts - 1`` order keys that cut ``rows`` (key, row, size) into parts whose bytes are equal but for
    ``tolerance`` times a part at each end, or for one row where a single row is larger than that."""
    least, most = rows.agg(F.min(F.coalesce("key", F.lit(LEAST))), F.max("key")).first()
    least, most = (LEAST if x is None else x for x in (least, most))
    low, high = [(least - LEAST) << 64] * (parts - 1), [(most - LEAST + 1) << 64] * (parts - 1)
    done: dict[int, int] = {}
    while len(done) < parts - 1:
        todo = [i for i in range(parts - 1) if i not in done]
        bounds = sorted({low[i] + (high[i] - low[i]) * k // PROBES for i in todo for k in range(PROBES + 1)})
        below = np.cumsum(_totals(rows, bounds)[0])
        total, below = int(below[-1]), below[:-1]
        for i in todo:
            aim = total * (i + 1) / parts
            at = int(np.searchsorted(below, aim, "right"))
            near = min((b for b in (at - 1, at) if 0 <= b < len(bounds)), key=lambda b: abs(int(below[b]) - aim))
            low[i], high[i] = bounds[max(at - 1, 0)], bounds[min(at, len(bounds) - 1)]
            if abs(int(below[near]) - aim) <= tolerance * total / parts or high[i] - low[i] <= 1:
                done[i] = bounds[near]
    return sorted(done.values())


def sharded(docs: DataFrame, key: str, size: str, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1, each with nearly equal sums of column ``size``) and ``slot``, a row's
    place in its shard in the order of ``key`` (an integer; null first), without gaps from 0.

    Give it only the columns to be carried: they are written once, so that rows keep their numbers.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("key"),
                             F.col(size).cast("long").alias("size"), F.struct("*").alias("doc")), "shards")
    pieces = rows.count() // (shards * PIECE_ROWS) + 1
    bounds = find_splitters(rows, shards * pieces, tolerance)
    counts = _totals(rows, bounds)[1] if bounds else [0]
    before = np.cumsum(counts) - counts
    first_slot = [int(before[p] - before[p - p % pieces]) for p in range(len(counts))]

    def place(batches):
        for batch in batches:
            part = _places(_order_keys(batch["key"], batch["row"]), bounds)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(part.astype(np.int32)), pa.array(np.array(first_slot)[part])],
                [*batch.schema.names, "part", "first_slot"])

    placed = rows.mapInArrow(place, T.StructType([*rows.schema.fields, T.StructField("part", T.IntegerType()),
                                                  T.StructField("first_slot", T.LongType())]))
    order = Window.partitionBy("part").orderBy("key", "row")
    return placed.select("doc.*", F.expr(f"part div {pieces}").cast("int").alias("shard"),
                         (F.row_number().over(order) - 1 + F.col("first_slot")).alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place in it, with shards of nearly equal bytes in the order of document ids.

    The documents are sharded with their texts; the checksum is that of the text that arrived in the shard.
    """
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id", "text", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"))
    return sharded(docs, "doc_id", "size").select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
