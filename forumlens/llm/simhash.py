"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up a document's word shingles in 64 bits; documents whose fingerprints differ in few
bits are near copies.  Fingerprints are cut into blocks, and two of them that differ in at most
``max_bits`` bits agree on all but ``max_bits`` blocks (pigeonhole principle).  So every fingerprint is
filed under each choice of the blocks that could agree, fingerprints filed alike are compared bit by
bit, and the links that hold are joined into components.

Exact copies share one fingerprint and are filed once.  Of a set filed alike only a spanning tree of
links is kept, never all pairs.  Where too many fingerprints are filed alike, the same is done again with
the bits in which they may still differ: these are cut into blocks, too, so the sets become small.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.llm.components import component_roots
from forumlens.llm.corpus import numbered, read_corpus, saved, without_rows
from forumlens.llm.textscan import mixed

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCKS = 6
FILED_PER_GROUP = 400_000
# More fingerprints than this differ in at least 13 bits, enough to cut into blocks.
LARGE_SET = 1 << 12


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: words are split at ASCII white space with A-Z lower-cased, and a bit is set if
    more than half of the shingles' XXH64 values have it.  A text shorter than a shingle is one shingle;
    a text without words (null, too) has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(shingle), 42)
                          for shingle in zip(*(words[i:] for i in range(size)))), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def with_fingerprints(rows: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns of ``rows`` but ``text``, and ``fp``: the text's fingerprint as a signed 64-bit integer."""
    kept = [f for f in rows.schema.fields if f.name != text]

    def run(batches):
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in batch[text]], np.uint64)
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), pa.array(fps.view(np.int64))],
                                             [*(f.name for f in kept), "fp"])

    return rows.mapInArrow(run, T.StructType([*kept, T.StructField("fp", T.LongType())]))


def block_masks(max_bits: int = MAX_BITS, blocks: int = BLOCKS, bits: int = (1 << 64) - 1) -> np.ndarray:
    """One bit mask for each choice of the blocks of ``bits`` in which two close fingerprints may agree."""
    places = [1 << i for i in range(64) if bits >> i & 1]
    edges = [round(len(places) * i / blocks) for i in range(blocks + 1)]
    block = [sum(places[a:b]) for a, b in zip(edges, edges[1:])]
    return np.array([sum(c) for c in combinations(block, blocks - max_bits)], np.uint64)


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link from each fingerprint to the smallest one that the links (a, b) join it to."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    others = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[root[others]], nodes[others]


def close_links(keys: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints filed under one key and reachable there over at most ``max_bits`` bits."""
    order = np.lexsort((fps, keys))
    keys, fps = keys[order], fps[order]
    begins = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(begins, len(keys)))
    found = []
    small = np.repeat(sizes <= 16, sizes)
    for step in range(1, 16):
        i = np.flatnonzero(small[:-step] & (keys[step:] == keys[:-step])) if len(keys) > step else []
        if not len(i):
            break
        i = i[np.bitwise_count(fps[i] ^ fps[i + step]) <= max_bits]
        found.append((fps[i], fps[i + step]))
    for begin, size in zip(begins[sizes > 16], sizes[sizes > 16]):
        left = fps[begin:begin + size]
        if size > LARGE_SET:
            differing = int(np.bitwise_or.reduce(left ^ left[0]))
            links = [close_links(left & mask, left, max_bits) for mask in block_masks(max_bits, 2 * max_bits, differing)]
            found.append(spanning_links(*(np.concatenate(side) for side in zip(*links))))
            continue
        reached = []
        while len(left):
            at = reached.pop() if reached else left[0]
            close = np.bitwise_count(left ^ at) <= max_bits
            near = left[close & (left != at)]
            left = left[~close]
            found.append((np.full(len(near), at), near))
            reached.extend(near)
    if not found:
        return fps[:0], fps[:0]
    return tuple(np.concatenate(side) for side in zip(*found))


def fingerprint_links(fps: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` whose components are those of all close pairs."""
    masks = block_masks(max_bits, blocks)
    finer = [mask | block_masks(max_bits, blocks, ~int(mask) & (1 << 64) - 1) for mask in masks]
    groups = fps.count() * len(masks) // FILED_PER_GROUP + 1

    def keys(fp, masks):
        for i, mask in enumerate(masks):
            yield mixed((fp & mask) + np.uint64(i))

    def count(batches):
        filed = np.zeros(groups, np.int64)
        for batch in batches:
            for key in keys(batch["fp"].to_numpy(zero_copy_only=False).view(np.uint64), masks):
                np.add.at(filed, (key % np.uint64(groups)).astype(np.int64), 1)
        part = np.flatnonzero(filed)
        yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(filed[part])], ["part", "n"])

    # Groups hold about as much as planned unless many fingerprints share a key.  At most half of all groups can hold twice that.
    crowded = {} if groups == 1 else dict(map(tuple, (
        fps.select("fp").mapInArrow(count, "part int, n long").groupBy("part").agg(F.sum("n").alias("n"))
        .where(F.col("n") > 2 * FILED_PER_GROUP).collect())))
    split = np.array(sorted(crowded), np.int64)
    more = sum(crowded.values()) * len(masks) // FILED_PER_GROUP + 1

    def file(batches):
        def filed(key, part, fp):
            return pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(key.view(np.int64)), pa.array(fp.view(np.int64))],
                                              ["part", "key", "fp"])

        for batch in batches:
            fp = batch["fp"].to_numpy(zero_copy_only=False).view(np.uint64)
            for key, within in zip(keys(fp, masks), finer):
                part = key % np.uint64(groups)
                again = np.isin(part.astype(np.int64), split)
                yield filed(key[~again], part[~again], fp[~again])
                if again.any():
                    for key in keys(fp[again], within):
                        yield filed(key, key % np.uint64(more) + np.uint64(groups), fp[again])

    def compare(table):
        a, b = close_links(*(table[c].to_numpy().view(np.uint64) for c in ("key", "fp")), max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (fps.select("fp").mapInArrow(file, "part int, key long, fp long")
            .groupBy("part").applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, and other columns, which are carried along): ``fp`` and
    ``component_id``, the smallest doc_id among all documents reachable over close fingerprints.

    Rows with a null doc_id take part; a component of only such rows has a null component_id.
    """
    rows = saved(with_fingerprints(docs, shingle_words=shingle_words), "simhash")
    distinct = saved(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash")
    roots = component_roots(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    reached = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = reached.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(reached.join(smallest, "root").select("fp", "component_id", "root"), "fp")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest doc_id of its near copies."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest doc_id (one row if repeated)."""
    rows = numbered(docs, "simhash")
    found = near_duplicates(rows.select("row", "doc.doc_id", "doc.text"))
    kept = found.groupBy("root").agg(F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("row"))
    return without_rows(rows, found.join(kept, "row", "left_anti"))
