"""Finding documents that hold passages of benchmark items, by winnowed fingerprints.

Of every ``WINDOW - GRAM + 1`` consecutive hashes of ``GRAM`` words, winnowing keeps the smallest.  Equal
passages of at least ``WINDOW`` words keep the same one, so documents and items that share such a passage
are sure to share a fingerprint.  Matching fingerprints are then extended: each window of ``WINDOW`` words
around them is looked up among the windows of the items and compared word by word.  An item with fewer
words is one short window, looked up at every position.

The benchmark is read in blocks of at most ``block_words`` words; only one block at a time is sent to the
tasks, so it may be of any size.  Documents are never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.llm.corpus import read_corpus, saved
from forumlens.llm.textscan import (
    LETTERS_DIGITS, LOWER_ASCII, SLICE_BYTES, find_words, text_slices, window_hashes, within_text, word_hashes,
)

WINDOW = 13
GRAM = 5
BLOCK_WORDS = 1_000_000
# A document is contaminated if at least one in so many of its words lies in a benchmark passage.
WORDS_PER_HIT = 20


def _scan(column, max_bytes: int = SLICE_BYTES):
    for row, data, offsets in text_slices(column, max_bytes):
        data = LOWER_ASCII[data]
        words = find_words(data, offsets, LETTERS_DIGITS)
        yield row, words, word_hashes(data, words)


def winnowed(words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the fingerprints of every ``WINDOW`` words that lie in one text."""
    grams = window_hashes(hashes, GRAM)
    whole = np.flatnonzero(within_text(words, WINDOW))
    if not len(whole):
        return whole, grams[:0]
    spans = np.lib.stride_tricks.sliding_window_view(grams, WINDOW - GRAM + 1)
    at = np.unique(whole + np.argmin(spans[whole], axis=1))
    return at, grams[at]


class BenchmarkBlock:
    """Windows of some benchmark items, by length, with the items that each distinct window occurs in."""

    def __init__(self, items: pa.Table):
        self.ids = [str(i) for i in items["item_id"].to_pylist()]
        self.hashes = self.fingerprints = np.zeros(0, np.uint64)
        self.windows = {}
        for _, words, self.hashes in _scan(items["text"], max_bytes=1 << 62):
            self.fingerprints = np.unique(winnowed(words, self.hashes)[1])
            size_of = np.minimum(np.diff(words.first), WINDOW)
            for size in np.unique(size_of[size_of > 0]).tolist():
                start = np.flatnonzero(within_text(words, size))
                start = start[size_of[words.rows()[start]] == size]
                keys = window_hashes(self.hashes, size)[start]
                order = np.argsort(keys, kind="stable")
                distinct, first = np.unique(keys[order], return_index=True)
                # Distinct windows, where each stands first, and the items of all windows in order.
                self.windows[size] = (distinct, start[order[first]], np.append(first, len(order)), words.rows()[start[order]])

    def matches(self, words, hashes: np.ndarray):
        """(length, starts, numbers of the distinct windows) of all benchmark windows in some texts."""
        for size, (distinct, example, _, _) in self.windows.items():
            whole = within_text(words, size)
            if size == WINDOW:
                at, prints = winnowed(words, hashes)
                at = at[np.isin(prints, self.fingerprints)]
                start = np.unique(at[:, None] - np.arange(WINDOW - GRAM + 1))
                start = start[(start >= 0) & (start < len(whole))]
                start = start[whole[start]]
            else:
                start = np.flatnonzero(whole)
            keys = window_hashes(hashes, size)[start]
            window = np.minimum(np.searchsorted(distinct, keys), len(distinct) - 1)
            start, window = start[distinct[window] == keys], window[distinct[window] == keys]
            step = np.arange(size)
            same = (hashes[start[:, None] + step] == self.hashes[example[window][:, None] + step]).all(axis=1)
            yield size, start[same], window[same]

    def items_of(self, size: int, windows: np.ndarray) -> set[str]:
        _, _, first, items = self.windows[size]
        return {self.ids[i] for w in np.unique(windows) for i in np.unique(items[first[w]:first[w + 1]])}


def _blocks(benchmark: DataFrame, block_words: int):
    """The benchmark's items in blocks of about ``block_words`` words (taken as six bytes each)."""
    blocks = int((benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (6 * block_words)) + 1
    for i in range(blocks):
        block = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i)
        yield i == blocks - 1, block.select("item_id", "text").toArrow()


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per row of ``docs``: all its columns but ``text``, and n_words, n_hit, items (sorted ids, as strings, of the
    items that it holds windows of), hits (first and last positions of runs of hit words, counted from 0) and
    contaminated.

    Words are runs of ASCII letters and digits and of any characters beyond ASCII, A-Z lower-cased.  Null and
    empty texts, and all texts when the benchmark is empty, have no hits.  Items with the same id count once.
    """
    kept = [f for f in docs.schema.fields if f.name != "text"]
    state = T.StructType.fromDDL("n_words long, n_hit long, items array<string>, hits array<struct<first:int,last:int>>")
    empty = [F.lit(0).cast(f.dataType) if i < 2 else F.array().cast(f.dataType) for i, f in enumerate(state.fields)]
    found = docs.select(*(f.name for f in kept), "text", *(c.alias(f.name) for c, f in zip(empty, state.fields)))
    for last, block in _blocks(benchmark, block_words):
        names = [f.name for f in kept] + ["text"] * (not last)
        found = found.mapInArrow(_finder(BenchmarkBlock(block), names), T.StructType([found.schema[n] for n in names] + state.fields))
        found = found if last else saved(found, "decontaminate")
    return found.withColumn("contaminated", F.expr(f"n_hit > 0 and {WORDS_PER_HIT} * n_hit >= n_words"))


def _finder(block: BenchmarkBlock, names: list[str]):
    def run(batches):
        for batch in batches:
            counts, hit_counts, items, hits = [], [], [], []
            for row, words, hashes in _scan(batch["text"]):
                edges = np.zeros(len(hashes) + 1, np.int64)
                items_of_row: dict[int, set[str]] = {}
                for size, start, window in block.matches(words, hashes):
                    edges += np.bincount(start, minlength=len(edges)) - np.bincount(start + size, minlength=len(edges))
                    text = words.rows()[start]
                    for i in np.unique(text).tolist():
                        items_of_row.setdefault(i, set()).update(block.items_of(size, window[text == i]))
                hit = np.cumsum(edges)[:-1] > 0
                for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
                    own = hit[a:b]
                    for r in batch["hits"][row + i].as_py():
                        own[r["first"]:r["last"] + 1] = True
                    ends = np.flatnonzero(np.diff(np.concatenate(([False], own, [False])).astype(np.int8)))
                    counts.append(int(b - a))
                    hit_counts.append(int(own.sum()))
                    items.append(sorted({*batch["items"][row + i].as_py(), *items_of_row.get(i, ())}))
                    hits.append([{"first": int(s), "last": int(e) - 1} for s, e in ends.reshape(-1, 2)])
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array(counts, pa.int64()), pa.array(hit_counts, pa.int64()),
                 pa.array(items, pa.list_(pa.string())),
                 pa.array(hits, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))],
                [*names, "n_words", "n_hit", "items", "hits"])

    return run


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words, those in benchmark passages, and a digest of the items they come from."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return benchmark_hits(docs, read_corpus(spark, data_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents of which a notable share is benchmark text."""
    found = benchmark_hits(docs.select(F.struct("*").alias("doc"), "text"), benchmark)
    return found.where("not contaminated").select("doc.*")
