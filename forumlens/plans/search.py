"""Full-text search over comments, scored by relevance.

One pass over the comments cuts each into words, keeps those that hold every word of the search text, and counts what the
scores need to know of all others: how many there are, how long they are and how many hold each word.  Only comments that
match are written, and scored afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.text import WORD_PATTERN, word_tokens
from forumlens.operators.words import ignored_words, words_by_document
from forumlens.session import scratch_path
from forumlens.sources.tables import load_tables

# How soon more occurrences of a word stop to count, and how much a comment's length matters.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def search_terms(spark: SparkSession, text: str, pattern: str, ignored: Sequence[str], min_length: int) -> list[str]:
    """The distinct words of a search text that count, cut like the comments' texts."""
    found = spark.range(1).select(word_tokens(F.lit(text), pattern)).first()[0]
    return sorted({w for w in found if len(w) >= min_length} - set(ignored))


def ranked_matches(comments: DataFrame, terms: Sequence[str], pattern: str = WORD_PATTERN, ignored: Sequence[str] = (),
                   min_length: int = 1) -> DataFrame:
    """(id, post_id, username, score) of the ``comments`` that hold every one of ``terms``; none if there are no terms.

    A word adds ln(1 + (N - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean length), where f is how often the
    comment has it, d how many of all N comments do, and a length is the number of words that aren't ignored or too short.
    """
    spark = comments.sparkSession
    if not terms:
        return comments.select("id", "post_id", "username", F.lit(0.0).alias("score")).limit(0)
    terms, ignored = list(terms), list(ignored)

    def match(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in batches:
            docs, words, counts, vocabulary = words_by_document(batch["words"])
            kept = pc.and_(pc.invert(pc.is_in(vocabulary, pa.array(ignored, pa.string()))),
                           pc.greater_equal(pc.utf8_length(vocabulary), min_length)).to_numpy(zero_copy_only=False)[words]
            length = np.bincount(docs[kept], counts[kept], batch.num_rows).astype(np.int64)
            term = pc.fill_null(pc.index_in(vocabulary, pa.array(terms)), -1).to_numpy(zero_copy_only=False)[words]
            times = np.zeros((batch.num_rows, len(terms)), np.int64)
            times[docs[term >= 0], term[term >= 0]] = counts[term >= 0]
            found = np.flatnonzero((times > 0).all(axis=1))
            # The last row is about the batch: its comments, their words, and how many hold each term.
            take = pa.array(np.append(found, -1), pa.int64(), mask=np.arange(len(found) + 1) == len(found))
            lists = np.concatenate((times[found], (times > 0).sum(axis=0)[None]))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(take) for c in ("id", "post_id", "username")),
                 pa.array([*[None] * len(found), batch.num_rows], pa.int64()), pa.array(np.append(length[found], length.sum())),
                 pa.array(lists.tolist(), pa.list_(pa.int64()))], ["id", "post_id", "username", "comments", "length", "times"])

    path = scratch_path(spark, "search_comments")
    comments.select("id", "post_id", "username", word_tokens(F.col("content"), pattern).alias("words")).mapInArrow(
        match, "id long, post_id long, username string, comments long, length long, times array<long>").write.parquet(path)
    rows = spark.read.parquet(path)
    total, length, *holding = rows.where("comments is not null").agg(
        F.sum("comments"), F.sum("length"), *(F.sum(F.col("times")[i]) for i in range(len(terms)))).first()
    if not total:
        return rows.select("id", "post_id", "username", F.lit(0.0).alias("score"))
    share = LENGTH_WEIGHT * F.col("length") / F.lit(max(length, 1) / total)
    parts = []
    for i, d in enumerate(holding):
        f = F.col("times")[i]
        parts.append(math.log1p((total - d + 0.5) / (d + 0.5)) * (SATURATION + 1) * f / (
            f + SATURATION * (1 - LENGTH_WEIGHT + share)))
    return rows.where("comments is null").select("id", "post_id", "username", reduce(add, parts).alias("score"))


def search_comments(spark: SparkSession, data_dir: str, text: str = "Naïve café", pattern: str = WORD_PATTERN,
                    ignored: Sequence[str] | None = None, min_length: int = 1) -> DataFrame:
    """Comments that hold every word of a search text, scored by relevance.

    What a word is can be set: ``pattern`` finds words in lower-cased text, those in ``ignored`` (the stop words if None) and
    those shorter than ``min_length`` don't count.
    """
    t = load_tables(spark, data_dir)
    ignored = ignored_words(t.stop_words) if ignored is None else ignored
    return ranked_matches(t.comments, search_terms(spark, text, pattern, ignored, min_length), pattern, ignored, min_length)
