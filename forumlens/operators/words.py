"""Word statistics: corpus-wide document/occurrence counts and per-document bags of words.

Texts are cut into words once, in the JVM.  Words are then counted per Arrow batch: a batch gives one row for each
group and distinct word with the documents that hold it and its occurrences, so only these partial counts are
shuffled, and a document's own bag needs no shuffle at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.functions.text import WORD_PATTERN, word_tokens

# Ignored words are sent to every task, so their list must be short.
MAX_IGNORED_WORDS = 1_000_000


def ignored_words(words: DataFrame) -> list[str]:
    """The distinct values of column ``word`` of a short table."""
    found = [r["word"] for r in words.select("word").where("word is not null").distinct().limit(MAX_IGNORED_WORDS + 1).collect()]
    if len(found) > MAX_IGNORED_WORDS:
        raise ValueError(f"more than {MAX_IGNORED_WORDS} ignored words")
    return found


def words_by_document(tokens):
    """(documents, words, counts, vocabulary) of a list column: each document's distinct words with their occurrences, documents
    as row numbers in ascending order and words as places in the vocabulary."""
    import numpy as np
    import pyarrow.compute as pc

    coded = tokens.flatten().dictionary_encode()
    rows = np.repeat(np.arange(len(tokens)), pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False))
    size = max(1, len(coded.dictionary))
    pairs, counts = np.unique(rows * size + coded.indices.to_numpy(), return_counts=True)
    return pairs // size, pairs % size, counts, coded.dictionary


def _count_batches(group_cols: Sequence[str]):
    def count(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            docs, words, counts, vocabulary = words_by_document(batch["__t"])
            group = np.zeros(batch.num_rows, np.int64)
            for col in group_cols:
                coded = batch[col].dictionary_encode(null_encoding="encode")
                group = group * len(coded.dictionary) + coded.indices.to_numpy()
            _, first, place = np.unique(group[docs] * max(1, len(vocabulary)) + words, return_index=True, return_inverse=True)
            entries = np.zeros(len(first), np.int64)
            np.add.at(entries, place, counts)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(docs[first])) for c in group_cols), vocabulary.take(pa.array(words[first])),
                 pa.array(np.bincount(place, minlength=len(first))), pa.array(entries)], [*group_cols, "word", "d", "e"])
    return count


def word_entries(df: DataFrame, text: Column, group_cols: Sequence[str], stop_words: DataFrame,
                 min_length: int = 1, extra_drop: Sequence[str] = (), pattern: str = WORD_PATTERN) -> DataFrame:
    """Partial counts (group..., word, d, e) to be summed up: d documents hold the word, e times in all."""
    toks = df.select(*group_cols, word_tokens(text, pattern).alias("__t"))
    schema = T.StructType([*(toks.schema[c] for c in group_cols), T.StructField("word", T.StringType()),
                           T.StructField("d", T.LongType()), T.StructField("e", T.LongType())])
    rows = toks.mapInArrow(_count_batches(tuple(group_cols)), schema)
    if min_length > 1:
        rows = rows.filter(F.length("word") >= min_length)
    if extra_drop:
        rows = rows.filter(~F.col("word").isin(*extra_drop))
    return rows.join(stop_words.select("word").distinct(), "word", "left_anti")


def word_stats(entries: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per (group, word): ndoc = documents holding the word, nentry = its occurrences."""
    return (entries.groupBy(*group_cols, "word")
            .agg(F.sum("d").cast("bigint").alias("ndoc"), F.sum("e").cast("bigint").alias("nentry")))


def word_bags(df: DataFrame, id_col: str, text: Column, stop_words: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """(id, word_counts, n_tokens) per document: the document's tokens without stop words
    (short tokens kept) mapped to their counts; an empty map when none remain."""
    ignored = ignored_words(stop_words)

    def bag(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in batches:
            docs, words, counts, vocabulary = words_by_document(batch["__t"])
            kept = ~pc.is_in(vocabulary, pa.array(ignored, pa.string())).to_numpy(zero_copy_only=False)[words]
            docs, words, counts = docs[kept], words[kept], counts[kept]
            ends = np.searchsorted(docs, np.arange(batch.num_rows + 1))
            total = np.concatenate(([0], np.cumsum(counts)))
            bags = pa.MapArray.from_arrays(pa.array(ends.astype(np.int32)), vocabulary.take(pa.array(words)), pa.array(counts.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch[id_col], bags, pa.array((total[ends[1:]] - total[ends[:-1]]).astype(np.int32))],
                                             [id_col, "word_counts", "n_tokens"])

    toks = df.select(id_col, word_tokens(text, pattern).alias("__t"))
    return toks.mapInArrow(bag, T.StructType([toks.schema[id_col], T.StructField("word_counts", T.MapType(T.StringType(), T.IntegerType())),
                                              T.StructField("n_tokens", T.IntegerType())]))
