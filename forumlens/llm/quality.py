"""Quality scores from a factorisation machine over hashed words, structure statistics and metadata.

Every text becomes a sparse vector: its words, hashed into ``WORD_FEATURES`` places; statistics of its structure, each
cut into ranges with a feature of their own; and ranges of numeric metadata columns.  The machine weighs each feature and,
by a vector of ``RANK`` numbers for each, every pair of features.  All pairs together are scored in linear time, as half the
difference of the squared sum and the sum of squares of these vectors.

It is fitted on a random sample of at most about ``sample_texts`` labelled texts; all texts are scored whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.llm.corpus import read_corpus
from forumlens.llm.textscan import LOWER_ASCII, NOT_SPACE, find_words, text_slices, word_hashes

WORD_FEATURES = 1 << 14
RANGES = 12
RANK = 8
SAMPLE_TEXTS = 6_000
EPOCHS = 30
BATCH = 64
METADATA = ("n_chars",)


def _byte_class(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


UPPER = _byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = _byte_class("0123456789")
SENTENCE_MARKS = _byte_class(".,;:?'\"()-")
SIGNS = _byte_class("!#$%&*+/<=>@[\\]^_`{|}~")
LINE_END = _byte_class("\n")


def _structure(data: np.ndarray, offsets: np.ndarray, words, hashes: np.ndarray) -> np.ndarray:
    """(text, statistic), each from 0 to 1: size, word length, shares of kinds of characters, and repetition."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    size, count = np.diff(offsets), np.diff(words.first)
    row = words.rows()

    def share(kind):
        return np.bincount(text, kind[data], len(size)) / np.maximum(size, 1)

    def distinct(values, of):
        pairs = np.unique(np.stack((of.astype(np.uint64), values)), axis=1) if len(values) else np.zeros((2, 0), np.uint64)
        return np.bincount(pairs[0].astype(np.int64), minlength=len(size))

    same_as_last = np.concatenate(([False], (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]))) if len(hashes) else hashes
    return np.stack((
        np.log1p(size) / 16, (size / np.maximum(count, 1)) / 20, share(UPPER), share(DIGITS), share(SENTENCE_MARKS) * 4,
        share(SIGNS) * 4, share(LINE_END) * 10, distinct(hashes, row) / np.maximum(count, 1),
        np.bincount(row, same_as_last, len(size)) / np.maximum(count, 1)), axis=1)


STATISTICS = 9


def features(column, metadata: list[np.ndarray]):
    """Sparse vectors of texts: per run of texts the first row, where each text's features begin, features and values.

    Null counts as an empty text; a missing number of metadata has a feature of its own.
    """
    for row, data, offsets in text_slices(column):
        n = len(offsets) - 1
        words = find_words(data, offsets, NOT_SPACE)
        hashes = word_hashes(LOWER_ASCII[data], words)
        dense = np.concatenate((_structure(data, offsets, words, hashes), *(
            np.log1p(np.maximum(m[row:row + n], 0))[:, None] / 16 for m in metadata)), axis=1)
        place = np.where(np.isnan(dense), RANGES, np.minimum(np.nan_to_num(dense) * RANGES, RANGES - 1)).astype(np.int64)
        place += WORD_FEATURES + np.arange(dense.shape[1]) * (RANGES + 1)
        text, word = np.divmod(np.unique(words.rows() * WORD_FEATURES + (hashes % np.uint64(WORD_FEATURES)).astype(np.int64)), WORD_FEATURES)
        distinct = np.bincount(text, minlength=n)
        every = np.concatenate((text, np.repeat(np.arange(n), place.shape[1])))
        order = np.argsort(every, kind="stable")
        values = np.concatenate((1 / np.sqrt(distinct[text]), np.full(place.size, 1 / np.sqrt(place.shape[1]))))
        begins = np.concatenate(([0], np.cumsum(distinct + place.shape[1])))
        yield row, begins, np.concatenate((word, place.ravel()))[order], values[order]


class FactorisationMachine:
    def __init__(self, size: int, rank: int = RANK, seed: int = 7):
        self.bias = 0.0
        self.weights = np.zeros(size)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (size, rank))

    def _sums(self, begins, index, values):
        scaled = self.factors[index] * values[:, None]
        return scaled, np.add.reduceat(scaled, begins[:-1], axis=0)

    def scores(self, begins, index, values) -> np.ndarray:
        """Probability of a good text for each sparse vector (none of them empty)."""
        scaled, sums = self._sums(begins, index, values)
        pairs = (sums ** 2 - np.add.reduceat(scaled ** 2, begins[:-1], axis=0)).sum(axis=1) / 2
        linear = np.add.reduceat(self.weights[index] * values, begins[:-1])
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + pairs, -30, 30)))

    def fit(self, begins, index, values, labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.1, decay: float = 1e-5) -> None:
        """Minimise the logistic loss, both labels weighing the same, by adaptive gradient steps over small batches."""
        rng = np.random.default_rng(11)
        balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
        seen, seen_factors, seen_bias = np.full(len(self.weights), 1e-6), np.full(self.factors.shape, 1e-6), 1e-6
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for rows in np.split(order, range(BATCH, len(order), BATCH)):
                sizes = begins[rows + 1] - begins[rows]
                own = np.concatenate(([0], np.cumsum(sizes)))
                pick = np.repeat(begins[rows] - own[:-1], sizes) + np.arange(own[-1])
                i, x = index[pick], values[pick]
                error = np.repeat((self.scores(own, i, x) - labels[rows]) * balance[rows] / len(rows), sizes)
                scaled, sums = self._sums(own, i, x)
                slope = (error * x)[:, None] * (np.repeat(sums, sizes, axis=0) - scaled)
                used, place = np.unique(i, return_inverse=True)
                step = np.bincount(place, error * x) + decay * self.weights[used]
                steps = np.stack([np.bincount(place, s) for s in slope.T], axis=1) + decay * self.factors[used]
                seen[used] += step ** 2
                seen_factors[used] += steps ** 2
                self.weights[used] -= rate * step / np.sqrt(seen[used])
                self.factors[used] -= rate / 4 * steps / np.sqrt(seen_factors[used])
                whole = float(error[own[:-1]].sum())
                seen_bias += whole ** 2
                self.bias -= rate * whole / np.sqrt(seen_bias)


def _numbers(table, names) -> list[np.ndarray]:
    return [table[n].cast(pa.float64()).to_numpy(zero_copy_only=False) if isinstance(table, pa.RecordBatch)
            else table[n].cast(pa.float64()).to_numpy() for n in names]


def learn_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = METADATA,
                  sample_texts: int = SAMPLE_TEXTS) -> FactorisationMachine:
    """Fit on ``docs`` (doc_id, text, metadata columns) and their ``labels`` (doc_id, quality 0 or 1), of which a random
    sample of about ``sample_texts`` is used.

    Missing labels are left out, and a document with both labels counts once for each.  Without any labelled document
    every score is 0.5.
    """
    labels = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    share = min(1.0, sample_texts / max(1, labels.count()))
    # The sample's size is bounded, so it may be sent to all tasks and texts stay where they are.
    sample = F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)))
    labelled = docs.join(sample, "doc_id").select("quality", *metadata, "text")
    names = list(metadata)

    def vectors(batches):
        for batch in batches:
            for row, begins, index, values in features(batch["text"], _numbers(batch, names)):
                yield pa.RecordBatch.from_arrays(
                    [batch["quality"].slice(row, len(begins) - 1).cast(pa.int32()),
                     pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(index.astype(np.int32))),
                     pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(values.astype(np.float32)))],
                    ["quality", "index", "value"])

    table = labelled.mapInArrow(vectors, "quality int, index array<int>, value array<float>").toArrow().combine_chunks()
    machine = FactorisationMachine(WORD_FEATURES + (STATISTICS + len(metadata)) * (RANGES + 1))
    if table.num_rows:
        lists = table["index"].combine_chunks(), table["value"].combine_chunks()
        index, value = (x.flatten().to_numpy(zero_copy_only=False) for x in lists)
        begins = np.concatenate(([0], np.cumsum(lists[0].value_lengths().to_numpy())))
        machine.fit(begins, index.astype(np.int64), value.astype(float), table["quality"].to_numpy().astype(float))
    return machine


def with_quality(docs: DataFrame, machine: FactorisationMachine, metadata: tuple[str, ...] = METADATA) -> DataFrame:
    """``docs`` without its columns ``text`` and ``metadata`` but with ``score``, the probability of a good text."""
    kept = [f for f in docs.schema.fields if f.name not in ("text", *metadata)]
    names = list(metadata)

    def run(batches):
        for batch in batches:
            found = [machine.scores(*vectors) for _, *vectors in features(batch["text"], _numbers(batch, names))]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), pa.array(np.concatenate([np.zeros(0), *found]))],
                                             [*(f.name for f in kept), "score"])

    return docs.mapInArrow(run, T.StructType([*kept, T.StructField("score", T.DoubleType())]))


def held_out(doc_id="doc_id") -> F.Column:
    """Documents that are never learnt from: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, whether it was held out from learning, and the label it stands for."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", *METADATA)
    machine = learn_quality(docs, read_corpus(spark, data_dir, "labels").where(~held_out()))
    return with_quality(docs.withColumn("held_out", held_out()), machine).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score below one half."""
    machine = learn_quality(docs, labels.where(~held_out()))
    scored = with_quality(docs.select(F.struct("*").alias("doc"), "text", *METADATA), machine)
    return scored.where("score >= 0.5").select("doc.*")
