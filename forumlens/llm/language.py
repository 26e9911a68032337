"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams.  The filters are stored bit-sliced: a slot holds one bit for
each language, so the slots of an n-gram, combined by AND, tell at once all languages that contain it.  For a text, the
bits are counted by language, the share that a filter's false positives would give is taken off, and the language with
the largest share of n-grams wins.

The n-grams are counted in a bounded random sample of labelled texts, and only those with at least ``MIN_SHARE`` of a
language's n-grams go into its filter, which bounds the filters' size for any corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.llm.corpus import read_corpus
from forumlens.llm.textscan import LETTERS_DIGITS, eight_bytes, mixed, text_slices

GRAM_BYTES = (3, 5)
MIN_SHARE = 1 / 50_000
HASHES = 3
SLOTS_PER_GRAM = 8
# Texts of each language, on average, that n-grams are counted in.
SAMPLE_TEXTS = 3_000
UNKNOWN = "und"

_LETTERS = LETTERS_DIGITS.copy()
_LETTERS[0x30:0x3A] = False


def _grams(column):
    """Per run of texts: first row, hashes of all n-grams, and the text of each.

    Letters are lower-cased, everything else in ASCII counts as one space, and texts begin and end with a space.
    """
    for row, data, offsets in text_slices(pc.utf8_lower(pc.binary_join_element_wise("", pc.fill_null(column, ""), "", " "))):
        letter = _LETTERS[data]
        kept = letter | np.concatenate(([True], letter[:-1])) if len(letter) else letter
        kept[offsets[:-1]] = True
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[kept]
        loads = eight_bytes(np.where(letter, data, 0x20).astype(np.uint8)[kept])
        for size in GRAM_BYTES:
            n = max(0, len(text) - size + 1)
            whole = text[:n] == text[len(text) - n:]
            gram = (loads[:n] & np.uint64((1 << 8 * size) - 1))[whole]
            yield row, mixed(gram + np.uint64(size << 56)), text[:n][whole]


class LanguageFilters:
    """Bit-sliced Bloom filters: each language has one bit of every slot."""

    def __init__(self, grams: dict[str, np.ndarray]):
        """``grams`` has the hashes of each language's n-grams; ties between languages go to the first."""
        self.languages = list(grams)
        largest = max([1, *map(len, grams.values())])
        # Eight languages fit into one small slot; more take one or more large ones.
        self.kind = np.uint8 if len(grams) <= 8 else np.uint64
        self.bits = 8 * np.dtype(self.kind).itemsize
        self.slots = np.zeros((len(grams) // self.bits + 1, 1 << (SLOTS_PER_GRAM * largest).bit_length()), self.kind)
        for i, hashes in enumerate(grams.values()):
            for place in self._places(hashes):
                self.slots[i // self.bits, place] |= self.kind(1 << i % self.bits)
        fill = np.array([self._bit(self.slots, i).mean() for i in range(len(grams))])
        self.false_share = fill ** HASHES

    def _places(self, hashes: np.ndarray):
        for k in range(HASHES):
            yield (hashes >> np.uint64(21 * k)) & np.uint64(self.slots.shape[1] - 1)

    def _bit(self, masks: np.ndarray, i: int) -> np.ndarray:
        return masks[i // self.bits] >> self.kind(i % self.bits) & self.kind(1)

    def containing(self, hashes: np.ndarray) -> np.ndarray:
        """For each n-gram the languages that contain it, as bits of one or more rows."""
        found = np.full((len(self.slots), len(hashes)), np.iinfo(self.kind).max, self.kind)
        for place in self._places(hashes):
            for row, slots in zip(found, self.slots):
                row &= slots[place]
        return found

    def shares(self, hashes: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Number of n-grams per text, and (text, language) how many of them the language is estimated to contain.
        ``text`` gives the text of each n-gram, in ascending order."""
        masks = self.containing(hashes)
        edges = np.searchsorted(text, np.arange(texts + 1))
        total = np.diff(edges)
        hits = np.stack([np.diff(np.concatenate(([0], np.cumsum(self._bit(masks, i), dtype=np.int64)))[edges])
                         for i in range(len(self.languages))], axis=1)
        return total, np.maximum(0, (hits - total[:, None] * self.false_share) / (1 - self.false_share))


def learn_languages(texts: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageFilters:
    """Filters learnt from ``texts`` (text, lang), of which about ``sample_texts`` of each language are read."""
    labelled = texts.where("lang is not null")
    counts = {lang: n for lang, n in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, sample_texts / n)).otherwise(share)
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))

    def count(batches):
        for batch in batches:
            names = batch["lang"].to_pylist()
            codes = {name: i for i, name in enumerate(dict.fromkeys(names))}
            code = np.array([codes[n] for n in names], np.uint64)
            for row, hashes, text in _grams(batch["text"]):
                for name, c in codes.items():
                    found, n = np.unique(hashes[code[row + text] == c], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)),
                                                      pa.array(n, pa.int64())], ["lang", "gram", "n"])

    grams = sample.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    grams = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = {lang: n for lang, n in grams.groupBy("lang").agg(F.sum("n")).collect()}
    frequent = F.lit(False)
    for lang, n in totals.items():
        frequent |= (F.col("lang") == lang) & (F.col("n") >= n * MIN_SHARE)
    table = grams.where(frequent).select("lang", "gram").toArrow()
    lang, gram = np.array(table["lang"].to_pylist(), object), table["gram"].to_numpy().view(np.uint64)
    return LanguageFilters({name: gram[lang == name] for name in counts})


def with_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` without its column ``text`` but with ``lang_pred`` and ``score``, the winner's part of all languages'
    shares (0 to 1).  Null texts and texts without a letter are ``und``, as are all texts if no language was learnt."""
    kept = [f for f in docs.schema.fields if f.name != "text"]

    def run(batches):
        for batch in batches:
            lettered = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False).to_numpy(zero_copy_only=False)
            shares = np.zeros((len(batch), max(1, len(filters.languages))))
            if filters.languages:
                for row, hashes, text in _grams(batch["text"]):
                    total, found = filters.shares(hashes, text, int(text.max(initial=-1)) + 1)
                    shares[row:row + len(total)] += found / np.maximum(total, 1)[:, None]
            best = shares.argmax(axis=1)
            score = shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-9) * lettered
            names = [filters.languages[b] if has and filters.languages else UNKNOWN for b, has in zip(best, lettered)]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), pa.array(names, pa.string()), pa.array(score)],
                                             [*(f.name for f in kept), "lang_pred", "score"])

    return docs.mapInArrow(run, T.StructType([*kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them; the others are marked as held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = read_corpus(spark, data_dir, "documents").withColumn("held_out", held_out)
    return with_language(docs.select("doc_id", "held_out", "text"), learn_languages(docs.where("not held_out").select("text", "lang")))
