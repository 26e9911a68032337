"""Phrases whose words stand together far more often than by chance, per language.

A phrase can only be frequent if its first and its last words, one fewer each, are frequent too (Apriori).  So phrases are found
by length.  All frequent phrases of one length are put into a double-array trie that every task holds; its states advance for all
positions of a run of texts at once, one word at a time.  Where a position and the next one both reach a phrase's last state,
the two phrases make up a candidate that is one word longer.  Tasks count these pairs of states, and their counts are summed up.

Candidates are thus those that occur, not all that two frequent phrases could make up, which are far more.  Where there are more
phrases than a trie may hold, they are dealt to several by the words that a candidate's two phrases share, and the tries are used
one after the other, so memory stays bounded.  Pairs share no word; their words are looked up in a filter of fixed size instead
of a trie.  Words are told apart by 64-bit hashes while counting.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.corpus import read_corpus, saved
from forumlens.llm.textscan import LOWER_ASCII, find_words, mixed, text_slices, word_hashes
from forumlens.operators.ranking import top_n_per_group

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
PIECE_ENDS = b".,;:!?\n\v\f\r"
# Bits of the filter for frequent words, and phrases in one trie.
FILTER_BITS = 1 << 26
TRIE_PHRASES = 400_000

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(PIECE_ENDS)] = True
_WORD_BYTES = ~_ENDS_PIECE
_WORD_BYTES[[0x20, 0x09]] = False


def _language_hash(names: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(names).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(n.encode()) for n in names)])
    words = find_words(data, offsets, np.ones(256, bool))
    out = np.zeros(len(names), np.uint64)
    out[words.rows()] = word_hashes(data, words)
    return out


def _within_language(lang_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Keys of words that differ by language.  The two hashes take different ways into a key, as a word can be the name of a
    language: "es" in German texts is not "de" in Spanish ones."""
    return mixed(mixed(lang_hashes) + hashes)


def _runs(batch: pa.RecordBatch):
    """Per run of texts: bytes, words, their hashes, the names and hashes of the words' languages, and to which piece of text
    each word belongs."""
    langs = batch["lang"].to_pylist()
    lang_hashes = _language_hash(langs)
    for row, data, offsets in text_slices(batch["text"]):
        data = LOWER_ASCII[data]
        words = find_words(data, offsets, _WORD_BYTES)
        rows = words.rows()
        pieces = np.cumsum(_ENDS_PIECE[data], dtype=np.int64)[words.starts] + rows if len(rows) else rows
        yield data, words, word_hashes(data, words), [langs[row + r] for r in range(len(offsets) - 1)], lang_hashes[row + rows], pieces


def _word_counts(texts: DataFrame) -> DataFrame:
    """(lang, hash, phrase, f): how often each word occurs."""
    def count(batches):
        for batch in batches:
            for data, words, hashes, langs, lang_hashes, _ in _runs(batch):
                _, at, n = np.unique(_within_language(lang_hashes, hashes), return_index=True, return_counts=True)
                text, rows = data.tobytes(), words.rows()[at].tolist()
                found = [text[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([langs[r] for r in rows], pa.string()), pa.array(hashes[at].view(np.int64)),
                     pa.array(found, pa.binary()).cast(pa.string()), pa.array(n)], ["lang", "hash", "phrase", "f"])

    return (texts.mapInArrow(count, "lang string, hash long, phrase string, f long")
            .groupBy("lang", "hash", "phrase").agg(F.sum("f").alias("f")))


def _frequent_filter(words: DataFrame) -> np.ndarray:
    """A bit for each hash value of a frequent word; at most ``FILTER_BITS`` bits, whatever the number of words."""
    bits = words.select(F.pmod("hash", F.lit(FILTER_BITS)).alias("bit"))
    packed = bits.groupBy(F.expr("bit >> 5").alias("at")).agg(F.expr("bit_or(1L << cast(bit & 31 as int))").alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS >> 5, np.uint32)
    table[packed["at"].to_numpy()] = packed["bits"].to_numpy()
    return table


def _pair_counts(texts: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """(lang, phrase, f) of the frequent pairs."""
    known = texts.sparkSession.sparkContext.broadcast(_frequent_filter(words))

    def count(batches):
        for batch in batches:
            for _, words, hashes, langs, lang_hashes, pieces in _runs(batch):
                bit = (hashes.view(np.int64) % FILTER_BITS).astype(np.uint32)
                frequent = (known.value[bit >> 5] >> (bit & 31)) & 1 == 1
                at = np.flatnonzero(frequent[:-1] & frequent[1:] & (pieces[:-1] == pieces[1:]))
                key = mixed(_within_language(lang_hashes[at], hashes[at]) + hashes[at + 1])
                _, first, n = np.unique(key, return_index=True, return_counts=True)
                at = at[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([langs[r] for r in words.rows()[at].tolist()], pa.string()), pa.array(hashes[at].view(np.int64)),
                     pa.array(hashes[at + 1].view(np.int64)), pa.array(n)], ["lang", "hash", "next", "f"])

    pairs = (texts.mapInArrow(count, "lang string, hash long, next long, f long")
             .groupBy("lang", "hash", "next").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count))
    named = words.select("lang", "hash", "phrase")
    return (pairs.join(named, ["lang", "hash"])
            .join(named.select("lang", F.col("hash").alias("next"), F.col("phrase").alias("last")), ["lang", "next"])
            .select("lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "f"))


class PhraseTrie:
    """A double-array trie over phrases of equal length, each led by its language.

    Symbols have codes from 1.  From state s, symbol c leads to state ``base[s] + c`` if ``check`` has s there."""

    def __init__(self, langs: list[str], phrases: list[str]):
        names = sorted(set(langs))
        split = [p.encode().split(b" ") for p in phrases]
        data = b" ".join(w for p in split for w in p)
        raw = np.frombuffer(data, np.uint8)
        space = np.ones(256, bool)
        space[0x20] = False
        hashes = word_hashes(raw, find_words(raw, np.array([0, len(raw)]), space)).reshape(len(phrases), -1)
        lang_hashes = _language_hash(names)[np.searchsorted(names, langs)]
        paths = np.column_stack((lang_hashes, hashes))
        self.symbols, codes = np.unique(paths, return_inverse=True)
        codes = codes.reshape(paths.shape) + 1
        size = 2 * codes.size + 4 * len(self.symbols) + 16
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        self.check[0] = 0
        states = np.zeros(len(codes), np.int64)
        for level in range(codes.shape[1]):
            states = self._add(states, codes[:, level])
        self.phrase = np.zeros(len(self.base), np.int64)
        self.phrase[states] = np.arange(len(codes))

    def _add(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Give each of ``states`` its children; returns the child that ``codes`` leads to."""
        parent, child = np.unique(np.stack((states, codes)), axis=1)
        begins = np.flatnonzero(np.concatenate(([True], parent[1:] != parent[:-1])))
        sizes = np.diff(np.append(begins, len(parent)))
        # States with many children are placed first, while there is room; the search for one of about the same size goes on
        # where the last one ended.
        at, reset = 0, 0
        for begin, size in sorted(zip(begins[sizes > 1].tolist(), sizes[sizes > 1].tolist()), key=lambda x: -x[1]):
            if 2 * size <= reset or not reset:
                at, reset, free = 0, size, self._free()
            wanted = child[begin:begin + size]
            while True:
                while at + 256 > len(free) or free[at + 255] + len(self.symbols) >= len(self.check):
                    self._grow()
                    at, free = 0, free[at:][self.check[free[at:]] < 0]
                    free = np.concatenate((free, np.arange(len(self.check) // 2, len(self.check))))
                bases = free[at:at + 256] - wanted[0]
                fits = np.flatnonzero((self.check[bases[:, None] + wanted] < 0).all(axis=1))
                if len(fits):
                    break
                at += 256
            self.base[parent[begin]] = bases[fits[0]]
            self.check[bases[fits[0]] + wanted] = parent[begin]
        single = begins[sizes == 1]
        while len(free := self._free()) < len(single) + len(self.symbols):
            self._grow()
        self.base[parent[single]] = free[:len(single)] - child[single]
        self.check[free[:len(single)]] = parent[single]
        return self.base[states] + codes

    def _free(self) -> np.ndarray:
        free = np.flatnonzero(self.check < 0)
        return free[free > len(self.symbols)]

    def _grow(self) -> None:
        self.base = np.concatenate((self.base, np.zeros(len(self.base), np.int64)))
        self.check = np.concatenate((self.check, np.full(len(self.check), -1, np.int64)))

    def tables(self) -> tuple[np.ndarray, ...]:
        """Plain arrays, which tasks can read without this library."""
        return self.symbols, self.base, self.check, self.phrase


def trie_matches(tables, lang_hashes: np.ndarray, hashes: np.ndarray, pieces: np.ndarray, words: int) -> np.ndarray:
    """For every position, the phrase of so many words that begins there, or -1."""
    symbols, base, check, phrase = tables

    def codes_of(hashes):
        at = np.minimum(np.searchsorted(symbols, hashes), len(symbols) - 1)
        return np.where(symbols[at] == hashes, at + 1, 0)

    codes = codes_of(hashes)
    at = np.flatnonzero(codes[:max(0, len(codes) - words + 1)])
    at = at[pieces[at] == pieces[at + words - 1]]
    states = np.zeros(len(at), np.int64)
    for level in range(words + 1):
        step = codes_of(lang_hashes[at]) if level == 0 else codes[at + level - 1]
        to = base[states] + step
        on = (step > 0) & (check[to] == states)
        at, states = at[on], to[on]
    found = np.full(len(hashes), -1, np.int64)
    found[at] = phrase[states]
    return found


def _longer_phrases(texts: DataFrame, phrases: DataFrame, words: int, min_count: int) -> DataFrame:
    """(lang, phrase, f) of the frequent phrases one word longer than ``phrases`` (lang, phrase), which have ``words`` words."""
    phrases = saved(phrases.select(F.monotonically_increasing_id().alias("id"), "lang", "phrase"), "collocations")
    tries = 2 * phrases.count() // TRIE_PHRASES + 1
    # A candidate's first phrase ends, and its second one begins, with the words that decide on its trie.
    ends, begins = F.expr("substring(phrase, locate(' ', phrase) + 1)"), F.substring_index("phrase", " ", words - 1)
    dealt = phrases.select("*", *(F.pmod(F.xxhash64("lang", shared), F.lit(tries)).alias(name)
                                  for shared, name in ((ends, "first"), (begins, "second"))))
    counted = []
    for i in range(tries):
        mine = dealt.where((F.col("first") == i) | (F.col("second") == i)).toArrow()
        if not mine.num_rows:
            continue
        trie = PhraseTrie(mine["lang"].to_pylist(), mine["phrase"].to_pylist()).tables()
        known = texts.sparkSession.sparkContext.broadcast(
            (trie, mine["id"].to_numpy(), mine["first"].to_numpy() == i, mine["second"].to_numpy() == i))

        def count(batches, known=known):
            trie, ids, first, second = known.value
            for batch in batches:
                for _, _, hashes, _, lang_hashes, pieces in _runs(batch):
                    found = trie_matches(trie, lang_hashes, hashes, pieces, words)
                    at = np.flatnonzero((found[:-1] >= 0) & (found[1:] >= 0))
                    at = at[first[found[at]] & second[found[at + 1]]]
                    pairs, n = np.unique(found[at] * len(ids) + found[at + 1], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[pairs // len(ids)]), pa.array(ids[pairs % len(ids)]), pa.array(n)], ["id", "next", "f"])

        counted.append(texts.mapInArrow(count, "id long, next long, f long").groupBy("id", "next").agg(F.sum("f").alias("f"))
                       .where(F.col("f") >= min_count))
    if not counted:
        return phrases.select("lang", "phrase", F.lit(0).cast("long").alias("f"))
    last = phrases.select(F.col("id").alias("next"), F.substring_index("phrase", " ", -1).alias("last"))
    return reduce(DataFrame.unionByName, counted).join(phrases, "id").join(last, "next").select(
        "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "f")


def frequent_phrases(texts: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """Of ``texts`` (lang, text), the phrases of 1 to ``max_words`` words that occur ``min_count`` times or more, as
    (lang, words, phrase, f), and the number of all words of each language, as (lang, n)."""
    counts = saved(_word_counts(texts), "collocations")
    words = saved(counts.where(F.col("f") >= min_count), "collocations")
    found = [words.select("lang", F.lit(1).alias("words"), "phrase", "f")]
    longest = saved(_pair_counts(texts, words, min_count), "collocations")
    for size in range(2, max_words + 1):
        if size > 2:
            longest = saved(_longer_phrases(texts, longest, size - 1, min_count), "collocations")
        found.append(longest.select("lang", F.lit(size).alias("words"), "phrase", "f"))
    return reduce(DataFrame.unionByName, found), counts.groupBy("lang").agg(F.sum("f").alias("n"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (lang, text): lang, rank, phrase, a, l, r, n, score.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at spaces and tabs, with A-Z lower-cased; a
    phrase lies within a piece.  It occurs ``a`` times, its parts on both sides of a cut ``l`` and ``r`` times, and its language
    has ``n`` words; the score is 1000 * a * n / (l * r), rounded down, at the cut where that is least.  Phrases that never
    occur outside a longer frequent phrase are left out.  A null language is ``und``; null texts have no words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    phrases, totals = frequent_phrases(texts, min_count, max_words)
    phrases = saved(phrases, "collocations")
    longer = phrases.where("words > 1")

    cuts = longer.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).withColumn(
        "left", F.expr("substring_index(phrase, ' ', cut)")).withColumn("right", F.expr("substring_index(phrase, ' ', cut - words)"))
    parts = phrases.select("lang", F.col("phrase").alias("part"), "f")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("part").alias(side), F.col("f").alias(name)), ["lang", side])
    whole = [F.col(c).cast("decimal(18,0)") for c in ("f", "n", "l", "r")]
    cuts = cuts.join(totals, "lang").withColumns({"over": whole[0] * 1000 * whole[1], "under": whole[2] * whole[3]})
    scored = cuts.withColumn("score", F.expr("over div under")).groupBy("lang", "phrase", F.col("f").alias("a"), "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("least"))

    inner = longer.where("words > 2").select("lang", "f", "words", F.split("phrase", " ").alias("w"), F.explode(
        F.expr("sequence(2, words - 1)")).alias("size")).select("lang", "f", F.explode(F.expr(
            "transform(sequence(1, words - size + 1), i -> array_join(slice(w, i, size), ' '))")).alias("phrase"))
    covered = inner.groupBy("lang", "phrase").agg(F.max("f").alias("a"))
    kept = scored.join(covered, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "n", "least.*")
    best = top_n_per_group(kept, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], top, "rank")
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(read_corpus(spark, data_dir, "documents").select("lang", "text"))
