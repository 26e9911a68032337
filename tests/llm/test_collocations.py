"""Collocations against counts of all phrases."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from forumlens.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def phrases_by_hand(rows, min_count, top, max_words=5):
    counts, totals = {}, Counter()
    for lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        f = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            f.update(tuple(words[i:i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n, found = totals[lang], []
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {q[i:i + k] for q, b in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                   if f[q[i:i + k]] == b}
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("trie_phrases", [400_000, 7])
def test_equals_counts_of_all_phrases(spark, monkeypatch, trie_phrases):
    """Made-up texts over few words, with odd rows."""
    monkeypatch.setattr(collocations, "TRIE_PHRASES", trie_phrases)
    chance = random.Random(7)
    words = ["a", "B", "naïve", "Été", "x.y", "end!", "\t", "\n", "new york city", "to be or not to", "\x1fodd", "日本", "c,"]
    rows = [(chance.choice(["en", "fr", "und", None]), " ".join(chance.choices(words, k=chance.choice([0, 3, 40]))), "same")
            for _ in range(200)]
    rows += [("en", None, "x"), (None, "", "x"), ("de", "once only", "x"), ("", "new york city " * 50, "x"), ("en", "ha " * 5000, "x")]
    docs = spark.createDataFrame(rows, "lang string, text string, phrase string").repartition(3)
    found = collocations.collocations(docs, min_count=8, top=30)
    assert sorted(tuple(r) for r in found.collect()) == phrases_by_hand(rows, 8, 30)


def test_words_that_are_names_of_languages(spark):
    """Made-up texts in which each language's name is a word of its own texts and of the others'."""
    chance = random.Random(3)
    names = ["de", "es", "en", "fr", "und"]
    rows = [(chance.choice([*names[:4], None]), " ".join(chance.choices([*names, "la", "ist"], k=40))) for _ in range(100)]
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    found = collocations.collocations(docs, min_count=5, top=50)
    assert sorted(tuple(r) for r in found.collect()) == phrases_by_hand(rows, 5, 50)


def test_trie_finds_exactly_its_phrases():
    chance = random.Random(1)
    phrases = sorted({" ".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(6000)})
    trie = collocations.PhraseTrie(["en"] * len(phrases), phrases)
    text = chance.choices("abcdefghijklmnopqrstuvwxyz?", k=20_000)
    import pyarrow as pa
    batch = pa.record_batch({"lang": ["en", "fr"], "text": [" ".join(text)] * 2})
    (_, _, hashes, _, lang_hashes, pieces), = collocations._runs(batch)
    found = collocations.trie_matches(trie.tables(), lang_hashes, hashes, pieces, 3)
    found = np.bincount(found[found >= 0], minlength=len(phrases))
    known = Counter(" ".join(text[i:i + 3]) for i in range(len(text) - 2))
    assert found.tolist() == [known[p] for p in phrases]


def test_scores_beyond_64_bits(spark):
    """The product of counts is exact: one more occurrence in 10^12 changes the score."""
    texts = spark.createDataFrame([("en", "x y")], "lang string, text string")
    big = 10**15 + 1
    phrases = spark.createDataFrame([("en", 1, "x", 3), ("en", 1, "y", 7 * 10**11), ("en", 2, "x y", 3)],
                                    "lang string, words int, phrase string, f long")
    totals = spark.createDataFrame([("en", big)], "lang string, n long")
    original = collocations.frequent_phrases
    collocations.frequent_phrases = lambda *a: (phrases, totals)
    try:
        row, = collocations.collocations(texts).collect()
    finally:
        collocations.frequent_phrases = original
    assert row["score"] == 1000 * 3 * big // (3 * 7 * 10**11)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
