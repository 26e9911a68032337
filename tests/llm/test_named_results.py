"""Every column of the named results, digests included, on one small table with odd rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from forumlens.llm import bpe, decontaminate, html_text, language, repeated_spans, simhash, token_records

# Invented texts: a passage of 60 words in several documents, an accent, digits, white space only, none at all.
PASSAGE = " ".join(f"word{chr(97 + i % 26)}{i}" for i in range(60))
TEXTS = [PASSAGE, None, "", " \t\n", "Start " + PASSAGE, "Éa 12 B-c\r\nd!", PASSAGE + " " + PASSAGE, "Éa 12 B-c\r\nd!", "<|endoftext|>"]
ITEMS = [(7, PASSAGE[:200]), (30, "b c"), (4, "word"), (5, None)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    pages = [(1, "u", "<body><p>One &amp; <b>two</b></p><p>Three</p></body>"), (2, None, None), (3, "v", ""), (3, "v", ""), (4, "w", "É")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return str(path)


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS]


def by_document(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(TEXTS)))
    return [tuple(r)[1:] for r in sorted(rows)]


def test_token_digests(spark, folder, ids):
    found = by_document(bpe.encode_documents(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256")
    assert found == [(len(i), sha(" ".join(map(str, i))), sha(text or "")) for i, text in zip(ids, TEXTS)]


def test_record_files(spark, folder, ids):
    want, start = [], 0
    for i in ids:
        want.append((start, len(i) + 1, zlib.crc32(np.array([*i, 0], "<u4").tobytes())))
        start += len(i) + 1
    assert by_document(token_records.tokenised_record_files(spark, folder), "start", "n_tokens", "ids_crc32") == want


def test_kept_words(spark, folder):
    seen, want = set(), []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        want.append((len(words), len(gone), sha(" ".join(w for i, w in enumerate(words) if i not in gone))))
    assert by_document(repeated_spans.remove_repeated_passages(spark, folder), "n_words", "n_removed", "kept_sha256") == want


def test_benchmark_items(spark, folder):
    def words(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    want = []
    for text in TEXTS:
        own, hit, items = words(text), set(), set()
        for item, passage in ITEMS:
            passage = words(passage)
            size = min(13, len(passage))
            windows = {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    items.add(str(item))
        want.append((len(own), len(hit), len(items), sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(own)))
    columns = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert by_document(decontaminate.benchmark_contamination(spark, folder), *columns) == want


def test_fingerprints_and_components(spark, folder):
    fps = [simhash.fingerprint(text) for text in TEXTS]
    component = list(range(len(fps)))
    for _ in fps:
        component = [min(c for c, b in zip(component, fps) if (a ^ b).bit_count() <= 3) for a in fps]
    found = by_document(simhash.near_duplicate_components(spark, folder), "fingerprint", "component_id")
    assert found == [(f"{fp:016x}", c) for fp, c in zip(fps, component)]


def test_page_rows(spark, folder):
    found = sorted(map(tuple, html_text.page_texts(spark, folder).select("page_id", "url", "text", "n_chars").collect()))
    assert found == [(1, "u", "One & two\n\nThree", 16), (2, None, "", 0), (3, "v", "", 0), (3, "v", "", 0), (4, "w", "É", 1)]


def test_character_sequences_of_texts():
    found = Counter()
    for row, hashes, text in language._grams(pa.array(TEXTS)):
        found.update(zip((row + text).tolist(), hashes.tolist()))
    want = Counter()
    for i, text in enumerate(TEXTS):
        spaced = b" " + b"".join(word + b" " for word in re.findall(rb"[a-z\x80-\xff]+", (text or "").lower().encode()))
        for size in (3, 5):
            grams = [int.from_bytes(spaced[k:k + size], "little") + (size << 56) for k in range(len(spaced) - size + 1)]
            want.update((i, h) for h in language.mixed(np.array(grams, np.uint64)).tolist())
    assert found == want
