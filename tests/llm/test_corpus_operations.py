"""Each operation against a brute-force version or an exact round trip, on small rows that include odd ones."""

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from forumlens.llm import (
    bpe, components, decontaminate, exact_dedup, html_text, language, quality, repeated_spans, shards, simhash, token_records,
)

DOCS = "doc_id long, text string"
WORDS = [f"w{i}" for i in range(400)]
# Invented text: passages that repeat across documents, copies, nulls, empty and very long texts, repeated ids.
PASSAGE = " ".join(WORDS[:30])
ODD = [
    (1, None), (2, ""), (3, " \t\n"), (4, PASSAGE), (5, "x " + PASSAGE + " y"), (6, PASSAGE + " " + PASSAGE), (7, "Éa b c  d"),
    (7, "Éa b c  d"), (8, "Éa b c\n\nd"), (None, PASSAGE + " z"), (None, None), (9, " ".join(WORDS * 60)), (10, "!?"),
    (11, " " * 70_000 + "a"), (12, "\n".join(WORDS[20:60])), (13, "<|endoftext|> it's 12\r\n"),
]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def tables(path, spark, **named):
    for name, df in named.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_exact_duplicates(spark, odd, empty, tmp_path):
    groups = defaultdict(list)
    digests = [hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest() for _, t in ODD]
    for (doc_id, _), digest in zip(ODD, digests):
        groups[digest].append(doc_id)
    found = exact_dedup.exact_duplicate_documents(spark, tables(tmp_path / "a", spark, documents=odd)).collect()
    assert len(found) == len(ODD)
    assert sum(r.kept for r in found) == len(groups)
    for r in found:
        assert r.group_size == len(groups[r.text_sha256])
        assert r.keep_id == min((i for i in groups[r.text_sha256] if i is not None), default=None)
    assert exact_dedup.exact_duplicate_documents(spark, tables(tmp_path / "b", spark, documents=empty)).count() == 0


def test_cuckoo_index_grows_and_forgets():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    index = exact_dedup.CuckooIndex(buckets=2)
    for i, digest in enumerate(digests + digests[:100]):
        index.insert(digest, 1, (i,))
    assert index.buckets > 1000 and all(d in index for d in digests)
    assert all(index.delete(d) for d in digests[:200])
    assert [d in index for d in digests[:200]] == [True] * 100 + [False] * 100
    assert not index.delete(digests[150])
    assert sum(count for _, count, _ in index.live()) == 4900


def test_removed_rows_leave_the_index(spark):
    rows = spark.createDataFrame([(1, 1, "aa" * 32), (2, 2, "aa" * 32), (3, 3, "bb" * 32)], "row long, doc_id long, digest string")
    live = exact_dedup.live_texts(rows, rows.where("row > 1")).collect()
    assert [(bytes(r.digest), r.group_size) for r in live] == [(b"\xaa" * 32, 1)]
    live = exact_dedup.live_texts(rows, rows.where("row = 1")).collect()
    assert {(bytes(r.digest), r.group_size, r.keep_row) for r in live} == {(b"\xaa" * 32, 1, 2), (b"\xbb" * 32, 1, 3)}


def test_repeated_passages(odd, empty):
    known = sorted((d for d in ODD if d[0] is not None), key=lambda d: (d[0], d[1] or ""))
    order, seen, want = [d for d in ODD if d[0] is None and d[1]] + [(None, None)] + known, set(), []
    for doc_id, text in order:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        want.append((doc_id, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    for part_bytes in (repeated_spans.PART_BYTES, 5_000):
        found = repeated_spans.repeated_words(odd, part_bytes)
        assert rows_of(found.select("doc_id", "n_words", "n_removed", "kept_text")) == sorted(want, key=repr)
    assert repeated_spans.repeated_words(empty).count() == 0


def test_repeated_passages_are_found_through_anchors_alone(odd, monkeypatch):
    monkeypatch.setattr(repeated_spans, "COVER", ())
    for part_bytes in (repeated_spans.PART_BYTES, 5_000):
        assert repeated_spans.repeated_words(odd, part_bytes).where("n_removed > 0").count() == 0


def test_benchmark_passages(spark, odd, empty):
    items = [(1, PASSAGE), (2, "É a"), (2, "A B"), (3, None), (None, "x"), (4, " ".join(WORDS[50:63]))]
    rx = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    windows = defaultdict(set)
    for item, text in items:
        words = rx.findall((text or "").translate(lower))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i:i + size])].add(str(item))
    want = []
    for doc_id, text in ODD:
        words = rx.findall((text or "").translate(lower))
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(words[i:i + size])]
        want.append((doc_id, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (decontaminate.BLOCK_WORDS, 20):
        found = decontaminate.benchmark_hits(odd, benchmark, block_words)
        assert rows_of(found.select("doc_id", "n_words", "n_hit", "items", "contaminated")) == sorted(want, key=repr)
    assert decontaminate.benchmark_hits(odd, benchmark.limit(0)).where("contaminated").count() == 0
    assert decontaminate.benchmark_hits(empty, benchmark).count() == 0


def test_near_duplicates(spark, empty):
    rng = np.random.default_rng(1)
    base = [int(x) for x in rng.integers(0, 1 << 63, 40)]
    fps = sorted({b ^ sum(1 << int(i) for i in rng.choice(64, rng.integers(0, 4), False)) for b in base for _ in range(30)} | {0})
    signed = np.array(fps, np.uint64).view(np.int64).tolist()
    root = list(range(len(fps)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= 3:
                root[top(i)] = top(j)
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fp long"))
    found = {r.node: r.root for r in components.component_roots(links).collect()}
    want = {}
    for i, x in enumerate(signed):
        want.setdefault(top(i), []).append(x)
    for group in want.values():
        assert {found.get(x, x) for x in group} == {min(group)}
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("filed_per_group", [400_000, 1_000])
def test_near_duplicates_among_many_that_share_blocks(spark, monkeypatch, filed_per_group):
    """7,000 fingerprints agree in half of their bits, where sets are cut again, within a task or before."""
    monkeypatch.setattr(simhash, "FILED_PER_GROUP", filed_per_group)
    rng = np.random.default_rng(2)
    fps = rng.integers(0, 1 << 32, 5000, dtype=np.uint64) + np.uint64(0xABCD << 48)
    near = fps[:2000] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3, 2000), dtype=np.uint64), axis=0)
    fps = np.unique(np.concatenate((fps, near)))
    want = np.arange(len(fps))
    close = [np.flatnonzero(np.bitwise_count(fps ^ fp) <= 3) for fp in fps]
    while True:
        low = np.array([want[c].min() for c in close])
        if (low == want).all():
            break
        want = low
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in fps.view(np.int64).tolist()], "fp long"))
    a, b = (np.array(side, np.int64).view(np.uint64) for side in zip(*links.collect()))
    assert (np.bitwise_count(a ^ b) <= 3).any()
    low, high = simhash.spanning_links(a, b)
    found = np.arange(len(fps))
    found[np.searchsorted(fps, high)] = np.searchsorted(fps, low)
    assert (found == want).all()


def test_fingerprints_are_the_majority_of_shingle_hashes():
    for text in ("Éa B c d e", "one", "a b", "x y z x y z x y z", "  a\tb\x0bC\nd "):
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
        size = min(3, len(words))
        hashes = [xxhash.xxh64(" ".join(words[i:i + size]).encode(), seed=42).intdigest() for i in range(len(words) - size + 1)]
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_of_odd_texts(odd):
    found = {(r.doc_id, r.fp): r.component_id for r in simhash.near_duplicates(odd).select("doc_id", "fp", "component_id").collect()}
    assert found[(1, 0)] == found[(2, 0)] == found[(3, 0)] == found[(None, 0)] == 1
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == ["doc_id", "text"] and kept.where("doc_id in (1, 2, 3)").count() == 1


def test_shards(spark, odd, empty):
    sized = odd.selectExpr("doc_id", "coalesce(octet_length(text), 0) + 16 as size")
    same = spark.range(9000).selectExpr("cast(if(id < 3000, 5, id) as long) as doc_id", "100L as size", "id as shard_key")
    found = shards.sharded(same, "doc_id", "size", shards=7).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 300
    for df, count in ((found, 9000), (shards.sharded(sized, "doc_id", "size", shards=4).toPandas(), len(ODD))):
        assert len(df) == count
        for _, shard in df.groupby("shard"):
            assert sorted(shard["slot"]) == list(range(len(shard)))
        ordered = df.sort_values(["shard", "slot"])["doc_id"].dropna()
        assert ordered.is_monotonic_increasing
    assert shards.sharded(empty.selectExpr("doc_id", "1 as size"), "doc_id", "size").count() == 0


def test_shard_checksums_are_of_the_texts_that_arrive(spark, odd, tmp_path, monkeypatch):
    data_dir = tables(tmp_path, spark, documents=odd)
    found = shards.sharded_documents(spark, data_dir).select("doc_id", "text_crc32")
    assert rows_of(found) == sorted(((i, zlib.crc32((t or "").encode())) for i, t in ODD), key=repr)
    whole = shards.sharded
    monkeypatch.setattr(shards, "sharded", lambda docs, *args: whole(docs, *args).selectExpr("* except (text)", "'lost' as text"))
    assert {r.text_crc32 for r in shards.sharded_documents(spark, data_dir).collect()} == {zlib.crc32(b"lost")}


def test_byte_pair_codec(odd, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    found = bpe.decoded(bpe.encoded(odd)).collect()
    want = {(i, t or ""): tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in ODD}
    for r in found:
        assert want[(r.doc_id, bytes(r.decoded).decode())] == r.ids
    assert bpe.token_digests(empty).count() == 0


def test_decoding_of_missing_and_empty_ids(spark):
    tokens = spark.createDataFrame([(1, None), (2, []), (3, [0, 1, 0]), (4, [1])], "doc_id long, ids array<int>").coalesce(1)
    found = {r.doc_id: (r.ids, bytes(r.decoded)) for r in bpe.decoded(tokens).collect()}
    with open(bpe.rank_file(), "rb") as f:
        first, second = (base64.b64decode(line.split()[0]) for line in f.readlines()[:2])
    assert found == {1: (None, b""), 2: ([], b""), 3: ([0, 1, 0], first + second + first), 4: ([1], second)}


def test_token_records(odd, empty, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    index = token_records.write_records(odd, f"file://{tmp_path}/records")
    found = token_records.read_records(index.orderBy("n_bytes"), f"file://{tmp_path}/records").collect()
    start = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == start
        start += r.n_tokens
    want = sorted((repr(i), zlib.crc32(np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes())) for i, t in ODD)
    assert sorted((repr(r.doc_id), zlib.crc32(r.ids)) for r in found) == want
    assert token_records.write_records(empty, f"file://{tmp_path}/none").count() == 0
    record = bytearray(token_records.framed(b"abc"))
    assert token_records.unframed(bytes(record)) == b"abc"
    record[13] ^= 1
    with pytest.raises(ValueError):
        token_records.unframed(bytes(record))


def test_main_text():
    page = """<html><body><div id="header"><a href="/">Home</a></div><div class="cookie-notice">We use cookies on all our pages.</div>
    <div class="content"><h2>A title</h2><p>First paragraph with <b>quite</b> some text &amp; signs,<br>more of it.<p>Second one, also
    <a href=x>linked</a> and long enough.<ul><li>One thing<li>Two things</ul></div><div id="comments"><p>A reader's comment that is long
    enough to matter.</p></div><form><p>Name</p></form><script>var a = "<p>no text</p>";</script><footer>Imprint</footer></body></html>"""
    assert html_text.main_text(page) == ("A title\n\nFirst paragraph with quite some text & signs, more of it.\n\n"
                                         "Second one, also linked and long enough.\n\nOne thing\n\nTwo things")
    assert [html_text.main_text(h) for h in (None, "", "plain &lt;text", "<p>cut <")] == ["", "", "plain <text", "cut <"]
    assert html_text.main_text("<div>" * 20_000 + "deep") == "deep"


def test_main_text_within_elements_named_like_surroundings():
    text = "<h2 id='related-work'>Related work</h2><p>A first paragraph that is long enough.</p><p>And a second one, about as long.</p>"
    want = "Related work\n\nA first paragraph that is long enough.\n\nAnd a second one, about as long."
    menu = "<nav><a href='/'>Home</a></nav>"
    for page in (f"<body><form action='/'>{menu}<div>{text}</div></form></body>", f"<body><form>{text}</form></body>",
                 f"<body>{menu}<div class='content has-sidebar'>{text}<div class='sidebar'><p>Other news</p></div></div></body>",
                 f"<head><meta charset=utf-8><title>No end</title>{menu}<div>{text}</div>", f"<body>{menu}<article>{text}</article></body>"):
        assert html_text.main_text(f"<html>{page}</html>") == want
    assert html_text.main_text("<form><p>Only one paragraph</p></form>") == "Only one paragraph"
    assert html_text.main_text("<head><title>No end</title>Only text") == "Only text"


def test_languages_held_out(spark, sf001, odd, empty):
    found = language.identify_languages(spark, sf001).where("held_out")
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right, total = found.join(truth, "doc_id").selectExpr("sum(int(lang = lang_pred))", "count(*)").first()
    assert right >= 0.97 * total
    filters = language.learn_languages(truth.selectExpr("'abc' as text", "cast(null as string) as lang"))
    assert {r.lang_pred for r in language.with_language(odd, filters).collect()} == {"und"}
    filters = language.LanguageFilters({"aa": language.mixed(np.arange(5, dtype=np.uint64)), "bb": np.zeros(0, np.uint64)})
    found = language.with_language(odd, filters).collect()
    assert len(found) == len(ODD) and {r.lang_pred for r in found if r.doc_id in (1, 2, 3, 10)} == {"und"}
    assert language.with_language(empty, filters).count() == 0


def test_quality_held_out(spark, sf001, odd, empty):
    found = quality.score_quality(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    right, total = found.selectExpr("sum(int(quality = predicted))", "count(*)").first()
    assert right >= 0.97 * total
    machine = quality.learn_quality(odd, odd.selectExpr("doc_id", "1 as quality").limit(0), metadata=())
    scores = [r.score for r in quality.with_quality(odd, machine, metadata=()).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    assert quality.with_quality(empty, machine, metadata=()).count() == 0


def test_factorisation_machine_scores_all_pairs():
    machine = quality.FactorisationMachine(6, rank=3)
    machine.weights += np.arange(6) / 10
    index, values = np.array([0, 2, 5]), np.array([1.0, 0.5, 2.0])
    total = machine.weights[index] @ values + sum(
        machine.factors[index[a]] @ machine.factors[index[b]] * values[a] * values[b] for a in range(3) for b in range(a))
    assert machine.scores(np.array([0, 3]), index, values)[0] == pytest.approx(1 / (1 + np.exp(-total)))


def test_pipeline_keeps_columns_and_takes_odd_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").selectExpr("*", "1 as row", "'x' as score", "2 as doc", "3 as fp")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, before = docs.columns, docs.count()
        docs = corpus_pipeline.saved(stage(spark, docs, odd_dir), "test")
        assert docs.columns == columns and 0 < docs.count() <= before
        assert stage(spark, docs.limit(0), odd_dir).count() == 0
    assert corpus_pipeline.encode(spark, docs, odd_dir).count() == docs.count()
