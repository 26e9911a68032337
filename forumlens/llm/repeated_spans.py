"""Removing passages that occurred earlier in the corpus, found with difference-cover anchors.

A passage is repeated if a window of ``WINDOW`` consecutive words also starts earlier (in a document
with a smaller id, or earlier in the same document).  Comparing every window with every other would ship
the whole corpus; instead short anchors are hashed only where a word's position modulo 13 is in the
difference cover {0, 1, 3, 9}.  Every difference modulo 13 is one of two cover members, so two equal
windows always share an aligned anchor within their first 13 words.  Only windows around anchors that
occur more than once are then extended to their full length and compared.

Documents are processed in parts of bounded size.  Each part sends every anchor or window once to the
group that its hash belongs to, and gets back what it needs to know, so a passage shared by very many
documents costs one entry for each part.  Windows are compared by 64-bit hashes of all their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.corpus import read_corpus
from forumlens.llm.textscan import NOT_SPACE, find_words, text_slices, window_hashes, within_text, word_hashes

WINDOW = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1
# Text bytes of one part; a task needs about ten times as much memory.  Raise it for very large corpora,
# so that the messages between parts and hash groups stay long.
PART_BYTES = 8 << 20

NO_ID = np.iinfo(np.int64).min


def _windows(table: pa.Table):
    """Per run of texts, in the order of document ids and then texts: first row, ids, bytes, words, word hashes."""
    table = table.set_column(table.column_names.index("doc_id"), "doc_id", table["doc_id"].fill_null(NO_ID))
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    ids = table["doc_id"].to_numpy()
    for row, data, offsets in text_slices(table["text"]):
        words = find_words(data, offsets, NOT_SPACE)
        yield row, ids[row:row + len(offsets) - 1], data, words, word_hashes(data, words)


def _anchors(words, hashes):
    """Positions and hashes of the anchors at cover positions that lie within a text."""
    place = np.arange(len(hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
    whole = within_text(words, ANCHOR)
    at = np.flatnonzero(whole & np.isin(place[:len(whole)] % PERIOD, COVER))
    return at, window_hashes(hashes, ANCHOR)[at]


def _repeated(runs: list) -> np.ndarray:
    """Anchors that occur more than once in these runs of texts, each given as (words, hashes, anchor positions, anchors)."""
    here, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *(r[3] for r in runs)]), return_counts=True)
    return here[counts > 1]


def _windows_near(known: np.ndarray, words, hashes, at, anchors) -> np.ndarray:
    """Where windows begin that lie within a text and have one of the ``known`` anchors at one of their first positions."""
    whole = within_text(words, WINDOW)
    near = np.zeros(len(whole) + PERIOD, bool)
    for back in range(PERIOD):
        start = at[_among(anchors, known)] - back
        near[start[(start >= 0) & (start < len(whole))]] = True
    return np.flatnonzero(near[:len(whole)] & whole)


def _messages(part: int, hashes: np.ndarray, groups: int, ids: np.ndarray | None = None) -> pa.Table:
    """Distinct hashes (and the smallest id each came with) as one row per hash group."""
    if ids is None:
        hashes = np.unique(hashes)
        ids = np.zeros(0, np.int64)
    else:
        order = np.lexsort((ids, hashes))
        hashes, ids = hashes[order], ids[order]
        new = np.concatenate(([True], hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, bool)
        hashes, ids = hashes[new], ids[new]
    group = (hashes % np.uint64(groups)).astype(np.int32)
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(groups + 1))
    used = np.flatnonzero(np.diff(cuts))
    pick = [order[cuts[g]:cuts[g + 1]] for g in used]
    return pa.table({"grp": pa.array(used, pa.int32()), "part": pa.array(np.full(len(used), part), pa.int32()),
                     "hashes": pa.array([hashes[p].tobytes() for p in pick], pa.binary()),
                     "ids": pa.array([ids[p].tobytes() if len(ids) else b"" for p in pick], pa.binary())})


def _unpacked(table: pa.Table):
    """The hashes of all messages, the row that each came from, and the ids sent with them."""
    hashes = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
    rows = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
    ids = [np.frombuffer(x, np.int64) for x in table["ids"].to_pylist()]
    return (np.concatenate([np.zeros(0, np.uint64), *hashes]), rows, np.concatenate([np.zeros(0, np.int64), *ids]))


def _answers(table: pa.Table, hashes, rows, wanted) -> pa.Table:
    """For each part that sent messages, those of its hashes that are ``wanted``."""
    hashes, rows = hashes[wanted], rows[wanted]
    order = np.argsort(rows, kind="stable")
    cuts = np.searchsorted(rows[order], np.arange(table.num_rows + 1))
    used = np.flatnonzero(np.diff(cuts))
    return pa.table({"part": table["part"].take(pa.array(used)),
                     "hashes": pa.array([hashes[order[cuts[r]:cuts[r + 1]]].tobytes() for r in used], pa.binary())})


def _shared(table: pa.Table) -> pa.Table:
    """Anchors that more than one part holds."""
    hashes, rows, _ = _unpacked(table)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return _answers(table, hashes, rows, counts[inverse] > 1)


def _seen_earlier(table: pa.Table) -> pa.Table:
    """Windows of a part whose earliest occurrence lies in another part."""
    hashes, rows, ids = _unpacked(table)
    order = np.lexsort((ids, hashes))
    new = np.concatenate(([True], hashes[order][1:] != hashes[order][:-1])) if len(order) else np.zeros(0, bool)
    later = np.ones(len(hashes), bool)
    later[order[new]] = False
    return _answers(table, hashes, rows, later)


def _received(table: pa.Table) -> np.ndarray:
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist())]))


def _among(values: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``found``."""
    if not len(found):
        return np.zeros(len(values), bool)
    return found[np.minimum(np.searchsorted(found, values), len(found) - 1)] == values


def repeated_words(docs: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): doc_id, n_words, n_removed, kept_text (the words that stay,
    joined by one space) and removed, a list of (first, last) positions of removed words, counted from 0.

    Words are runs of characters other than ASCII white space.  Windows are judged on the input, not on what
    is left.  A null text has no words.  A null doc_id counts as smaller than any other; of rows with the same
    doc_id, the one whose text sorts first counts as earlier, and of equal rows any one.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // part_bytes) + 1
    groups = parts // 2 + 1
    texts = docs.select((F.pmod(F.xxhash64("doc_id"), F.lit(parts))).cast("int").alias("part"), "doc_id", "text")

    def send_anchors(table):
        found = [np.unique(_anchors(words, hashes)[1]) for *_, words, hashes in _windows(table)]
        sent = np.concatenate([np.zeros(0, np.uint64), *found])
        # An anchor that occurs twice in one part is known there, and needs sending only for other parts.
        return _messages(table["part"][0].as_py(), sent, groups).drop_columns("ids")

    def send_windows(table, answers):
        if not table.num_rows:
            return _messages(0, np.zeros(0, np.uint64), groups, np.zeros(0, np.int64))
        ids, runs = zip(*((ids, (words, hashes, *_anchors(words, hashes))) for _, ids, _, words, hashes in _windows(table)))
        known = np.union1d(_received(answers), _repeated(runs))
        sent, sent_ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for doc_ids, run in zip(ids, runs):
            start = _windows_near(known, *run)
            sent.append(window_hashes(run[1], WINDOW)[start])
            sent_ids.append(doc_ids[run[0].rows()[start]])
        return _messages(table["part"][0].as_py(), np.concatenate(sent), groups, np.concatenate(sent_ids))

    def remove(table, answers):
        earlier = _received(answers)
        runs = list(_windows(table)) if table.num_rows else []
        anchored = [(words, hashes, *_anchors(words, hashes)) for *_, words, hashes in runs]
        # Two equal windows of this part share an anchor that occurs twice in it, so others cannot repeat here.  Of those
        # that can, the first one stays, unless another part has it earlier.
        known = _repeated(anchored)
        windows = [(start := _windows_near(known, *run), window_hashes(run[1], WINDOW)[start]) for run in anchored]
        every = np.concatenate([np.zeros(0, np.uint64), *(w for _, w in windows)])
        _, first = np.unique(every, return_index=True)
        repeated = np.ones(len(every), bool)
        repeated[first] = False
        out, done = [], 0
        for (_, ids, data, words, hashes), (start, _) in zip(runs, windows):
            here = start[repeated[done:done + len(start)]]
            done += len(start)
            elsewhere = np.flatnonzero(_among(window_hashes(hashes, WINDOW), earlier) & within_text(words, WINDOW))
            hit = np.union1d(here, elsewhere)
            edge = np.bincount(hit, minlength=len(hashes) + 1) - np.bincount(hit + WINDOW, minlength=len(hashes) + 1)
            gone = np.cumsum(edge)[:-1] > 0
            text = data.tobytes()
            for i, doc_id in enumerate(ids):
                a, b = words.first[i], words.first[i + 1]
                lost = gone[a:b]
                stays = np.flatnonzero(~lost) + a
                edges = np.flatnonzero(np.diff(np.concatenate(([False], lost, [False])).astype(np.int8)))
                kept = b" ".join([text[s:e] for s, e in zip(words.starts[stays].tolist(), words.ends[stays].tolist())])
                out.append((None if doc_id == NO_ID else int(doc_id), int(b - a), int(lost.sum()), kept.decode(),
                            [{"first": int(s), "last": int(e) - 1} for s, e in edges.reshape(-1, 2)]))
        columns = list(zip(*out)) or [[]] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, RESULT.types)], schema=RESULT)

    answer = "part int, hashes binary"
    shared = (texts.groupBy("part").applyInArrow(send_anchors, "grp int, part int, hashes binary")
              .withColumn("ids", F.lit(b"")).groupBy("grp").applyInArrow(_shared, answer))
    earlier = (texts.groupBy("part").cogroup(shared.groupBy("part"))
               .applyInArrow(send_windows, "grp int, part int, hashes binary, ids binary")
               .groupBy("grp").applyInArrow(_seen_earlier, answer))
    return texts.groupBy("part").cogroup(earlier.groupBy("part")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_text string, removed array<struct<first:int,last:int>>")


RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()),
                    ("removed", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))])


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of its words, of those removed, and a digest of what stays."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_words(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
