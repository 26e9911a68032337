"""Exact duplicate documents, found with an index of cuckoo filters.

Texts are equal if they are identical after each run of ASCII white space is replaced by one space.  The index
holds the SHA-256 digest of every live text once.  It is cut into parts by digest; each part keeps its digests in a
cuckoo filter: four slots in each of two possible buckets hold a 16-bit fingerprint and the place of the full
digest and its content (how many rows have it, and which comes first).  A fingerprint that matches is verified against
the full digest.  When a digest finds no slot, the filter is made twice as large and filled again from the stored
digests.  Digests can be taken out again, so an index can follow a corpus whose documents come and go.

Tasks count equal digests before they are shuffled, so a text with very many copies reaches its part as few rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.corpus import numbered, read_corpus, saved, without_rows

SLOTS = 4
MOST_MOVES = 200
PART_DIGESTS = 200_000


class CuckooIndex:
    """Digests with a count and the smallest (id, row) they came with."""

    def __init__(self, buckets: int = 1024):
        self.digests: list[bytes | None] = []
        self.counts: list[int] = []
        self.firsts: list[tuple] = []
        self._resize(buckets)

    def _resize(self, buckets: int) -> None:
        """Start with ``buckets`` (a power of two) empty buckets and file all live digests again."""
        self.buckets = buckets
        self.prints = [0] * (buckets * SLOTS)
        self.places = [0] * (buckets * SLOTS)
        for place, digest in enumerate(self.digests):
            if digest is not None and not self._file(digest, place):
                return self._resize(2 * buckets)

    def _home(self, digest: bytes) -> tuple[int, int]:
        """Fingerprint (never 0, which marks a free slot) and first bucket; bytes that choose the part are not used."""
        return int.from_bytes(digest[8:10]) or 1, int.from_bytes(digest[10:16]) & (self.buckets - 1)

    def _other(self, bucket: int, fingerprint: int) -> int:
        return bucket ^ (fingerprint * 0x5BD1E995 >> 3 & (self.buckets - 1))

    def _slot(self, digest: bytes) -> int | None:
        fingerprint, bucket = self._home(digest)
        for b in (bucket, self._other(bucket, fingerprint)):
            for slot in range(b * SLOTS, b * SLOTS + SLOTS):
                if self.prints[slot] == fingerprint and self.digests[self.places[slot]] == digest:
                    return slot
        return None

    def _file(self, digest: bytes, place: int) -> bool:
        fingerprint, bucket = self._home(digest)
        for move in range(MOST_MOVES):
            for b in (bucket, self._other(bucket, fingerprint)):
                for slot in range(b * SLOTS, b * SLOTS + SLOTS):
                    if not self.prints[slot]:
                        self.prints[slot], self.places[slot] = fingerprint, place
                        return True
            slot = bucket * SLOTS + move % SLOTS
            self.prints[slot], fingerprint = fingerprint, self.prints[slot]
            self.places[slot], place = place, self.places[slot]
            bucket = self._other(bucket, fingerprint)
        return False

    def insert(self, digest: bytes, count: int = 1, first: tuple = ()) -> None:
        slot = self._slot(digest)
        if slot is not None:
            place = self.places[slot]
            self.counts[place] += count
            self.firsts[place] = min(self.firsts[place], first)
            return
        self.digests.append(digest)
        self.counts.append(count)
        self.firsts.append(first)
        if not self._file(digest, len(self.digests) - 1):
            self._resize(2 * self.buckets)

    def delete(self, digest: bytes, count: int = 1) -> bool:
        """Take ``count`` rows of a digest out, and the digest itself with its last row; False if it isn't live."""
        slot = self._slot(digest)
        if slot is None:
            return False
        place = self.places[slot]
        self.counts[place] -= count
        if self.counts[place] <= 0:
            self.prints[slot] = 0
            self.digests[place] = None
        return True

    def __contains__(self, digest: bytes) -> bool:
        return self._slot(digest) is not None

    def live(self):
        """(digest, count, first) of every live digest."""
        return ((d, c, f) for d, c, f in zip(self.digests, self.counts, self.firsts) if d is not None)


def text_digest(text) -> F.Column:
    """SHA-256, in lower-case hexadecimal, of a text (null: empty) with runs of ASCII white space as one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def _counted(batches):
    """Rows of equal digest within a batch as one row: change in their number, and the first added one."""
    for batch in batches:
        table = pa.Table.from_batches([batch]).sort_by([("missing", "ascending"), ("doc_id", "ascending"), ("row", "ascending")])
        grouped = table.group_by(["digest", "removed"], use_threads=False).aggregate(
            [("missing", "first"), ("doc_id", "first"), ("row", "first"), ("row", "count")])
        yield from grouped.select(["digest", "removed", "missing_first", "doc_id_first", "row_first", "row_count"]).rename_columns(
            ["digest", "removed", "missing", "doc_id", "row", "n"]).to_batches()


def _index_part(table: pa.Table) -> pa.Table:
    """File all added digests of one part, then take out the removed ones."""
    index = CuckooIndex()
    rows = sorted(zip(*(table[c].to_pylist() for c in ("removed", "digest", "n", "missing", "doc_id", "row"))), key=lambda r: r[0])
    for removed, digest, n, *first in rows:
        if removed:
            index.delete(digest, n)
        else:
            index.insert(digest, n, tuple(first))
    live = list(index.live())
    return pa.table({"digest": pa.array([d for d, _, _ in live], pa.binary()), "group_size": pa.array([c for _, c, _ in live], pa.int64()),
                     "keep_row": pa.array([f[2] for _, _, f in live], pa.int64())})


def live_texts(rows: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """The index of ``rows`` (row, doc_id, digest in hexadecimal) without those in ``removed`` (likewise): digest
    (binary), group_size, the number of live rows with it, and keep_row, the one of them with the smallest doc_id (null ids last)."""
    events = rows.select("row", "doc_id", "digest", F.lit(False).alias("removed"))
    if removed is not None:
        events = events.unionByName(removed.select("row", "doc_id", "digest", F.lit(True).alias("removed")))
    parts = events.count() // PART_DIGESTS + 1
    columns = "digest binary, removed boolean, missing boolean, doc_id long, row long, n long"
    counted = events.select(F.unhex("digest").alias("digest"), "removed", F.col("doc_id").isNull().alias("missing"),
                            F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_id"), "row").mapInArrow(_counted, columns)
    index = (counted.groupBy(F.pmod(F.xxhash64("digest"), F.lit(parts)).alias("part"))
             .applyInArrow(lambda t: _index_part(t), "digest binary, group_size long, keep_row long"))
    if removed is None:
        return index
    # The index knows only the first row added of each text, which may be gone: choose again where rows were removed.
    left = (rows.join(removed.select("row"), "row", "left_anti").join(removed.select("digest").distinct(), "digest", "left_semi")
            .groupBy(F.unhex("digest").alias("digest"))
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("first_left")))
    return index.join(left, "digest", "left").select("digest", "group_size", F.coalesce("first_left", "keep_row").alias("keep_row"))


def exact_duplicates(rows: DataFrame) -> DataFrame:
    """Per row of ``rows`` (row, doc_id, digest): row, doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the smallest doc_id stays; null ids come last, and of rows with the same id one stays.
    """
    groups = live_texts(rows).select(F.lower(F.hex("digest")).alias("digest"), "group_size", "keep_row")
    # Only texts with copies need to find each other again.
    copies = saved(groups.where("group_size > 1"), "exact_dedup")
    keepers = copies.join(rows.select(F.col("row").alias("keep_row"), F.col("doc_id").alias("keep_id")), "keep_row")
    return rows.join(keepers, "digest", "left").select(
        "row", "doc_id", F.when(F.col("keep_row").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"), F.col("digest").alias("text_sha256"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its equals, their number, and the digest of its text."""
    docs = read_corpus(spark, data_dir, "documents")
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text_digest(F.col("text")).alias("digest")),
                 "exact_dedup")
    return exact_duplicates(rows).drop("row")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each set of equal texts: the one with the smallest doc_id."""
    rows = numbered(docs, "exact_dedup")
    digests = saved(rows.select("row", "doc.doc_id", text_digest(F.col("doc.text")).alias("digest")), "exact_dedup")
    return without_rows(rows, exact_duplicates(digests).where("not kept"))
