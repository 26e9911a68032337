"""Tokenised documents as files of length-delimited binary records, with an index for shuffled reads.

A record is the length of its data (unsigned, 8 bytes), a masked CRC-32 of that length, the data, and a masked
CRC-32 of the data, all little-endian.  The data are a document's token ids in 2 bytes each, or in 4 if the
vocabulary needs it.  Records stand in the order of document ids, through all files.

The index is a Parquet table next to the files: document id, file, offset, data bytes, tokens, and tokens before
it.  Tasks write each attempt to a file of its own and the index names only those of finished tasks, so a task
that is run again leaves at most an unused file.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from array import array
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forumlens.llm.corpus import read_corpus
from forumlens.llm.textscan import NOT_SPACE, text_slices
from forumlens.session import scratch_path

END_ID = 0
# Added to a rotated checksum, so that a checksum of data that holds checksums stays useful.
MASK = 0xA282EAD8
CACHED_WORDS = 1_000_000
# Text bytes of one file; in larger ones more words repeat, which are encoded only once.
FILE_BYTES = 64 << 20


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def framed(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data))))


def unframed(record: bytes) -> bytes:
    """The data of one record; raises ValueError if its length or a checksum is wrong."""
    length, length_crc = struct.unpack_from("<QI", record)
    data = record[12:12 + length]
    if length_crc != masked_crc(record[:8]) or len(record) != length + 16:
        raise ValueError("damaged record length")
    if struct.unpack_from("<I", record, 12 + length)[0] != masked_crc(data):
        raise ValueError("damaged record data")
    return data


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, running its model only once for words that occur often.

    Texts are cut where the tokenizer splits them in any case: before a space that another character follows, after a
    letter before a sign, and around a single line end.  The ids of the parts, put together, are those of the text.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.split, self.model = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model
        self.known: dict[str, bytes] = {}

    def _ids(self, word: str) -> bytes:
        if (word[1:] if word[0] == " " else word).isalpha():
            signs = word.replace(" ", SPACE_SIGN) if word.isascii() else word.encode().decode("latin-1").translate(BYTE_SIGNS)
            return array("I", map(TOKEN_ID, self.model.tokenize(signs))).tobytes()
        return array("I", [t.id for part, _ in self.split(word) for t in self.model.tokenize(part)]).tobytes()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a run of texts, and where those of each text begin and end."""
        edges = _safe_cuts(data)
        edges[offsets] = True
        edges = np.flatnonzero(edges)
        words = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data))
        words = words.dictionary_encode()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        ids = []
        for word in words.dictionary.to_numpy(zero_copy_only=False):
            found = self.known.get(word)
            if found is None:
                found = self.known[word] = self._ids(word)
            ids.append(found)
        sizes = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        word = words.indices.to_numpy()
        counts = sizes[word]
        ends = np.concatenate(([0], np.cumsum(counts)))
        shift = (np.cumsum(sizes) - sizes)[word] - ends[:-1]
        every = flat[np.arange(ends[-1], dtype=np.int32) + np.repeat(shift.astype(np.int32), counts)]
        return every, ends[np.searchsorted(edges, offsets)]


TOKEN_ID = attrgetter("id")


def _byte_signs() -> dict[int, int]:
    """How byte-level vocabularies write bytes: visible Latin-1 characters as they are, the others from U+0100 on."""
    hidden = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD)]
    return {b: 0x100 + i for i, b in enumerate(hidden)}


BYTE_SIGNS = _byte_signs()
SPACE_SIGN = chr(BYTE_SIGNS[0x20])
ASCII_LETTER = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B)])
# Bytes that surely begin no white space; some characters beyond ASCII are white space, too.
SURE_SIGN = NOT_SPACE & ~np.isin(np.arange(256), [*range(0x1C, 0x20), 0xC2, 0xE1, 0xE2, 0xE3])
SURE_ASCII_SIGN = SURE_SIGN & (np.arange(256) < 0x80)


def _safe_cuts(data: np.ndarray) -> np.ndarray:
    """For every byte, and for the end, whether texts may be cut before it."""
    cuts = np.zeros(len(data) + 1, bool)
    letter, sign = ASCII_LETTER[data], SURE_SIGN[data]
    cuts[:-2] = (data[:-1] == 0x20) & sign[1:]
    cuts[1:-1] |= letter[:-1] & ~letter[1:] & (data[1:] < 0x80)
    # A line end on its own, between two signs that are surely no white space.
    alone = np.flatnonzero(SURE_ASCII_SIGN[data[:-2]] & (data[1:-1] == 0x0A) & sign[2:])
    cuts[alone + 1] = cuts[alone + 2] = True
    return cuts


def write_records(docs: DataFrame, root: str, tokenizer_path: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (doc_id, text), end each document with ``end_id``, write record files below ``root`` and
    return the index.  ``root`` must be a shared folder that the tasks can write to.

    Null and empty texts give records of the end id alone.  Null ids come first; rows with the same id stand in
    the order of their texts.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Special tokens are not looked for: their strings in a text are ordinary text.
    width, source = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"), tokenizer.to_str()

    def write(batches):
        files, folder = fs.FileSystem.from_uri(root)
        files.create_dir(folder)
        encoder, shard = WordEncoder(Tokenizer.from_str(source)), TaskContext.get().partitionId()
        name = f"tokens-{shard:06d}-{uuid.uuid4().hex}.records"
        offset = before = 0
        with files.open_output_stream(f"{folder}/{name}") as out:
            for batch in batches:
                for row, data, offsets in text_slices(batch["text"]):
                    ids, ends = encoder.encode(data, offsets)
                    rows = []
                    for a, b in zip(ends, ends[1:]):
                        record = framed(np.append(ids[a:b], end_id).astype(width).tobytes())
                        out.write(record)
                        rows.append((shard, name, offset, len(record), int(b - a) + 1, before))
                        offset, before = offset + len(record), before + int(b - a) + 1
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].slice(row, len(rows)), *map(pa.array, zip(*rows))],
                        ["doc_id", "shard", "file", "offset", "n_bytes", "n_tokens", "before"])

    files = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // FILE_BYTES + 1
    ordered = docs.select("doc_id", "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
    index = ordered.mapInArrow(write, "doc_id long, shard long, file string, offset long, n_bytes long, "
                                      "n_tokens long, before long")
    index.write.parquet(f"{root}/index")
    return docs.sparkSession.read.schema(index.schema).parquet(f"{root}/index")


def read_records(index: DataFrame, root: str, id_bytes: int = 2) -> DataFrame:
    """Per row of ``index``, in any order: doc_id, start (tokens of all documents before it), n_tokens and ids, the
    token ids as little-endian unsigned 32-bit integers.  Lengths and checksums are verified."""
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    starts = shards.select("shard", (F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")).alias("base"))
    rows = index.join(starts, "shard").select(
        "doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "file", "offset", "n_bytes")

    def read(batches):
        files, folder = fs.FileSystem.from_uri(root)
        name = source = None
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                ids = []
                for file, offset, size in zip(*(part[c].to_pylist() for c in ("file", "offset", "n_bytes"))):
                    if file != name:
                        name, source = file, files.open_input_file(f"{folder}/{file}")
                    data = unframed(source.read_at(size, offset))
                    ids.append(np.frombuffer(data, f"<u{id_bytes}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["start"], part["n_tokens"], pa.array(ids, pa.binary())],
                                                 ["doc_id", "start", "n_tokens", "ids"])

    return rows.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def tokenised_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records below the checkpoint folder, read them back, and sum up each."""
    root = scratch_path(spark, "token_records")
    index = write_records(read_corpus(spark, data_dir, "documents"), root)
    return read_records(index, root).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
