"""Byte-level BPE encoding and decoding of whole texts with a local file of token ranks.

Long texts are cut where a space follows another character.  The split pattern never matches across such a
place, so the ids are those of the whole text, while memory stays bounded.  Decoding gives back raw bytes.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlens.llm.corpus import read_corpus

# How a text is split before merging: contractions, words, numbers and other signs with the space before
# them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 50_000
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % PIECE_CHARS)


def rank_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BytePairCodec:
    """Encodes texts and decodes ids by the ranks in ``ranks`` (lines of a base64 token and its rank)."""

    def __init__(self, ranks: bytes):
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, special_tokens={},
            mergeable_ranks={base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())})

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= PIECE_CHARS:
            return self._ids(text)
        found, at = [], 0
        for space in LONG_SPACE.finditer(text):
            found.extend(map(self._ids, pieces(text[at:space.start()])))
            # White space is one match but for its last character, which goes with what follows.
            at = space.end() - (space.end() < len(text))
            found.append(self.encoding._encode_single_piece(text[space.start():at]))
        found.extend(map(self._ids, pieces(text[at:])))
        return np.concatenate([np.asarray(ids, np.uint32) for ids in found])

    def _ids(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=())

    def decode(self, ids) -> bytes:
        return self.encoding.decode_bytes(ids)


def pieces(text: str, size: int = PIECE_CHARS):
    """Cut ``text`` into pieces of ``size`` characters or somewhat more, at spaces that follow other characters."""
    begin = 0
    while len(text) - begin > size:
        end = text.find(" ", begin + size)
        while end > 0 and text[end - 1].isspace():
            end = text.find(" ", end + 1)
        if end < 0:
            break
        yield text[begin:end]
        begin = end
    yield text[begin:]


def encoded(docs: DataFrame, ranks_path: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with its column ``text`` replaced by ``ids`` (array of int); null and empty texts have no ids."""
    with open(ranks_path or rank_file(), "rb") as f:
        ranks = f.read()
    return _replaced(docs, text, "ids", T.ArrayType(T.IntegerType()), ranks, _encode_column)


def decoded(tokens: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``tokens`` with ``decoded`` added: the bytes that its column ``ids`` stands for."""
    with open(ranks_path or rank_file(), "rb") as f:
        ranks = f.read()
    return _replaced(tokens.withColumn("_ids", F.col("ids")), "_ids", "decoded", T.BinaryType(), ranks, _decode_column)


def _encode_column(codec: BytePairCodec, column) -> pa.Array:
    ids = [codec.encode(t.as_py() or "") for t in column]
    ends = np.cumsum([0, *map(len, ids)])
    flat = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def _decode_column(codec: BytePairCodec, column) -> pa.Array:
    # NumPy hands over a document's ids at once; Arrow would make an object of its own for each id first.
    return pa.array([codec.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in column], pa.binary())


def _replaced(df: DataFrame, old: str, new: str, new_type, ranks: bytes, convert) -> DataFrame:
    kept = [f for f in df.schema.fields if f.name != old]

    def run(batches):
        codec = BytePairCodec(ranks)
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                yield pa.RecordBatch.from_arrays([*(part[f.name] for f in kept), convert(codec, part[old])],
                                                 [*(f.name for f in kept), new])

    return df.mapInArrow(run, T.StructType([*kept, T.StructField(new, new_type)]))


def token_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Per document its number of tokens and digests of its ids and of the bytes decoded from them."""
    tokens = decoded(encoded(docs.select("doc_id", "text"), ranks_path), ranks_path)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded, decoded again and summed up in digests, to check a vocabulary on a corpus."""
    return token_digests(read_corpus(spark, data_dir, "documents"))
