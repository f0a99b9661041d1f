"""Byte-pair encoding that reuses the encodings of repeated chunks.

Texts are cut into content-defined chunks: a rolling hash over the characters
decides where a chunk ends, so a passage shared by two documents falls into
the same chunks in both, whatever stands before it.  Documents are dealt to
tasks by their smallest chunk hash, which brings copies and near copies
together; within a task a chunk that has been seen is not encoded again.

A chunk's ids hold in every text between its first and last safe cut: the gap
before a space that a letter or digit follows, or in scripts without spaces
that between a letter and a mark.  No merge crosses it and no context moves it.  What lies between the last safe cut of one chunk and the
first of the next is encoded anew at the join, across as many chunks as it
takes, so the joined ids agree exactly with those of the whole text.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.bpe import ByteBpe, load, read_tokenizer
from logscope.llm.rolling import code_points, rolling_hashes
from logscope.sources.tables import read_table

WINDOW = 16  # characters that decide whether a chunk ends
MEAN_CHUNK = 1024  # expected characters of a chunk
MAX_CHUNK = 16 * MEAN_CHUNK
CACHE_CHARS = 32_000_000  # characters of chunks whose encodings a task keeps
SAFE_CUT = re.compile(r" (?=[^\W_])")
# Between letters of Thai, Lao, Japanese, Chinese and Korean and what is never a letter: vowel signs and punctuation.
LETTER_END = re.compile("(?<=[\u0e01-\u0e30\u0e81-\u0eb0\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3])"
                        "(?=[!-/:-?\u0e31\u0e34-\u0e3a\u0e47-\u0e4e\u0eb1\u0eb4-\u0eb9\u2014\u2018-\u201d\u2026"
                        "\u3001\u3002\u3008-\u3011\uff01-\uff0f\uff1a-\uff1f])")


def chunk_ends(text: str) -> list[int]:
    """Where the content-defined chunks of ``text`` end; the last is its length."""
    codes = code_points(text)
    hashes = rolling_hashes(codes, WINDOW)
    ends = (np.flatnonzero(hashes % np.uint64(MEAN_CHUNK) == 0) + WINDOW).tolist()
    if not ends or ends[-1] != len(codes):
        ends.append(len(codes))
    out, start = [], 0
    for end in ends:
        while end - start > MAX_CHUNK:
            start += MAX_CHUNK
            out.append(start)
        if end > start:
            out.append(end)
            start = end
    return out


def chunks_of(text: str) -> list[str]:
    ends = chunk_ends(text)
    return [text[a:b] for a, b in zip([0, *ends], ends)]


class ChunkEncoder:
    """Encodes texts by chunks, keeping the most recently used chunk encodings."""

    def __init__(self, bpe: ByteBpe, cache_chars: int = CACHE_CHARS):
        self.bpe, self.room = bpe, cache_chars
        self.known: OrderedDict[str, tuple[int, int, np.ndarray]] = OrderedDict()
        self.encoded = self.reused = 0

    def chunk(self, text: str) -> tuple[int, int, np.ndarray]:
        """First and last safe cut of a chunk and the ids between; no cut: (-1, -1, none)."""
        found = self.known.get(text)
        if found is not None:
            self.known.move_to_end(text)
            self.reused += 1
            return found
        first = SAFE_CUT.search(text)
        if first is None:
            ends = [m.start() for m in LETTER_END.finditer(text)]
            found = ((ends[0], ends[-1], self.bpe.encode(text[ends[0]:ends[-1]])) if ends
                     else (-1, -1, np.empty(0, np.uint32)))
        else:
            a, b = first.start(), text.rfind(" ")
            while not SAFE_CUT.match(text, b):
                b = text.rfind(" ", 0, b)
            found = (a, b, self.bpe.encode(text[a:b]))
        self.encoded += 1
        self.known[text] = found
        self.room -= len(text)
        while self.room < 0:
            self.room += len(self.known.popitem(last=False)[0])
        return found

    def encode(self, text: str) -> np.ndarray:
        """The ids of the whole text."""
        if any(s in text for s in self.bpe.special):
            return self.bpe.encode(text)  # such a string may lie across a join
        parts, open_text = [], []
        for piece in chunks_of(text):
            first, last, ids = self.chunk(piece)
            if first < 0:
                open_text.append(piece)
                continue
            parts += [self.bpe.encode("".join([*open_text, piece[:first]])), ids]
            open_text = [piece[last:]]
        parts.append(self.bpe.encode("".join(open_text)))
        return np.concatenate(parts)


def content_key(text: str) -> int:
    """The smallest chunk hash: equal for copies, and mostly so for near copies."""
    return min((int.from_bytes(hashlib.blake2b(c.encode(), digest_size=8).digest(), "little", signed=True)
                for c in chunks_of(text)), default=0)


def _keys(texts: pa.Array) -> pa.Array:
    return pa.array([content_key(t.as_py() or "") for t in texts], pa.int64())


def _encode_batches(batches: Iterator[pa.RecordBatch], spec: str) -> Iterator[pa.RecordBatch]:
    encoder = ChunkEncoder(load(spec))
    for batch in batches:
        columns: list[list] = [[], [], [], []]
        for text in batch.column(1):
            ids = encoder.encode(text.as_py() or "")
            decoded = encoder.bpe.decode(ids)
            for column, value in zip(columns, (
                    len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                    hashlib.sha256(decoded.encode()).hexdigest(), ids.astype("<u4").tobytes())):
                column.append(value)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
             pa.array(columns[2], pa.string()), pa.array(columns[3], pa.binary())],
            names=["id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"])


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Token ids of every text, with digests of the ids and of the decoded text.

    Returns ``id_col``, n_tokens, ids_sha256, decoded_sha256 and ids (unsigned
    32-bit little-endian integers).  A null text counts as empty and has no
    tokens; repeated rows give repeated results, a null id stays null, other
    columns are ignored and an empty table gives an empty result.

    Tasks take equal runs of documents in the order of hashed content key and id, so
    copies stand side by side and a very large group of them is spread over as
    many tasks as its size asks for, each encoding the group's chunks once.
    """
    key = F.arrow_udf(_keys, "long")
    dealt = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .withColumn("key", key("text")).repartitionByRange(F.xxhash64("key"), "id"))
    out = dealt.select("id", "text").mapInArrow(
        functools.partial(_encode_batches, spec=tokenizer),
        f"id {docs.schema[id_col].dataType.simpleString()}, n_tokens long, ids_sha256 string, "
        "decoded_sha256 string, ids binary")
    return out.withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count and digests of its ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(docs, read_tokenizer("byte_bpe_50k.json")).drop("ids")
