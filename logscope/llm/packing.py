"""Documents packed into training sequences, in order and with little padding.

The token stream may be cut at document ends for free, at sentence ends for a
small penalty and inside a sentence only where that is longer than a sequence.
Dynamic programming picks the cuts that minimise padding plus penalties.  The
best predecessor of a cut is a minimum over a sliding range of earlier cuts,
which a monotone queue yields in constant time.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.bpe import ByteBpe, load, read_tokenizer
from logscope.sources.tables import read_table

SEQUENCE = 2048  # tokens of a sequence
SENTENCE_CUT = 4.0  # penalty of a cut at a sentence end, in tokens of padding
INNER_CUT = 8.0  # penalty of a cut inside a sentence
NEAREST = 8  # tokens between a sentence end that may be cut and the one before
SETTLED = 256  # sequences that are planned together; all but the last two are final
DOCUMENT_END = 1  # the id that ends every document

# Full stops and the like, also those of Chinese and Japanese, with the quotes and brackets that close after them.
SENTENCE_END = re.compile(rb"(?:[.!?\n]|\xe2\x80\xa6|\xe3\x80\x82|\xef\xbc\x81|\xef\xbc\x9f)[\"')\]]*\Z")

PIECE = ("id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
         "offset long, ids binary")


def possible_cuts(ids: np.ndarray, ends_sentence: np.ndarray, size: int = SEQUENCE) -> tuple[list[int], list[float]]:
    """Where a document may be cut (tokens from its start, its end included) and at what penalty.

    A sentence of more than ``size`` tokens may be cut after every ``size``.
    """
    at, penalty, last = [], [], 0
    for end in [*(np.flatnonzero(ends_sentence[ids[:-1]]) + 1).tolist(), len(ids)]:
        if end - last < NEAREST and end < len(ids):
            continue
        while end - last > size:
            last += size
            at.append(last)
            penalty.append(INNER_CUT)
        if end > last:
            at.append(end)
            penalty.append(SENTENCE_CUT)
            last = end
    penalty[-1] = 0.0
    return at, penalty


def best_cuts(at: list[int], penalty: list[float], size: int = SEQUENCE) -> list[int]:
    """Indexes of the cuts that end sequences at least cost; the rest after the last is open.

    ``at`` rises from above 0 by steps of at most ``size``.  A sequence costs
    its padding plus the penalty of the cut that ends it; the open rest, of
    at most ``size`` tokens, costs nothing.
    """
    queue: deque[tuple[float, int, int]] = deque([(0.0, 0, -1)])  # cost + position, position, cut
    before = []
    for j, (here, extra) in enumerate(zip(at, penalty)):
        while here - queue[0][1] > size:
            queue.popleft()
        least, _, i = queue[0]
        before.append(i)
        value = least + size + extra  # cost of ending here, plus the position
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, j))
    end = at[-1] if at else 0
    last = min((x for x in queue if end - x[1] <= size), key=lambda x: x[0] - x[1], default=(0, 0, -1))[2]
    chosen = []
    while last >= 0:
        chosen.append(last)
        last = before[last]
    return chosen[::-1]


class Packer:
    """Takes documents in order and gives back the pieces of finished sequences."""

    def __init__(self, bpe: ByteBpe, first_sequence: int = 0, size: int = SEQUENCE):
        self.bpe, self.size, self.sequence = bpe, size, first_sequence
        self.ends_sentence = np.array([SENTENCE_END.search(t) is not None for t in bpe.token_bytes])
        self.docs: deque[tuple[object, np.ndarray, int]] = deque()  # id, token ids, position of the first
        self.at: list[int] = []
        self.penalty: list[float] = []
        self.done = self.total = 0

    def add(self, id_: object, text: str) -> list[tuple]:
        ids = np.append(self.bpe.encode(text), np.uint32(DOCUMENT_END)).astype("<u4")
        at, penalty = possible_cuts(ids, self.ends_sentence, self.size)
        self.at += [self.total + a for a in at]
        self.penalty += penalty
        self.docs.append((id_, ids, self.total))
        self.total += len(ids)
        return self._plan(keep=2) if self.total - self.done > SETTLED * self.size else []

    def finish(self) -> list[tuple]:
        """The last sequences; the open rest is dealt into powers of two, which need no padding."""
        pieces = self._plan(keep=0)
        rest = self.total - self.done
        for power in reversed(range(self.size.bit_length())):
            if rest & 1 << power:
                pieces += self._sequence(self.done + (1 << power))
        return pieces

    def _plan(self, keep: int) -> list[tuple]:
        chosen = best_cuts([a - self.done for a in self.at], self.penalty, self.size)
        chosen = chosen[:len(chosen) - keep]
        pieces = [p for j in chosen for p in self._sequence(self.at[j])]
        if chosen:
            self.at, self.penalty = self.at[chosen[-1] + 1:], self.penalty[chosen[-1] + 1:]
        return pieces

    def _sequence(self, end: int) -> list[tuple]:
        """The pieces of the tokens up to position ``end``, as one sequence."""
        begin, pieces = self.done, []
        while self.docs and self.done < end:
            id_, ids, first = self.docs[0]
            start, stop = self.done - first, min(end - first, len(ids))
            data = ids[start:stop].tobytes()
            pieces.append((id_, start, stop - start, zlib.crc32(data), len(ids), self.sequence,
                           self.done - begin, data))
            self.done = first + stop
            if stop == len(ids):
                self.docs.popleft()
        self.sequence += 1
        return pieces


def _pack(batches: Iterator[pa.RecordBatch], spec: str, size: int, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    packer = Packer(load(spec), TaskContext.get().partitionId() << 32, size)
    kind = None

    def rows(pieces: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*pieces)) or [[]] * 8
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:7]),
             pa.array(columns[7] if keep_ids else [None] * len(pieces), pa.binary())],
            names=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    for batch in batches:
        kind = batch.column(0).type
        pieces = []
        for id_, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            pieces += packer.add(id_, text.as_py() or "")
        yield rows(pieces)
    if kind is not None:
        yield rows(packer.finish())


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, keep_ids: bool = True,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents, placed in sequences of at most ``size`` tokens (a power of two).

    Returns per piece ``id_col``, start (tokens of its document before it),
    length, ids_crc32, doc_tokens, sequence_id, offset (in its sequence) and
    ids (unsigned 32-bit little-endian; null unless ``keep_ids``).  Every
    document ends with id 1; a null text counts as empty and has that id
    alone.  Rows are packed in the order they are read, repeated ones too;
    other columns are ignored; an empty table gives an empty result.

    Each task packs the rows of its own partition, so nothing is shuffled.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(functools.partial(_pack, spec=tokenizer, size=size, keep_ids=keep_ids), PIECE.format(id=kind))
            .withColumnRenamed("id", id_col))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, read_tokenizer("byte_bpe_50k.json"), keep_ids=False).drop("ids")
