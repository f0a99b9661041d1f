"""Winnowed document fingerprints.

Every run of ``GRAM`` characters is hashed; of each ``SPAN`` neighbouring
hashes the smallest is kept with its position, the rightmost where several are
equal.  Two texts that share ``GRAM + SPAN - 1`` characters in a row then
always share a kept hash, and the positions say where.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.rolling import code_points, rolling_hashes
from logscope.sources.tables import read_table

GRAM = 12  # characters of a gram
SPAN = 8  # neighbouring grams of which one is kept


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Kept gram hashes of ``text`` and their positions, in text order.

    A text shorter than a gram is one gram; an empty text has none.
    """
    codes = code_points(text)
    hashes = rolling_hashes(codes, min(GRAM, max(len(codes), 1)))
    best = np.arange(len(hashes))
    span = min(SPAN, len(hashes))
    width = 1  # best[i] is the rightmost minimum of hashes[i : i + width]
    while width < span:
        step = min(width, span - width)
        left, right = best[:len(best) - step], best[step:]
        best = np.where(hashes[right] <= hashes[left], right, left)
        width += step
    positions = np.unique(best)
    return hashes[positions], positions


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared part of two sets of kept hashes, from 0 to 1; two empty sets are alike."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    either = len(a) + len(b) - shared
    return shared / either if either else 1.0


def digest(hashes: np.ndarray, positions: np.ndarray) -> str:
    """A fingerprint as 32 hexadecimal digits: equal hashes at equal positions."""
    data = hashes.astype("<u8").tobytes() + positions.astype("<u8").tobytes()
    return hashlib.blake2b(data, digest_size=16).hexdigest()


def _winnow_all(texts: pa.Array) -> pa.Array:
    kept = [winnow(t.as_py() or "") for t in texts]
    return pa.StructArray.from_arrays(
        [pa.array([h.view(np.int64) for h, _ in kept], pa.list_(pa.int64())),
         pa.array([p for _, p in kept], pa.list_(pa.int64()))], names=["hashes", "positions"])


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Kept hashes and positions of every text: ``id_col``, hashes, positions.

    A null text counts as empty and keeps nothing.  Rows map one to one;
    other columns are ignored; an empty table gives an empty result.
    """
    kept = F.arrow_udf(_winnow_all, "hashes array<long>, positions array<long>")
    return (docs.select(F.col(id_col), kept(F.col(text_col)).alias("kept"))
            .select(id_col, "kept.hashes", "kept.positions"))


def splice(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _slice_bounds(docs: DataFrame, slices: int) -> np.ndarray:
    """Ids that cut the documents into about equal runs; at most ``slices`` - 1."""
    cuts = docs.approxQuantile("id", [i / slices for i in range(1, slices)], 0.2 / slices) if slices > 1 else []
    return np.unique(np.array(cuts, np.int64))


def _compare_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the row after it; rows marked ``follows`` only end the run."""
    last = None  # id, text and fingerprint that wait for their successor
    for batch in batches:
        rows = []
        for id_, text, follows in zip(batch.column("id"), batch.column("text"), batch.column("follows")):
            if last is None and follows.as_py():
                continue  # a second copy of the row that ended the run
            text = text.as_py() or ""
            kept = winnow(text)
            if last is not None:
                edited = splice(last[1], text)
                edited_kept = winnow(edited)
                rows.append((last[0], len(last[1]), hashlib.sha256(edited.encode()).hexdigest(),
                             digest(*last[2]), digest(*edited_kept),
                             likeness(last[2][0], edited_kept[0]), likeness(last[2][0], kept[0]),
                             len(last[2][0])))
            last = None if follows.as_py() else (id_.as_py(), text, kept)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(
                zip(*rows) if rows else [[]] * 8,
                [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(),
                 pa.float64(), pa.int64()])],
            names=["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                   "near_edited", "near_next", "n_kept"])


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's fingerprint against that of an edited copy and of the next document.

    The documents stand in a ring by ascending ``id_col`` (an integer; null
    ids come first, equal ids by their texts' hashes).  The edited copy has
    its last half replaced by the start of the next document.  Returns
    ``id_col``, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next and n_kept.  A null text counts as empty; other
    columns are ignored; an empty table gives an empty result.

    Tasks take runs of neighbouring ids.  Only the first document of a run is
    needed by two tasks, so texts are shuffled once.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"),
                       F.col(text_col).alias("text"))
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = _slice_bounds(rows, slices)

    def slice_of(ids: pa.Array) -> pa.Array:
        found = np.searchsorted(bounds, ids.to_numpy(zero_copy_only=False), side="right")
        return pa.array(found.astype(np.int32))

    own = F.arrow_udf(slice_of, "int")("id")
    # One row for each run of ids, however many documents there are.
    firsts = sorted((r["slice"], r["first"]) for r in
                    rows.select("id", own.alias("slice")).groupBy("slice").agg(F.min("id").alias("first")).collect())
    ends = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}

    def slice_before(ids: pa.Array) -> pa.Array:
        return pa.array([ends.get(i) for i in ids.to_pylist()], pa.int32())

    previous = F.arrow_udf(slice_before, "int")("id")
    both = F.array_compact(F.array(F.struct(own.alias("slice"), F.lit(False).alias("follows")),
                                   F.when(previous.isNotNull(), F.struct(previous.alias("slice"), F.lit(True).alias("follows")))))
    out = (rows.withColumn("place", F.explode(both))
           .select("id", "text", "place.slice", "place.follows")
           .repartitionById(len(bounds) + 1, "slice")
           .sortWithinPartitions("follows", "id", F.xxhash64("text"))
           .select("id", "text", "follows")
           .mapInArrow(_compare_run, "id long, n_chars long, edited_sha256 string, fingerprint string, "
                       "edited_fingerprint string, near_edited double, near_next double, n_kept long"))
    return out.withColumn("id", F.when(F.col("id") != -(1 << 63), F.col("id"))).withColumnRenamed("id", id_col)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited copy's and the next document's."""
    return compare_with_next(read_table(spark, data_dir, "documents"))
