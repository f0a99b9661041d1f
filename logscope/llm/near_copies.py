"""Near copies of documents, by order MinHash and banded alignment.

A document is its runs of five words, each labelled with how often it stood
before.  A sketch takes the few runs whose hashes are smallest and keeps them
in text order, so texts agree in it if they share most runs in the same
order.  Documents that agree in one of several sketches are compared: the runs
they share are aligned within a band, and the aligned part of all their runs
must reach the threshold.
"""

from __future__ import annotations

import functools
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.blocks import blocks, in_blocks, shared_keys
from logscope.llm.rolling import mix, rolling_hashes
from logscope.operators.components import connected_components
from logscope.session import shared_dir
from logscope.sources.tables import read_table

RUN = 5  # words of a run
SKETCHES = 12  # two texts with 0.8 of their runs in common miss all with odds of 1 in 5,000
SMALLEST = 3  # runs in a sketch
SIMILARITY = 0.8
_WORD = re.compile(r"\w+")


def labelled_runs(text: str) -> np.ndarray:
    """Hashes of a text's runs of words in order, each labelled by its occurrence.

    Case and punctuation do not count.  A text of fewer words is one run.
    """
    words = _WORD.findall(text.lower())
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(hash_word, words), np.uint64, len(words))
    runs = rolling_hashes(hashed, min(RUN, len(words)))
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    occurrence = np.empty(len(runs), np.uint64)
    occurrence[order] = np.arange(len(runs)) - np.repeat(first, np.diff(np.append(first, len(runs))))
    return mix(runs + occurrence * np.uint64(0x9E3779B97F4A7C15))


@functools.lru_cache(maxsize=1 << 18)
def hash_word(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word)


def sketches(runs: np.ndarray) -> np.ndarray:
    """The order-keeping sketches of a document's runs; none if it has no words."""
    if not len(runs):
        return np.empty(0, np.int64)
    keys = np.empty(SKETCHES, np.uint64)
    size = min(SMALLEST, len(runs))
    for i in range(SKETCHES):
        ranks = mix(runs ^ np.uint64(0xA24BAED4963EE407 * (i + 1) % (1 << 64)))
        smallest = np.sort(np.argpartition(ranks, size - 1)[:size])
        keys[i] = rolling_hashes(ranks[smallest], size)[0]
    return keys.view(np.int64)


def aligned(a: np.ndarray, b: np.ndarray) -> float:
    """The part of two documents' runs that aligns in order within a band, from 0 to 1.

    The band is as wide as the threshold lets the texts drift apart.
    """
    _, in_a, in_b = np.intersect1d(a, b, return_indices=True)
    order = np.argsort(in_a)
    in_a, in_b = in_a[order], in_b[order]
    band = (1 - SIMILARITY) / (1 + SIMILARITY) * (len(a) + len(b)) + 1
    in_b = in_b[np.abs(in_a - in_b) <= band]
    if len(in_b) and (np.diff(in_b) < 0).any():
        ends: list[int] = []  # the smallest end of an aligned chain of each length
        for x in in_b.tolist():
            at = bisect_left(ends, x)
            ends[at:at + 1] = [x]
        shared = len(ends)
    else:
        shared = len(in_b)
    return shared / (len(a) + len(b) - shared)


def overlaps(documents: list[np.ndarray]) -> np.ndarray:
    """Shared runs of each two documents over all their runs, whatever the order."""
    sizes = np.array([len(d) for d in documents])
    owner = np.repeat(np.arange(len(documents)), sizes)
    _, column, times = np.unique(np.concatenate(documents), return_inverse=True, return_counts=True)
    several = times[column] > 1
    owner, column = owner[several], column[several]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(documents), len(documents)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, (start, start + 4096))
        has = np.zeros((len(documents), 4096), np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        shared += has @ has.T
    return shared / (sizes[:, None] + sizes[None, :] - shared)


def link(documents: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever documents of a block are near copies, directly or through others."""
    group = np.arange(len(documents))
    near = np.triu(overlaps(documents) >= SIMILARITY - 1e-6, 1)
    found = []
    for i in np.flatnonzero(near.any(axis=1)).tolist():
        others = np.flatnonzero(near[i])
        while len(others := others[group[others] != group[i]]):
            j, others = int(others[0]), others[1:]
            if aligned(documents[i], documents[j]) >= SIMILARITY:
                found.append((i, j))
                group[group == group[j]] = group[i]
    return found


def _sketch(texts: pa.Array) -> pa.Array:
    return pa.array([sketches(labelled_runs(t.as_py() or "")) for t in texts], pa.list_(pa.int64()))


def _runs(texts: pa.Array) -> pa.Array:
    return pa.array([labelled_runs(t.as_py() or "").astype("<u4").tobytes() for t in texts], pa.binary())


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        ids = block.column("id").to_pylist()
        found = link([np.frombuffer(r, "<u4") for r in block.column("runs").to_pylist()])
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[i] for i, _ in found]), pa.array([ids[j] for _, j in found])], names=["a", "b"])


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each row's id and text digest with the id and digest that lead its group; null for rows without either."""
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = rows.select("id", _digest(F.col("text")).alias("digest"),
                           F.arrow_udf(_sketch, "array<long>")("text").alias("keys")).checkpoint()
    # Equal texts are compared once, as one node; ids may be shared by different texts.
    texts = (sketched.where("id IS NOT NULL AND digest IS NOT NULL").groupBy("digest")
             .agg(F.min("id").alias("first"), F.first("keys").alias("keys"))
             .withColumn("node", F.monotonically_increasing_id())
             .checkpoint())  # joined from there, a large group of copies can be split over tasks
    keys = texts.select(F.explode(F.array_distinct("keys")).alias("key"), F.col("node").alias("id"))
    places = shared_keys(keys).checkpoint()
    compared = texts.join(places.select(F.col("id").alias("node")).distinct(), "node").select("first", "digest", "node")
    runs = (rows.join(compared, (F.col("id") == F.col("first")) & (_digest(F.col("text")) == F.col("digest")))
            .select(F.col("node").alias("id"), F.arrow_udf(_runs, "binary")("text").alias("runs"))
            .distinct())  # a repeated row is compared once
    links = in_blocks(places.join(runs, "id")).select("key", "left", "right", "id", "runs")
    groups = connected_components(links.mapInArrow(_link, "a long, b long")).withColumnRenamed("id", "node")
    own = F.struct(F.col("first").alias("id"), "digest")
    leaders = texts.join(groups, "node").groupBy("component").agg(F.min(own).alias("leader"))
    led = (texts.join(groups.join(leaders, "component").select("node", "leader"), "node", "left")
           .select("digest", F.coalesce("leader", own).alias("leader")))
    return (sketched.select("id", "digest").join(led, "digest", "left")
            .select("id", "digest", F.when(F.col("id").isNotNull(), F.col("leader")).alias("leader")))


def _leads() -> Column:
    return F.col("leader").isNull() | (F.col("leader") == F.struct("id", "digest"))


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near copies of every document: ``id_col``, group_id and kept.

    Documents are linked if 0.8 or more of their runs of five words align;
    group_id is the smallest id that links reach, and kept marks that document.
    Equal texts are one group whatever they hold; null texts and texts without
    a word are otherwise alone.  Repeated rows are marked alike; of different
    texts with one id each has its own group.  Rows with a null id are kept,
    with a null group_id.  Other columns are ignored; an empty table gives an
    empty result.
    """
    return _grouped(docs, id_col, text_col).select(
        F.col("id").alias(id_col), F.coalesce("leader.id", "id").alias("group_id"), _leads().alias("kept"))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies, one with the smallest id.

    Of repeated rows one stays, and a text is never dropped for sharing its id
    with another.  Rows with a null id or text all stay.
    """
    grouped = _grouped(docs, id_col, text_col).checkpoint()

    def among(rows: DataFrame) -> Column:
        return (docs[id_col] == rows["id"]) & (_digest(docs[text_col]) == rows["digest"])

    extra = grouped.where(~_leads()).select("id", "digest").distinct()
    left = docs.join(extra, among(extra), "left_anti")
    repeated = (grouped.where(F.col("leader").isNotNull() & _leads()).groupBy("id", "digest").count()
                .where("count > 1").select("id", "digest").checkpoint())
    if repeated.isEmpty():
        return left
    return (left.join(repeated, among(repeated), "left_anti")
            .unionByName(left.join(repeated, among(repeated), "left_semi").dropDuplicates([id_col, text_col])))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies and whether it is the one to keep."""
    return near_copy_groups(read_table(spark, data_dir, "documents"))
