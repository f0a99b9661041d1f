"""Rows that share a key, compared block by block.

Buckets of a similarity search are uneven: most hold a few rows, one may hold
a third of the table.  A bucket of more than ``BLOCK`` rows is dealt into
parts, and each pair of parts makes one block, so no task ever holds a whole
bucket and every pair of its rows still meets.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1024  # rows of a part of a bucket


def shared_keys(keys: DataFrame, block: int = BLOCK) -> DataFrame:
    """Places in blocks for (key, id) rows whose key has several ids.

    Returns key, id, part, left and right: the row's part of its bucket and
    the two parts that the block compares.  Of buckets with the same ids only
    that with the smallest key is returned.
    """
    buckets = (keys.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members"))
               .where("n > 1"))
    # Similar rows share several keys; equal buckets are compared once.
    parts = (buckets.groupBy("n", "members").agg(F.min("key").alias("key"))
             .select("key", F.ceil(F.col("n") / block).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("id", "key"), F.col("parts")).cast("int")
    other = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: x != F.col("part")))
    return (keys.join(parts, "key").withColumn("part", part).withColumn("other", F.explode(other))
            .select("key", "id", "part", F.least("part", "other").alias("left"),
                    F.greatest("part", "other").alias("right")))


def in_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` dealt to tasks so that those of a block follow each other."""
    return rows.repartition("key", "left", "right").sortWithinPartitions("key", "left", "right", "id")


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, from batches sorted by key, left and right."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        places = list(zip(*(batch.column(c).to_pylist() for c in ("key", "left", "right"))))
        start = 0
        for i, place in enumerate(places):
            if place != last:
                if i > start:
                    waiting.append(batch.slice(start, i - start))
                if waiting:
                    yield pa.Table.from_batches(waiting)
                waiting, start, last = [], i, place
        if len(places) > start:
            waiting.append(batch.slice(start))
    if waiting:
        yield pa.Table.from_batches(waiting)
