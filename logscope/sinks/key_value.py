"""Key-value sinks: a table that other jobs look keys up in, or a store with clients.

``publish_table`` writes the pairs with Spark's own writer; each load adds its
pairs and the last value of a key counts, so publishing the same pairs again
changes nothing and keys of other loads are left alone.

``publish_pairs`` sends them to a running store instead, one client per
partition, in batches.  The caller supplies a factory that builds a client
on the executor; a client needs ``set(key, value)`` and may offer
``mset(mapping)`` and ``close()``.  ``redis_client_factory`` builds clients for
a Redis server when the ``redis`` package is installed.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.session import ship_with_tasks

BATCH_SIZE = 500


def publish_pairs(df: DataFrame, key: str, value: str, client_factory: Callable[[], Any],
                  batch_size: int = BATCH_SIZE) -> None:
    """Write every (key, value) row of ``df`` to the store, one client per partition."""

    def send(rows: Iterable[Any]) -> None:
        client = client_factory()
        try:
            batch: dict[str, str] = {}
            for row in rows:
                batch[row[key]] = row[value]
                if len(batch) >= batch_size:
                    _flush(client, batch)
                    batch = {}
            if batch:
                _flush(client, batch)
        finally:
            close = getattr(client, "close", None)
            if close is not None:
                close()

    ship_with_tasks(send, client_factory)
    df.select(key, value).foreachPartition(send)


def _flush(client: Any, batch: dict[str, str]) -> None:
    mset = getattr(client, "mset", None)
    if mset is not None:
        mset(batch)
    else:
        for k, v in batch.items():
            client.set(k, v)


def publish_table(df: DataFrame, key: str, value: str, path: str) -> None:
    """Add every (key, value) row of ``df`` to the table in ``path``, as a load of its own."""
    df.select(F.col(key).alias("key"), F.col(value).alias("value")).write.parquet(f"{path}/load={time.time_ns():020d}")


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """The pairs that the table in ``path`` holds: of each key the value of its last load."""
    loads = spark.read.schema("key string, value string, load string").parquet(path)
    return loads.groupBy("key").agg(F.max_by("value", "load").alias("value"))


def redis_client_factory(host: str, port: int = 6379, db: int = 0) -> Callable[[], Any]:
    """A factory of Redis clients; needs the ``redis`` package on the executors."""

    def make() -> Any:
        try:
            import redis
        except ImportError as exc:
            raise RuntimeError("the redis package is not installed") from exc
        return redis.Redis(host=host, port=port, db=db, decode_responses=True)

    return make
