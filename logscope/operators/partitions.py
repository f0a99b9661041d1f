"""Partition-level utilities: per-partition transforms, partition ids and SQL over views."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logscope.session import ship_with_tasks


def partition_transform(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                        schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to each partition's rows, one Arrow batch of rows at a time.

    ``fn`` receives a pandas DataFrame and returns one matching ``schema``.
    Use it only where column expressions cannot say what ``fn`` does.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    ship_with_tasks(run, fn)
    return df.mapInPandas(run, schema)


def double_numeric_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """The partition-map demo's doubling, with column expressions."""
    return df.select(*[(F.col(c) * 2).alias(c) if c in columns else F.col(c) for c in df.columns])


def tag_partitions(df: DataFrame, column: str = "partition_id") -> DataFrame:
    """Pair each row with the index of the partition it sits in."""
    return df.withColumn(column, F.spark_partition_id())


def sql_over_views(spark: SparkSession, tables: Mapping[str, DataFrame], statement: str) -> DataFrame:
    """Register ``tables`` as temporary views under their names and run ``statement``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
