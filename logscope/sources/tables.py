"""Scans of the inputs: Parquet tables, text files and line tables.

Every job reads its inputs through these functions, so column pruning and
filter pushdown reach the Parquet scan: callers select what they use and
Catalyst pushes that into ``ReadSchema`` and ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table or folder of Parquet files."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return parquet_scan(spark, table_path(data_dir, name))


def text_scan(spark: SparkSession, path: str, with_order: bool = False) -> DataFrame:
    """One row per line of a text file or folder, in column ``value``.

    With ``with_order`` a ``seq`` column gives the lines an order that
    follows the files and their byte offsets, for jobs where a later line
    wins over an earlier one.
    """
    df = spark.read.text(path)
    if with_order:
        df = df.withColumn(
            "seq",
            F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("pos"),
            ),
        )
    return df
