"""File sinks: text lines, partitioned Parquet, hash buckets and one file per key.

Every writer takes its target path from the caller and uses Spark's save
mode; it never removes anything itself.  Writes are parallel: ordered
output is range-partitioned by ``orderBy`` rather than squeezed into one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def pair_text(*parts: Column) -> Column:
    """Tuple-style text ``(a,b,...)`` of the given string columns."""
    pieces: list[Column] = [F.lit("(")]
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(","))
        pieces.append(part)
    pieces.append(F.lit(")"))
    return F.concat(*pieces)


def as_text(c: str | Column) -> Column:
    """A column rendered as text, with null written as ``null``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("null"))


def write_text(lines: DataFrame, path: str, line: Column, mode: str = "errorifexists") -> None:
    """Write one text line per row; row order is kept within and across files."""
    lines.select(line.alias("value")).write.mode(mode).text(path)


def write_sorted_text(df: DataFrame, path: str, line: Column, order: Sequence[Column],
                      mode: str = "errorifexists") -> None:
    """Write text lines in ``order``: a parallel range-partitioned sort whose
    part files, read in name order, list the lines in order."""
    df.orderBy(*order).select(line.alias("value")).write.mode(mode).text(path)


def write_partitioned_parquet(df: DataFrame, path: str, keys: Sequence[str], mode: str = "errorifexists") -> None:
    """Parquet with one folder per key value, nested in ``keys`` order.

    Rows are first shuffled on the folder keys (null and '' land in the
    same folder, so they are shuffled together), which leaves exactly one
    data file per leaf folder.
    """
    folder_keys = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    df.repartition(*folder_keys).write.mode(mode).partitionBy(*keys).parquet(path)


def read_partitioned_parquet(spark: SparkSession, path: str, schema: StructType | str,
                             where: Column | None = None, restore_empty: Sequence[str] = ()) -> DataFrame:
    """Read partitioned Parquet with the given schema, pruning folders by ``where``.

    Partition values come back with the schema's types ('01' stays text);
    columns in ``restore_empty`` turn the null that an empty folder value
    reads back as into ''.
    """
    df = spark.read.schema(schema).parquet(path)
    if where is not None:
        df = df.where(where)
    if restore_empty:
        df = df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in restore_empty else F.col(c) for c in df.columns])
    return df


def write_hash_buckets(df: DataFrame, path: str, key: str, buckets: int, line: Column,
                       mode: str = "errorifexists") -> None:
    """Write text lines into ``buckets`` hash buckets of ``key``.

    All rows of one key land in the same file; a bucket may hold several
    keys, and an empty bucket writes no file.
    """
    df.repartition(max(buckets, 1), key).select(line.alias("value")).write.mode(mode).text(path)


def write_bucket_per_key(df: DataFrame, path: str, key: str, line: Column, mode: str = "errorifexists") -> int:
    """Write text lines into exactly one bucket, and so one file, per distinct
    ``key`` value; returns the number of buckets.

    The distinct keys are numbered in one task, which handles as many rows as
    there are files to write.
    """
    keys = df.select(F.col(key).alias("_key")).distinct()
    numbered = keys.withColumn("_bucket", F.row_number().over(Window.orderBy("_key")) - 1)
    buckets = max(keys.count(), 1)
    keyed = df.join(numbered, F.col(key).eqNullSafe(F.col("_key")))
    keyed.repartitionById(buckets, "_bucket").select(line.alias("value")).write.mode(mode).text(path)
    return buckets


def write_file_per_key(df: DataFrame, path: str, key: str, line: Column, mode: str = "errorifexists") -> None:
    """Write text lines with exactly one file per value of ``key``.

    The rows of a key are shuffled into one task and written under the
    folder ``<key>=<value>``; '' and null share the default folder, so they
    are shuffled together.
    """
    folder_key = F.coalesce(F.col(key).cast("string"), F.lit(""))
    df.repartition(folder_key).select(line.alias("value"), key).write.mode(mode).partitionBy(key).text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text output folder, with the file each came from."""
    return spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
