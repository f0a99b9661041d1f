"""A stored daily report that each load merges into, replacing only its days.

Every load adds a folder of its own and changes no earlier one.  A day's rows
are those of the last load that holds the day, so loading the same input
twice, or loading the days in several runs, gives the same table, and nobody
reads a half-replaced day.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LOAD = "load"


def merge_days(rows: DataFrame, path: str) -> None:
    """Replace the stored rows of every day present in ``rows`` with ``rows``."""
    rows.write.parquet(f"{path}/{LOAD}={time.time_ns():020d}")


def read_days(spark: SparkSession, path: str, schema: StructType, day: str = "day") -> DataFrame:
    """The stored table: of each day the rows of its last load.

    Of earlier loads only the day column is read, and of the rest only the
    loads that are some day's last.
    """
    full = StructType([*schema.fields, StructField(LOAD, StringType())])
    stored = spark.read.schema(full).parquet(path)
    # At most one row a day.
    last = {r["_day"]: r["_load"] for r in
            stored.groupBy(F.col(day).alias("_day")).agg(F.max(LOAD).alias("_load")).collect()}
    if not last:
        return stored.drop(LOAD)
    lasts = spark.createDataFrame(list(last.items()), StructType([StructField("_day", schema[day].dataType),
                                                                  StructField("_load", StringType())]))
    current = stored.where(F.col(LOAD).isin(*set(last.values())))
    kept = current[day].eqNullSafe(lasts["_day"]) & (current[LOAD] == lasts["_load"])
    return current.join(F.broadcast(lasts), kept, "left_semi").drop(LOAD)
