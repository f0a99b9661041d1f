"""Devices by what they spend and by the apps they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.metrics import metric_amounts
from logscope.session import shared_dir

SKETCH = 15  # log2 of the devices a sketch keeps; the standard error is about 0.6% of an audience
APPS_TOGETHER = 64  # apps of a part; the pairs of two parts are one group


def spend_curve(log: DataFrame) -> DataFrame:
    """All devices by descending spend: uuid, Expense, spend_rank and spend_share.

    spend_share is what the device and all before it spend, of the total.
    Devices are sorted into ranges, one a task; each range is numbered and
    summed up on its own and then moved on by what the ranges before it hold.
    """
    shared_dir(log.sparkSession)
    price = F.col("winprice").cast("double")
    paid = log.where((F.col("uuid") != "") & (price > 0) & (price < float("inf")))
    totals = paid.groupBy("uuid").agg(F.round(F.sum(metric_amounts()["Expense"]), 6).alias("Expense"))
    order = [F.desc("Expense"), F.asc("uuid")]
    ranges = (totals.where(F.col("Expense").isNotNull()).repartitionByRange(*order)
              .select("*", F.spark_partition_id().alias("range"),
                      # Whole millionths add up to the same total in any order.
                      F.round(F.col("Expense") * 1_000_000).cast("decimal(38,0)").alias("amount")).checkpoint())
    # One row a range.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("sum"))
              .select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("devices"),
                      F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("spent"),
                      F.sum("sum").over(Window.partitionBy()).alias("total")))
    here = Window.partitionBy("range").orderBy(*order)
    spent = F.col("spent") + F.sum("amount").over(here.rowsBetween(Window.unboundedPreceding, 0))
    return (ranges.join(F.broadcast(starts), "range")
            .select("uuid", "Expense", (F.col("devices") + F.row_number().over(here)).alias("spend_rank"),
                    (spent.cast("double") / F.col("total").cast("double")).alias("spend_share")))


def audience_overlap(uses: DataFrame) -> DataFrame:
    """Estimated devices that each two apps share, and that each has alone.

    Takes app and device.  Every app's devices become one theta sketch of
    bounded size; sketches are intersected and subtracted, never the devices.
    Apps are dealt into parts, and every two parts meet in a group of their own.
    """
    shared_dir(uses.sparkSession)
    sketches = (uses.where(F.col("app").isNotNull() & F.col("device").isNotNull())
                .groupBy("app").agg(F.theta_sketch_agg("device", SKETCH).alias("sketch")).checkpoint())
    parts = -(-sketches.count() // APPS_TOGETHER) or 1
    dealt = (sketches.withColumn("part", F.pmod(F.xxhash64("app"), F.lit(parts)))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
             .select("app", "sketch", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))
    a, b = dealt.alias("a"), dealt.alias("b")
    # Two apps of one part meet in the group that the part has for itself.
    pairs = a.join(b, (F.col("a.low") == F.col("b.low")) & (F.col("a.high") == F.col("b.high"))
                   & (F.col("a.app") < F.col("b.app"))
                   & ((F.col("a.part") != F.col("b.part")) | (F.col("a.low") == F.col("a.high"))))

    def devices(sketch):
        return F.theta_sketch_estimate(sketch)

    return pairs.select(F.col("a.app").alias("app_a"), F.col("b.app").alias("app_b"),
                        devices(F.theta_intersection("a.sketch", "b.sketch")).alias("shared_devices"),
                        devices(F.theta_difference("a.sketch", "b.sketch")).alias("only_a"),
                        devices(F.theta_difference("b.sketch", "a.sketch")).alias("only_b"))
