"""IP ranges as the fewest address blocks (CIDR) that hold the same addresses.

Ranges are cut at every 2^16 addresses and joined up within these cuts; cuts
that are covered whole are then joined up with each other.  No block but those
reaches beyond its cut, so both steps together give the smallest set, and no
task sorts more than one cut's ranges or one province's cuts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.operators.geo import DEFAULT_BUCKET_BITS, ranges_by_bucket

LAST_ADDRESS = (1 << 32) - 1
CUT = 1 << DEFAULT_BUCKET_BITS


def joined_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Ranges (first, end; end not included) of one key that touch or overlap, made one."""
    earlier = Window.partitionBy(*keys).orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    until = Window.partitionBy(*keys).orderBy("first", "end").rowsBetween(Window.unboundedPreceding, 0)
    begins = F.when(F.coalesce(F.col("first") > F.max("end").over(earlier), F.lit(True)), F.col("first"))
    return (ranges.withColumn("_begins", begins).withColumn("_run", F.max("_begins").over(until))
            .groupBy(*keys, "_run").agg(F.max("end").alias("end")).withColumnRenamed("_run", "first"))


def blocks_of(first: Column, end: Column, bits: int) -> Column:
    """The fewest aligned blocks, of at most 2^``bits``, that make up a range; an array of (at, bits).

    A block belongs to it if the block twice as large reaches beyond the range:
    for each size that is at most one at the left and one at the right.
    """
    def of_size(power: int) -> Column:
        size = F.lit(1 << power)
        left = F.ceil(first / size).cast("long")
        right = F.floor(end / size).cast("long") - 1
        # The left block is the second half of the next larger one, the right block the first half.
        found = F.array_compact(F.array(
            F.when((left % 2 == 1) & ((left + 1) * size <= end), left * size),
            F.when((right % 2 == 0) & (right * size >= first), right * size)))
        return F.transform(found, lambda at: F.struct(at.alias("at"), F.lit(power).alias("bits")))

    return F.flatten(F.array(*map(of_size, range(bits + 1))))


def address_blocks(rules: DataFrame, key: str = "province") -> DataFrame:
    """The shortest list of address blocks per ``key``: start_num, prefix_len and cidr.

    Takes ranges start_num to end_num, both included; those that end before
    they start hold nothing, and numbers outside 0 to 4294967295 are no
    addresses.
    """
    known = rules.select(key, F.greatest("start_num", F.lit(0)).alias("start_num"),
                         F.least("end_num", F.lit(LAST_ADDRESS)).alias("end_num"))
    begin = F.col("bucket") * CUT
    cut = ranges_by_bucket(known).select(key, "bucket", F.greatest("start_num", begin).alias("first"),
                                         F.least(F.col("end_num") + 1, begin + CUT).alias("end"))
    joined = joined_ranges(cut.distinct(), key, "bucket")
    whole = F.col("end") - F.col("first") == CUT
    runs = joined_ranges(joined.where(whole).select(key, "first", "end"), key)
    block = (joined.where(~whole).select(key, F.explode(blocks_of(F.col("first"), F.col("end"), 15)).alias("block"))
             .unionByName(runs.select(key, F.explode(blocks_of(F.col("first"), F.col("end"), 32)).alias("block"))))
    at = F.col("block.at")
    parts = [F.shiftright(at, shift).bitwiseAND(255).cast("string") for shift in (24, 16, 8, 0)]
    prefix = 32 - F.col("block.bits")
    return block.select(key, at.alias("start_num"), prefix.cast("int").alias("prefix_len"),
                        F.concat(F.concat_ws(".", *parts), F.lit("/"), prefix.cast("string")).alias("cidr"))
