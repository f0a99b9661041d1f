"""IP geolocation: matching client addresses to IP ranges.

A plain ``BETWEEN`` join has no equality key, so Spark can only run it as a
nested-loop join (hits x ranges comparisons).  Here every range is listed
once per fixed-width block of addresses it touches, every hit carries the
block of its address, and the join is an equi-join on the block with the
``BETWEEN`` kept as a join condition.  A hit has exactly one block, so no
row is duplicated; disjoint IPv4 ranges add at most one extra row per block
boundary they cross (at most 2^(32 - bucket_bits) in total).  Spark then
broadcasts the exploded ranges when a count shows them small and runs a
sort-merge join otherwise, where adaptive execution splits a block made hot
by one busy address.

Overlap checks use the same blocks: two ranges that share an address both
appear in the block holding the later start, so the check is a sorted
window per block instead of a comparison of all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.ip import ip_bucket
from logscope.operators.frequency import top_n_per_group
from logscope.operators.joins import MAX_BROADCAST_ROWS, fits_broadcast, sized_side

DEFAULT_BUCKET_BITS = 16


def ranges_by_bucket(rules: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Each well-formed range once per address block it touches, with ``bucket``.

    Ranges with start_num > end_num cover no address and are left out.
    """
    valid = rules.where(F.col("start_num") <= F.col("end_num"))
    return valid.withColumn(
        "bucket",
        F.explode(F.sequence(ip_bucket("start_num", bucket_bits), ip_bucket("end_num", bucket_bits))),
    )


def range_join(hits: DataFrame, rules: DataFrame, how: str = "inner",
               bucket_bits: int = DEFAULT_BUCKET_BITS,
               rule_cols: tuple[str, ...] = ("line_no", "province", "city"),
               broadcast_rules: bool | None = None, spread: int = 1) -> DataFrame:
    """Hits joined to every range holding their ``ip_num`` (bounds inclusive).

    ``how='inner'`` drops hits in no range and gives one row per matching
    range; ``how='left'`` keeps unmatched hits with null range columns.
    Range columns are prefixed ``rule_``.  By default the exploded range
    table is counted and broadcast only when small (``joins.sized_side``);
    ``broadcast_rules`` True or False skips the count for a table whose size
    the caller already checked.

    ``spread`` deals the hits of each block to that many tasks, which all get
    the block's ranges.  Streams need it for busy addresses, as their plans
    are not adapted to the data.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    exploded = ranges_by_bucket(rules, bucket_bits).select(
        F.col("bucket").alias("_rule_bucket"),
        F.col("start_num").alias("_rule_start"),
        F.col("end_num").alias("_rule_end"),
        *[F.col(c).alias(f"rule_{c}") for c in rule_cols],
    )
    if spread > 1:
        exploded = exploded.withColumn("_rule_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    if broadcast_rules is None:
        exploded = sized_side(exploded)
    elif broadcast_rules:
        exploded = F.broadcast(exploded)
    keyed = hits.withColumn("_hit_bucket", ip_bucket("ip_num", bucket_bits))
    cond = (
        (keyed["_hit_bucket"] == exploded["_rule_bucket"])
        & (keyed["ip_num"] >= exploded["_rule_start"])
        & (keyed["ip_num"] <= exploded["_rule_end"])
    )
    if spread > 1:
        # The seed makes a repeated task deal its hits as before.
        keyed = keyed.withColumn("_hit_part", F.floor(F.rand(1) * spread).cast("int"))
        cond = cond & (keyed["_hit_part"] == exploded["_rule_part"])
    joined = keyed.join(exploded, cond, how)
    return joined.drop("_hit_bucket", "_hit_part", "_rule_bucket", "_rule_part", "_rule_start", "_rule_end")


def broadcastable_ranges(rules: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS,
                         max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Count the exploded ranges (one small job) and say whether they are few
    enough to broadcast."""
    return fits_broadcast(ranges_by_bucket(rules, bucket_bits), max_rows)


def overlapping_starts(rules: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Ranges whose start lies inside an earlier range (by start, then line_no).

    Runs as a window per address block: a range overlaps an earlier one
    exactly when, in the block of its start, the largest end among earlier
    ranges reaches its start.
    """
    exploded = ranges_by_bucket(rules, bucket_bits).select("bucket", "start_num", "end_num", "line_no")
    earlier = Window.partitionBy("bucket").orderBy("start_num", "line_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    marked = exploded.withColumn("_max_end_before", F.max("end_num").over(earlier))
    in_own_block = F.col("bucket") == ip_bucket("start_num", bucket_bits)
    return marked.where(in_own_block & (F.col("_max_end_before") >= F.col("start_num"))).drop("_max_end_before")


def overlap_pairs(rules: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Pairs of ranges sharing at least one address.

    rule_a < rule_b (line numbers) with the shared interval.  Only ranges
    that overlap something are compared, and only with the ranges of their
    own block, so a disjoint library costs one sorted pass.
    """
    exploded = ranges_by_bucket(rules, bucket_bits)
    late = overlapping_starts(rules, bucket_bits).select(
        F.col("line_no").alias("b_line"), F.col("start_num").alias("b_start"),
        F.col("end_num").alias("b_end"), F.col("bucket").alias("b_bucket"),
    )
    early = exploded.select(
        F.col("line_no").alias("a_line"), F.col("start_num").alias("a_start"),
        F.col("end_num").alias("a_end"), F.col("bucket").alias("a_bucket"),
    )
    before = (F.col("a_start") < F.col("b_start")) | (
        (F.col("a_start") == F.col("b_start")) & (F.col("a_line") < F.col("b_line"))
    )
    pairs = late.join(
        early,
        (F.col("a_bucket") == F.col("b_bucket")) & before & (F.col("a_end") >= F.col("b_start")),
        "inner",
    )
    return pairs.select(
        F.least("a_line", "b_line").alias("rule_a"),
        F.greatest("a_line", "b_line").alias("rule_b"),
        F.col("b_start").alias("overlap_start"),
        F.least("a_end", "b_end").alias("overlap_end"),
    )


def check_disjoint(rules: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> None:
    """Raise ValueError if two ranges share an address.

    Runs one job and brings back at most one row.
    """
    bad = overlapping_starts(rules, bucket_bits).select("line_no").limit(1).collect()
    if bad:
        raise ValueError(f"IP ranges overlap: range on line {bad[0]['line_no']} starts inside an earlier range")


def range_lookup(hits: DataFrame, rules: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS,
                 check: bool = True) -> DataFrame:
    """Each hit with the province of the one range holding it, or null.

    With ``check`` the ranges are first verified to be disjoint, so every
    hit gets at most one range; overlapping ranges fail the job.
    """
    if check:
        check_disjoint(rules, bucket_bits)
    return range_join(hits, rules, "left", bucket_bits, rule_cols=("province",)).withColumnRenamed(
        "rule_province", "province"
    )


def unmatched_hits(hits: DataFrame, rules: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Hits whose address lies in no range (an anti-join on the block key)."""
    exploded = ranges_by_bucket(rules, bucket_bits).select(
        F.col("bucket").alias("_rule_bucket"), F.col("start_num").alias("_rule_start"),
        F.col("end_num").alias("_rule_end"),
    )
    exploded = sized_side(exploded)
    keyed = hits.withColumn("_hit_bucket", ip_bucket("ip_num", bucket_bits))
    cond = (
        (keyed["_hit_bucket"] == exploded["_rule_bucket"])
        & (keyed["ip_num"] >= exploded["_rule_start"])
        & (keyed["ip_num"] <= exploded["_rule_end"])
    )
    return keyed.join(exploded, cond, "left_anti").drop("_hit_bucket")


def top_city_per_province(rules: DataFrame) -> DataFrame:
    """For each province, the city with the most ranges (ties by city ascending)."""
    counts = rules.groupBy("province", "city").agg(F.count(F.lit(1)).alias("n"))
    return top_n_per_group(counts, "province", "city", k=1).select("province", "city", "n")
