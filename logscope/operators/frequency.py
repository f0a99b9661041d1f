"""Frequencies and rankings: token counts, key counts, top N overall and per group.

Counting is always ``groupBy().count()``: the partial aggregate before the
shuffle collapses a hot key to one row per map task, so a key that holds a
third of the input costs no more network than any other.  Rankings run on
the counted rows, never on the raw input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.text import prefix_until, split_trimmed
from logscope.functions.url import url_subject, url_teacher


def explode_tokens(lines: DataFrame, sep: str = ",", keep: tuple[str, ...] = ("line_no",),
                   token: str = "token") -> DataFrame:
    """One row per token: ``keep`` columns, pos (0-based) and the token.

    Lines are split at every ``sep`` after all ``sep`` at their end are
    removed: an empty line gives one token '', a line of only separators
    gives none, and leading or doubled separators give '' tokens.
    """
    return lines.select(*keep, F.posexplode(split_trimmed("value", sep)).alias("pos", token)).withColumn(
        "pos", F.col("pos").cast("int")
    )


def token_counts(lines: DataFrame, sep: str = ",", token: str = "token", count: str = "n") -> DataFrame:
    """Occurrences of each distinct token over all lines."""
    tokens = lines.select(F.explode(split_trimmed("value", sep)).alias(token))
    return tokens.groupBy(token).agg(F.count(F.lit(1)).alias(count))


def leading_key_counts(lines: DataFrame, sep: str = "\t", key: str = "id") -> DataFrame:
    """Lines per leading key: the text up to the first ``sep`` (all of it without one)."""
    keys = lines.select(prefix_until("value", sep).alias(key))
    return keys.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def url_dimensions(visits: DataFrame, keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Subject and teacher of every visit URL (null where a field is missing)."""
    return visits.select(*keep, url_subject("value").alias("subject"), url_teacher("value").alias("teacher"))


def top_n_per_group(counts: DataFrame, group: str, item: str, k: int = 3, count: str = "n") -> DataFrame:
    """The ``k`` items with the largest count in each group, ties by item ascending.

    Spark plans the ``rank <= k`` filter as a window group limit, keeping
    at most ``k`` rows per group and task before the shuffle.
    """
    order = Window.partitionBy(group).orderBy(F.desc(count), F.asc(item))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def top_n(counts: DataFrame, item: str, k: int = 3, count: str = "n",
          tie_break: Column | None = None) -> DataFrame:
    """The ``k`` rows with the largest count over everything, ranked 1..k.

    Planned as a take-ordered: each task keeps its own top ``k`` and only
    those reach the final merge.
    """
    tie = tie_break if tie_break is not None else F.asc(item)
    best = counts.orderBy(F.desc(count), tie).limit(k)
    # At most k rows remain, so numbering them in one partition is cheap.
    order = Window.orderBy(F.desc(count), tie)
    return best.withColumn("rank", F.row_number().over(order).cast("int"))


def visit_counts(visits: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Visits per ``by`` columns of the URL dimensions."""
    dims = url_dimensions(visits, keep=())
    return dims.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))


def teacher_top3_per_subject(visits: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most visited teachers in each subject."""
    counts = visit_counts(visits, ("subject", "teacher"))
    return top_n_per_group(counts, "subject", "teacher", k)


def teacher_top3_overall(visits: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most visited teachers over all subjects."""
    counts = visit_counts(visits, ("teacher",))
    return top_n(counts, "teacher", k).select("teacher", "n", "rank")


# Smallest support Spark's frequent-items sketch accepts.
MIN_SKETCH_SUPPORT = 1e-4


def heavy_hitters(tokens: DataFrame, token: str, min_share: float = 0.01) -> DataFrame:
    """Tokens holding at least ``min_share`` of all tokens, with exact counts.

    Two passes, both in bounded memory:

    1. Spark's frequent-items sketch (Karp, Schenker and Papadimitriou)
       keeps at most ``1 / support`` counters per task and merges them; with
       ``support`` just below ``min_share`` every qualifying token is among
       its candidates.  Only the merged candidate list, at most
       ``1 / support`` values, reaches the driver.
    2. One aggregation counts each candidate and all tokens together, so
       the shuffle carries at most ``1 / support + 1`` rows per task.

    The counts are exact; tokens between the sketch's support and
    ``min_share`` are filtered out.
    """
    support = min_share * 0.9
    if support < MIN_SKETCH_SUPPORT:
        # Too many counters for a sketch: count every token exactly instead.
        counts = tokens.groupBy(token).agg(F.count(F.lit(1)).alias("n"))
        return counts.where(F.col("n") >= counts.agg(F.sum("n")).scalar() * F.lit(min_share))
    row = tokens.select(token).stat.freqItems([token], support).first()
    candidates = list(row[0]) if row is not None and row[0] is not None else []
    if not candidates:
        return tokens.sparkSession.createDataFrame([], tokens.select(token).schema.add("n", "bigint"))
    is_candidate = F.col(token).isin(candidates)
    grouped = tokens.select(F.when(is_candidate, F.col(token)).alias("_cand"), is_candidate.alias("_is_cand"))
    counts = grouped.groupBy("_cand", "_is_cand").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("_is_cand") & (F.col("n") >= total * F.lit(min_share))).select(
        F.col("_cand").alias(token), "n"
    )
