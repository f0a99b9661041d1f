"""Complete token, URL, key and JSON jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.text import split_trimmed
from logscope.operators import frequency
from logscope.plans.common import materialize, output_dir
from logscope.sinks import files
from logscope.sources import json_lines
from logscope.sources.tables import read_table


def region_token_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts of comma-separated tokens, written as ``(token,count)`` lines in
    descending token order."""
    counts = materialize(frequency.token_counts(read_table(spark, data_dir, "region_token_lines")))
    order = [F.desc("token")]
    line = files.pair_text(F.col("token"), F.col("n").cast("string"))
    files.write_sorted_text(counts, output_dir(spark, "region_token_counts", out_dir), line, order)
    return counts.orderBy(*order)


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token with its line and position."""
    return frequency.explode_tokens(read_table(spark, data_dir, "region_token_lines"))


def approx_top_tokens(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Tokens holding at least ``min_share`` of all tokens."""
    lines = read_table(spark, data_dir, "region_token_lines")
    tokens = lines.select(F.explode(split_trimmed("value", ",")).alias("token"))
    return frequency.heavy_hitters(tokens, "token", min_share)


def teacher_top3_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most visited teachers in each subject."""
    return frequency.teacher_top3_per_subject(read_table(spark, data_dir, "teacher_visit_lines"))


def teacher_top3_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most visited teachers over all subjects."""
    return frequency.teacher_top3_overall(read_table(spark, data_dir, "teacher_visit_lines"))


def url_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject and teacher of every visit."""
    return frequency.url_dimensions(read_table(spark, data_dir, "teacher_visit_lines"))


def skewed_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per leading tab-separated key."""
    return frequency.leading_key_counts(read_table(spark, data_dir, "keyed_event_lines"))


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles as a table with a schema inferred from all JSON-object lines."""
    return json_lines.json_scan(read_table(spark, data_dir, "profile_json_lines"))


def json_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level profile fields with how often and in what kinds they occur."""
    return json_lines.field_inventory(read_table(spark, data_dir, "profile_json_lines"))


def json_corrupt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile lines that are not one complete JSON object."""
    return json_lines.corrupt_lines(read_table(spark, data_dir, "profile_json_lines"))
