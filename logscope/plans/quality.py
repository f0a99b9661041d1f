"""Complete data-quality jobs over raw bid-log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logscope.operators import quality
from logscope.plans.common import output_dir
from logscope.sinks import files
from logscope.sources import bid_log as bid_log_source
from logscope.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bid_log_lines")


def bid_log_clean_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Map-only cleaning: keep lines with 85 fields after trailing empty ones
    are dropped, and write them as text, unchanged."""
    path = output_dir(spark, "bid_log_clean_lines", out_dir)
    kept = bid_log_source.clean_lines(_lines(spark, data_dir))
    files.write_text(kept, path, kept["value"])
    return kept


def bid_log_strict_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the cleaned lines that would make the strict load fail."""
    return bid_log_source.strict_rejects(_lines(spark, data_dir))


def bid_log_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file, counts of lines by what loading does with them."""
    return quality.load_quality(_lines(spark, data_dir))


def bid_log_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts held by two or more lines across all files."""
    return quality.duplicate_lines(_lines(spark, data_dir))


def bid_log_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose request date is before the day of their file."""
    return quality.late_lines(_lines(spark, data_dir))


def numeric_field_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric fields of kept lines that the lenient parse turns into 0."""
    return bid_log_source.coerced_fields(_lines(spark, data_dir))
