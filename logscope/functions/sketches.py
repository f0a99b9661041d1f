"""Mergeable sketches for approximate aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(value: Column, lg_k: int = 12) -> Column:
    """Aggregate estimating the distinct non-null values; near exact for small groups."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)), F.lit(0)).cast("bigint")
