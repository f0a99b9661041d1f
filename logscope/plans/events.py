"""Complete jobs over user events (event_id, user_id, ts, event_type, props, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.operators import audience, sequences
from logscope.sources.tables import read_table


def ordered_ad_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ad view with the user's click and then purchase within a day."""
    return sequences.ordered_funnel(read_table(spark, data_dir, "events"))


def purchase_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the click that it is credited to."""
    return sequences.last_click(read_table(spark, data_dir, "events"))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated devices that each two apps share; the app of an event is its ``props``."""
    events = read_table(spark, data_dir, "events")
    return audience.audience_overlap(events.select(F.col("props").alias("app"), F.col("user_id").alias("device")))
