"""Events matched and missed while they arrive: view-click pairs and silent users.

Both jobs keep only what later events can still need.  The watermark, the
newest event time read so far, tells what that is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

SLACK = "1 minute"  # events at the very time of the watermark would count as late
SPREAD = 4  # tasks that a user's views are dealt to


def _start(rows: DataFrame, output_path: str, checkpoint_path: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    """Append ``rows`` to Parquet files, each exactly once."""
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(output_path)


def start_view_click_matches(views: DataFrame, clicks: DataFrame, output_path: str, checkpoint_path: str,
                             within: str = "24 hours", spread: int = SPREAD, available_now: bool = True,
                             processing_time: str | None = None) -> StreamingQuery:
    """Write each pair of a view and a click of the same user at most ``within`` later.

    Takes two streams of event_id, user_id and ts.  A busy user's views are
    dealt to ``spread`` tasks, each of which sees all of the user's clicks.
    """
    ntz = "timestamp_ntz"
    viewed = (views.where("user_id IS NOT NULL AND ts IS NOT NULL")
              .select(F.col("event_id").alias("view_id"), F.col("user_id").alias("view_user"),
                      F.col("ts").cast("timestamp").alias("view_at"))
              .withWatermark("view_at", SLACK)
              .withColumn("view_part", F.pmod(F.xxhash64("view_id", "view_at"), F.lit(spread)).cast("int")))
    clicked = (clicks.where("user_id IS NOT NULL AND ts IS NOT NULL")
               .select(F.col("event_id").alias("click_id"), "user_id", F.col("ts").cast("timestamp").alias("click_at"))
               .withWatermark("click_at", SLACK)
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))))
    pairs = viewed.join(clicked, F.expr(
        f"view_user = user_id AND view_part = part AND click_at >= view_at AND click_at <= view_at + INTERVAL {within}"))
    return _start(pairs.select("view_id", "click_id", "user_id", F.col("view_at").cast(ntz).alias("view_at"),
                               F.col("click_at").cast(ntz).alias("click_at")),
                  output_path, checkpoint_path, available_now, processing_time)


def start_inactivity_alerts(events: DataFrame, output_path: str, checkpoint_path: str, silence: str = "48 hours",
                            available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Write an alert (user_id, last_seen) as soon as a user has been silent for more than ``silence``.

    A user's events less than that apart are one session.  It ends, and its
    row is written, once the newest event of any user lies beyond it; the
    user's own next event is not waited for.
    """
    timed = (events.where("user_id IS NOT NULL AND ts IS NOT NULL")
             .select("user_id", F.col("ts").cast("timestamp").alias("ts")).withWatermark("ts", "0 seconds"))
    # An event at exactly the end of the silence still belongs to the session.
    session = F.session_window("ts", f"{silence} 1 microsecond")
    alerts = timed.groupBy("user_id", session).agg(F.max("ts").alias("last_seen"))
    return _start(alerts.select("user_id", F.col("last_seen").cast("timestamp_ntz").alias("last_seen")),
                  output_path, checkpoint_path, available_now, processing_time)
