"""Event-time windows over parsed messages: tumbling and sliding means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.functions.coords import to_km
from celltrace.functions.parsing import parse_delimited
from celltrace.operators.basic import drop_detach_events


def kept_timed_rows(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed messages with an event time, detaches and codeless rows removed."""
    parsed = parse_delimited(messages, keep=keep or [], diagnostics=True).drop("n_fields")
    return drop_detach_events(parsed).where(F.col("event_time").isNotNull())


def windowed_mean(rows: DataFrame, size: str, slide: str | None = None,
                  time_col: str = "event_time") -> DataFrame:
    """Mean position (km) per phone and event-time window; works on batch and stream."""
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (
        rows.groupBy("phone_id", win.alias("w"))
        .agg(to_km(F.avg("x")).alias("x"), to_km(F.avg("y")).alias("y"))
        .select("phone_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "x", "y")
    )
