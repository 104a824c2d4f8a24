"""A lasting event history from the message stream, with unusable messages set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.functions.parsing import parse_delimited
from celltrace.operators.quality import PARSED_MESSAGES_SQL
from celltrace.schemas import EVENT_COLUMNS
from celltrace.session import use_utc, work_dir
from celltrace.sources.topics import FEED_SCHEMA, read_message_stream
from celltrace.streaming.runner import changelog_writer, read_changelog, run_available
from celltrace.streaming.tracking import feed_topic

HISTORY_COLUMNS = [*EVENT_COLUMNS, "event_time"]


def is_usable() -> Column:
    """Whether a parsed message has all fields but the tile, which positions outside the grid lack."""
    usable = F.lit(True)
    for c in HISTORY_COLUMNS:
        if c != "tile_id":
            usable &= F.col(c).isNotNull()
    return usable


def archive_events(spark: SparkSession, topic, folder: str, files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Archive all messages that the topic holds now; returns (history, quarantine) as stored so far.

    ``folder``/history grows by the events not seen before, whatever their text,
    offset or arrival time; ``folder``/quarantine takes unusable messages
    unchanged. Both resume from their checkpoints, so calling this again goes on
    after the last message. Every event stays in the state store, since a message
    can be sent again at any time.
    """
    use_utc(spark)

    def parsed() -> DataFrame:
        return parse_delimited(read_message_stream(spark, topic, files_per_trigger), keep=FEED_SCHEMA.names, diagnostics=True)

    # Adding 0.0 turns -0.0 into 0.0, so that the two are one position.
    events = parsed().where(is_usable()).withColumns({c: F.col(c) + F.lit(0.0) for c in ("x", "y")})
    streams = {"history": events.select(*HISTORY_COLUMNS).dropDuplicates(),
               "quarantine": parsed().where(~is_usable()).select(*FEED_SCHEMA.names)}
    for name, stream in streams.items():
        run_available(stream, f"{folder}/{name}-checkpoint", changelog_writer(f"{folder}/{name}"), "append")
    return tuple(read_changelog(spark, f"{folder}/{name}", s.schema).drop("batch") for name, s in streams.items())


def archive_feed_events(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The event history of the stored feed, each event once."""
    history, _ = archive_events(spark, feed_topic(tables_dir), work_dir(spark, "archive"), files_per_trigger)
    return history


ARCHIVE_FEED_EVENTS_SQL = f"""
SELECT DISTINCT t, antenna_id, event_code, phone_id, x, y, tile_id, event_time FROM ({PARSED_MESSAGES_SQL})
WHERE t IS NOT NULL AND antenna_id IS NOT NULL AND event_code IS NOT NULL AND phone_id IS NOT NULL
  AND x IS NOT NULL AND y IS NOT NULL AND event_time IS NOT NULL
"""
