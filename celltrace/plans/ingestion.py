"""Preparation: per-antenna event files to the timestamped ingestion log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celltrace.operators.ranking import ingestion_log
from celltrace.schemas import DEFAULT_BASE_TIME, INGESTION_SCHEMA
from celltrace.session import use_utc
from celltrace.sinks.files import write_csv
from celltrace.sources.files import scan_csv_typed, scan_event_files


def build_ingestion_log(spark: SparkSession, events_dir: str, out_dir: str,
                        base: str = DEFAULT_BASE_TIME) -> DataFrame:
    """Union the per-antenna event files, clock each tick, write the log as CSV.

    Reads every per-antenna file under ``events_dir`` in one scan with the
    declared schema (other files are skipped), gives the i-th distinct tick the
    time base + i minutes as 'MM-dd-yyyy HH:mm:ss' text, writes the
    eight-column log with header lines to ``out_dir`` and returns it as read back.
    """
    use_utc(spark)
    write_csv(ingestion_log(scan_event_files(spark, events_dir), base), out_dir)
    return scan_csv_typed(spark, out_dir, INGESTION_SCHEMA)
