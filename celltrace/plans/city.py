"""Jobs about a city's phones and antennas: the map of a view, people per tile, antenna sites, the repaired log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.operators.crowds import merge_crowds
from celltrace.operators.presence import present_phones, visitor_summaries, visitors
from celltrace.operators.quality import read_grid
from celltrace.operators.repair import repair_log
from celltrace.operators.sites import antenna_sites
from celltrace.plans.publishing import map_layers
from celltrace.session import work_dir
from celltrace.sources.files import read_table
from celltrace.sources.points import View, read_view, write_points

CITY_VIEW = View(450, 470, 4470, 4490)
MOST_POINTS = 500
PERIOD = (24, 47)


def map_view(spark: SparkSession, tables_dir: str, view: View = CITY_VIEW, most: int = MOST_POINTS) -> DataFrame:
    """The map of one view: its antennas, and at most 500 points for its phones, each with their number."""
    path = work_dir(spark, "map")
    write_points(map_layers(spark, tables_dir), path)
    return view_points(read_view(spark, path, view), view, most)


def view_points(layers: DataFrame, view: View, most: int) -> DataFrame:
    """Antennas as they are, with phones 0, and the view's phones merged where they crowd."""
    columns = ["layer", "label", "x", "y", "phones"]
    antennas = layers.where("layer = 'antenna'").withColumn("phones", F.lit(0).cast("long"))
    phones = merge_crowds(layers.where("layer = 'phone'"), view, most).withColumn("layer", F.lit("phone"))
    return antennas.select(*columns).unionByName(phones.select(*columns))


def hourly_tile_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per tile at the end of each hour; who they are and where is stored for each hour."""
    path = work_dir(spark, "present-phones")
    present_phones(read_table(spark, tables_dir, "antenna_logs")).write.parquet(path)
    return spark.read.parquet(path).groupBy("hour", "tile_id").agg(F.count(F.lit(1)).alias("phones"))


def tile_visitors(spark: SparkSession, tables_dir: str, first_hour: int = PERIOD[0], last_hour: int = PERIOD[1]) -> DataFrame:
    """Different phones per tile over a range of hours, from stored summaries per tile and hour."""
    path = work_dir(spark, "tile-summaries")
    summaries = visitor_summaries(read_table(spark, tables_dir, "antenna_logs"))
    summaries.repartitionByRange("hour", "tile_id").sortWithinPartitions("hour").write.parquet(path)
    return visitors(spark.read.parquet(path), first_hour, last_hour)


def estimate_antenna_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each antenna stands by its events, and how far from that its registered site is."""
    return antenna_sites(read_table(spark, tables_dir, "antenna_logs"), read_table(spark, tables_dir, "antenna_registry"))


def repair_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repaired event log, written as a table, with a quarantine table beside it for unusable lines."""
    path = work_dir(spark, "repaired-log")
    usable, others = repair_log(read_table(spark, tables_dir, "antenna_logs"), read_grid(read_table(spark, tables_dir, "tile_grid")))
    usable.write.parquet(f"{path}/events")
    others.write.parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/events")
