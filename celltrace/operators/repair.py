"""Repair the raw event log: each line once, antennas and tiles put right, unusable lines set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.functions.coords import expected_tile
from celltrace.schemas import LOG_COLUMNS

# The antenna's number in the name of its file.
ANTENNA_FILE = r"Antenna(\d+)_MNO_MNO1\.csv$"
REQUIRED = ["t", "antenna_id", "event_code", "phone_id", "x", "y"]


def repair_log(log: DataFrame, grid: dict) -> tuple[DataFrame, DataFrame]:
    """The usable lines, repaired, and the others as they were read, with ``missing``, the names of their missing columns.

    Lines with the same file and number are one line. A missing antenna is taken from the
    file's name. The tile is worked out from the position, whatever was reported; it is null
    outside the grid. Repairing a repaired log changes nothing.
    """
    lines = log.select(*LOG_COLUMNS).dropDuplicates(["source_file", "line_no"])
    named = F.regexp_extract("source_file", ANTENNA_FILE, 1).try_cast("int")
    antenna = F.coalesce("antenna_id", named)
    missing = F.array_compact(F.array(*[F.when((antenna if c == "antenna_id" else F.col(c)).isNull(), c) for c in REQUIRED]))
    checked = lines.withColumn("missing", missing)
    tile = expected_tile(F.col("x"), F.col("y"), {k: F.lit(v) for k, v in grid.items()})
    usable = checked.where(F.size("missing") == 0).withColumns({"antenna_id": antenna, "tile_id": tile}).select(*LOG_COLUMNS)
    return usable, checked.where(F.size("missing") > 0)


REPAIR_EVENT_LOG_SQL = r"""
SELECT source_file, line_no, t, antenna_id, event_code, phone_id, x, y,
       CASE WHEN c >= 0 AND c < tiles_x AND r >= 0 AND r < tiles_y THEN CAST(r * tiles_x + c AS INTEGER) END AS tile_id
FROM (
  SELECT DISTINCT source_file, line_no, t, event_code, phone_id, x, y, tiles_x, tiles_y,
         COALESCE(antenna_id, TRY_CAST(regexp_extract(source_file, 'Antenna(\d+)_MNO_MNO1\.csv$', 1) AS INTEGER)) AS antenna_id,
         floor((x - origin_x) / tile_dim_x) AS c, floor((y - origin_y) / tile_dim_y) AS r
  FROM antenna_logs, tile_grid)
WHERE t IS NOT NULL AND antenna_id IS NOT NULL AND event_code IS NOT NULL AND phone_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
"""
