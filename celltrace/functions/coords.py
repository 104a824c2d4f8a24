"""Coordinate helpers: units, point geometry and tile numbering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltrace.schemas import METRES_PER_KM


def to_km(c: Column) -> Column:
    """Metres to kilometres as DOUBLE; null stays null."""
    return c.cast("double") / F.lit(METRES_PER_KM)


def point(x: Column, y: Column) -> Column:
    """A point geometry as struct<x, y>, null when either coordinate is null."""
    return F.when(x.isNotNull() & y.isNotNull(), F.struct(x.alias("x"), y.alias("y")))


def point_wkt(x: Column, y: Column) -> Column:
    """WKT text 'POINT (X Y)' with six decimals, null when either coordinate is null."""
    return F.when(x.isNotNull() & y.isNotNull(), F.format_string("POINT (%.6f %.6f)", x, y))


def expected_tile(x: Column, y: Column, grid: dict) -> Column:
    """Row-major tile of a position on the grid, null outside it or without a position.

    ``grid`` holds origin_x, origin_y, tile_dim_x, tile_dim_y, tiles_x, tiles_y,
    either as values or as columns.
    """
    col_no = F.floor((x - grid["origin_x"]) / grid["tile_dim_x"])
    row_no = F.floor((y - grid["origin_y"]) / grid["tile_dim_y"])
    inside = (col_no >= 0) & (col_no < grid["tiles_x"]) & (row_no >= 0) & (row_no < grid["tiles_y"])
    return F.when(x.isNotNull() & y.isNotNull() & inside, (row_no * grid["tiles_x"] + col_no).cast("int"))
