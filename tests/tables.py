"""Locations of the test tables and DuckDB views over them."""

from __future__ import annotations

import os

import duckdb

TABLES = ["antenna_logs", "feed_messages", "position_messages", "position_store", "antenna_registry", "tile_grid"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required environment variable)."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def duck(scale: str = "sf0.01") -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir(scale)}/{t}.parquet')")
    return con
