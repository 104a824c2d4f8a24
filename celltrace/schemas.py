"""Declared schemas, column names and fixed formats of the antenna data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven data columns of an antenna event, in file order.
EVENT_COLUMNS = ["t", "antenna_id", "event_code", "phone_id", "x", "y", "tile_id"]

# An event log row also names the file and line it came from.
LOG_COLUMNS = ["source_file", "line_no", *EVENT_COLUMNS]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("t", T.IntegerType()),
        T.StructField("antenna_id", T.IntegerType()),
        T.StructField("event_code", T.IntegerType()),
        T.StructField("phone_id", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("tile_id", T.IntegerType()),
    ]
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        *EVENT_SCHEMA.fields,
    ]
)

# The ingestion log: an event plus its tick's clock time as text.
INGESTION_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField("timestamp", T.StringType())])

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("antenna_id", T.IntegerType()),
        T.StructField("t", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("mno_id", T.IntegerType()),
        T.StructField("tile_id", T.IntegerType()),
    ]
)

# Event codes of the simulator: attach, detach and still attached.
ATTACH = 0
DETACH = 1
STILL_ATTACHED = 2

# Header line of a per-antenna event file, as written by the simulator.
EVENT_FILE_HEADER = "t,AntennaId,EventCode,PhoneId,x,y,TileId"

# Header line of the ingestion log; it is replayed into the input topic as data.
MESSAGE_HEADER = "t,AntennaId,EventCode,PhoneId,x,y,TileId,timestamp"

# Clock text of the ingestion log and of input messages (Spark datetime pattern).
CLOCK_FORMAT = "MM-dd-yyyy HH:mm:ss"

# Name of the clock field, as header lines have it.
CLOCK_FIELD = "timestamp"

# Default clock base: tick 0 of a simulation run.
DEFAULT_BASE_TIME = "2024-01-01 00:00:00"

# Per-antenna event files end in a digit followed by this suffix.
EVENT_FILE_GLOB = "*[0-9]_MNO_MNO1.csv"

# Coordinates are metres in logs and kilometres in position messages.
METRES_PER_KM = 1000.0

# Fields of a message on the input topic, after parsing (name, Spark type).
MESSAGE_FIELDS = [
    ("t", "int"),
    ("antenna_id", "int"),
    ("event_code", "int"),
    ("phone_id", "bigint"),
    ("x", "double"),
    ("y", "double"),
    ("tile_id", "int"),
]
