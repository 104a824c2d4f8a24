"""celltrace: phone tracking from cellular antenna events on Spark.

The package turns per-antenna event logs into a timestamped event stream,
computes each phone's mean, windowed and last-known position, counts activity
per antenna, map tile and tick, and publishes the results as keyed JSON
messages, versioned tables and map-ready datasets.

Layout:

* ``functions``  column expressions: strict parsing, JSON codecs, time, coordinates.
* ``operators``  DataFrame -> DataFrame building blocks (filters, counts, ranking,
  frames, merges, windows, data-quality checks).
* ``sources``    readers: tables, per-antenna CSV folders, file-backed topics,
  versioned tables.
* ``sinks``      writers: CSV, tick-partitioned folders, single JSON array files.
* ``streaming``  Structured Streaming jobs: running means, latest state, replays.
* ``plans``      end-to-end jobs over a folder of tables, one per published query.
"""

__version__ = "0.1.0"
