"""Versioned tables on plain Parquet: each commit writes a complete new version.

Parquet has no MERGE, so an upsert writes the merged table as version ``n``
under ``<path>/v=<n>``. A version counts once Spark's job commit has written
its ``_SUCCESS`` marker; readers take the newest such version. A version is
written once; a retried micro-batch finds it committed and leaves it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celltrace.sources.fs import commit_folder, delete_folder, list_dir, path_exists


class VersionedTable:
    """A table kept as numbered, complete versions under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.own: list[int] = []  # versions that this object wrote

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version}"

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        out = []
        for name in list_dir(self.spark, self.path):
            if name.startswith("v=") and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def latest_version(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, version: int | None = None) -> DataFrame:
        v = self.latest_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.parquet(self.version_path(v))

    def commit(self, df: DataFrame, version: int) -> bool:
        """Write ``df`` as ``version`` unless that version is already committed.

        A version is computed from the version before it and one input batch,
        so a retried batch would write the same rows; keeping the first commit
        makes retries harmless without deleting anything.
        """
        written = commit_folder(self.spark, self.version_path(version), lambda tmp: df.write.parquet(tmp))
        if written:
            self.own.append(version)
        return written

    def drop_old(self, keep_last: int) -> None:
        """Delete versions that this object wrote, but for its newest ``keep_last`` (at least 2).

        For jobs that commit all the time. A reader may use an old version until it is dropped.
        """
        own = sorted(self.own)
        for version in own[:-max(2, keep_last)]:
            delete_folder(self.spark, self.version_path(version))
            self.own.remove(version)
