"""Small file-system helpers through Hadoop's FileSystem API (any cluster file system).

They touch metadata only (listing names, checking existence, setting
modification times); data always moves through Spark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself has written."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def move_folder(spark: SparkSession, path: str, final_path: str) -> None:
    """Rename a folder, so that readers of its new parent see all of its files at once."""
    fs, p = _fs(spark, path)
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(final_path)):
        raise RuntimeError(f"can't move {path} to {final_path}")


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the data files under ``path`` (recursively), skipping markers."""
    fs, p = _fs(spark, path)
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if not name.startswith(("_", ".")):
            out.append(st.getPath().toString())
    return out


def set_modification_times(spark: SparkSession, files: list[str], start_ms: int, step_ms: int = 1000) -> None:
    """Give ``files`` increasing modification times in list order.

    A file stream picks up files in modification-time order, so this fixes the
    order in which staged files become micro-batches.
    """
    for i, f in enumerate(files):
        fs, p = _fs(spark, f)
        fs.setTimes(p, start_ms + i * step_ms, -1)
    if files:
        fs, p = _fs(spark, files[-1])
        if fs.getFileStatus(p).getModificationTime() != start_ms + (len(files) - 1) * step_ms:
            raise RuntimeError("this file system can't set modification times, so files can't be replayed in order")


def commit_folder(spark: SparkSession, final_path: str, write) -> bool:
    """Write a folder once: ``write(tmp)`` fills a fresh hidden folder beside
    ``final_path``, which is then renamed into place.

    If ``final_path`` already exists (an earlier attempt of the same batch or
    version committed it), nothing is written and False is returned. Readers
    skip names starting with '_', so a half-written attempt is never read.
    """
    if path_exists(spark, final_path):
        return False
    parent, name = final_path.rstrip("/").rsplit("/", 1)
    # Readers skip a name that starts with '_' only if it has no '='.
    tmp = f"{parent}/_attempt-{name.replace('=', '-')}-{uuid.uuid4().hex[:12]}"
    write(tmp)
    fs, src = _fs(spark, tmp)
    dst = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(final_path)
    if fs.exists(dst) or not fs.rename(src, dst):
        # Another attempt committed first; drop the copy this call made.
        fs.delete(src, True)
        return False
    return True


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_once(spark: SparkSession, path: str, text: str) -> bool:
    """Put a small text file in place by a rename; returns False if it was there already."""
    fs, final = _fs(spark, path)
    if fs.exists(final):
        return False
    parent, name = path.rsplit("/", 1)
    fs, tmp = _fs(spark, f"{parent}/_attempt-{name.replace('=', '-')}-{uuid.uuid4().hex[:12]}")
    stream = fs.create(tmp)
    stream.write(bytearray(text.encode()))
    stream.close()
    if fs.exists(final) or not fs.rename(tmp, final):
        fs.delete(tmp, False)
        return False
    return True
