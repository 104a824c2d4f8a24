"""Convert legacy ARC crawl archives to WARC, and read WARC archives.

An ARC archive begins with a version block, which says how the header lines of its
records look: version 1 has five fields (URL, IP address, date, content type,
length), version 2 ten, with the length last again. The record's block follows the
line, as long as the length says. WARC wants more of each record: an identifier, a
date in another form, a type and a digest of the payload. The converter makes them
from the record itself, so converting an archive again gives the same records.

Spark reads each archive as one row, and its writer puts the records into WARC files:
a text file whose rows end in two line ends, which is just how WARC records end. So
lost tasks are written again by Spark's own committer.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from base64 import b32encode
from collections.abc import Callable, Iterator
from datetime import datetime
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.llm.common import map_batches, stored
from celltrace.operators.joins import join_dimension

# Fields of a record's header line by ARC version. URLs and content types may hold blanks.
ARC_LINES = {
    1: re.compile(rb"(\S.*) (\S+) (\d{4,17}) (.*) (\d+)\s*"),
    2: re.compile(rb"(\S.*) (\S+) (\d{4,17}) (.*) (?:\S+) (?:\S+) (?:\S+) (?:\S+) (?:\S+) (\d+)\s*"),
}
ARC_COLUMNS = {"archive": "string", "offset": "long", "record_id": "string", "record_type": "string", "target_uri": "string",
               "record_date": "string", "ip_address": "string", "content_type": "string", "payload_digest": "string",
               "payload_bytes": "long", "head": "binary", "payload": "binary"}
WARC_COLUMNS = {"archive": "string", "offset": "long", "record_id": "string", "record_type": "string", "target_uri": "string",
                "record_date": "string", "refers_to": "string", "payload_digest": "string", "payload_bytes": "long",
                "intact": "boolean", "head": "binary", "payload": "binary"}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BYTES_AT_ONCE = 1 << 24
# More revisits than this are joined by a shuffle instead of a broadcast (about 300 bytes each).
MOST_BROADCAST = 200_000


def opened(content: bytes) -> BinaryIO:
    """An archive's bytes as a stream, unpacked on the way if it is gzipped, whole or record by record."""
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers, up to and with the blank line, and payload; a block without headers is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end():]) if end else (block, b"")


def warc_date(digits: str, otherwise: str) -> str:
    """20240131235959 as 2024-01-31T23:59:59Z; parts that are missing are the earliest possible."""
    full = (digits + "00000101000000"[len(digits):])[:14]
    try:
        return datetime.strptime(full, "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return otherwise


def arc_records(archive: str, content: bytes) -> Iterator[tuple]:
    """The records of one ARC archive, with what WARC needs of them.

    Lines that are no header line of the archive's version are passed over, so a
    wrong length costs one record, not the rest of the archive. A record that is cut
    off at the archive's end is kept as far as it goes.
    """
    stream, version, made = opened(content), 1, "1970-01-01T00:00:00Z"
    name = archive.rsplit("/", 1)[-1]
    while True:
        at, line = stream.tell(), stream.readline()
        if not line:
            return
        description = line.startswith(b"filedesc:")
        found = (ARC_LINES[2].fullmatch(line) or ARC_LINES[1].fullmatch(line)) if description else ARC_LINES[version].fullmatch(line)
        if not found:
            continue
        url, ip, date, kind, length = (v.decode("utf-8", "replace") for v in found.groups())
        block = stream.read(int(length))
        date = warc_date(date, made)
        if description:
            version, made = 2 if block.startswith(b"2") else 1, date
            head, payload, kind_of_record = b"", block, "warcinfo"
        else:
            head, payload = split_http(block)
            kind_of_record = "response" if head else "resource"
        sha = digest(payload)
        identifier = uuid.uuid5(uuid.NAMESPACE_URL, f"{name} {at} {url} {date} {sha}")
        yield (archive, at, f"urn:uuid:{identifier}", kind_of_record, url, date, ip, kind, sha, len(payload), head, payload)


def warc_records(archive: str, content: bytes) -> Iterator[tuple]:
    """The records of one WARC archive. ``intact`` tells whether the payload has the digest that the record states."""
    stream = opened(content)
    while True:
        at, line = stream.tell(), stream.readline()
        if not line:
            return
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        head, payload = split_http(block)
        kind, stated = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        here = kind != "revisit"
        yield (archive, at, fields["warc-record-id"].strip("<>"), kind, fields.get("warc-target-uri"), fields["warc-date"],
               fields.get("warc-refers-to", "").strip("<>") or None, stated, len(payload) if here else None,
               digest(payload) == stated if here and stated else None, head, payload)


def read_archives(spark: SparkSession, path: str, columns: dict[str, str], parse: Callable[[str, bytes], Iterator[tuple]],
                  with_payload: bool) -> DataFrame:
    """All archives under ``path``, one row per record, in batches of bounded size."""
    if not with_payload:
        columns = {c: t for c, t in columns.items() if c != "payload"}

    def per_task():
        def run(batches):
            rows, size = [], 0
            for batch in batches:
                for archive, content in zip(*batch.columns):
                    for record in parse(archive.as_py(), content.as_py()):
                        rows.append(record[: len(columns)])
                        size += 500 + len(record[-2]) + len(record[-1]) * with_payload
                        if size > BYTES_AT_ONCE:
                            yield list(zip(*rows))
                            rows, size = [], 0
            if rows:
                yield list(zip(*rows))
        return run

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(files, columns, per_task)


def read_arc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records of all ARC archives under ``path``, plain or gzipped."""
    return read_archives(spark, path, ARC_COLUMNS, arc_records, with_payload)


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records of all WARC archives under ``path``, plain or gzipped."""
    return read_archives(spark, path, WARC_COLUMNS, warc_records, with_payload)


def find_revisits(records: DataFrame, order: Column, least_bytes: int) -> DataFrame:
    """Responses whose payload an earlier one has: archive, offset, and what they revisit.

    The first of equal payloads by ``order`` (ties: by identifier and place) stays a response.
    """
    place = ["archive", "offset"]
    known = stored(records.where((F.col("record_type") == "response") & (F.col("payload_bytes") >= least_bytes)).select(
        *place, "payload_digest", F.struct(order.alias("rank"), "record_id", *place, "target_uri", "record_date").alias("record")),
        "payload-digests")
    firsts = known.groupBy("payload_digest").agg(F.min("record").alias("first"), F.count(F.lit(1)).alias("copies"))
    copies = join_dimension(known, firsts.where("copies > 1").drop("copies"), "payload_digest", max_broadcast_rows=MOST_BROADCAST)
    return copies.where(~((F.col("first.archive") == F.col("archive")) & (F.col("first.offset") == F.col("offset")))).select(
        *place, F.col("first.record_id").alias("first_id"), F.col("first.target_uri").alias("first_uri"),
        F.col("first.record_date").alias("first_date"))


def warc_text(record: DataFrame) -> DataFrame:
    """WARC records as text, without the two line ends that close each."""
    def field(name: str, value: Column, shown: Column | None = None) -> Column:
        line = F.concat(F.lit(f"{name}: "), value)
        return line if shown is None else F.when(shown, line)

    revisit, info = F.col("record_type") == "revisit", F.col("record_type") == "warcinfo"
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    kind = F.when(info, "text/plain").when(F.length("head") > 0, "application/http;msgtype=response").otherwise(F.col("content_type"))
    lines = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), field("WARC-Type", F.col("record_type")),
        field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))), field("WARC-Date", F.col("record_date")),
        field("WARC-Target-URI", F.col("target_uri"), ~info),
        field("WARC-Filename", F.regexp_replace("target_uri", "^filedesc:/*", ""), info),
        field("WARC-IP-Address", F.col("ip_address"), ~info & ~F.col("ip_address").isin("-", "0.0.0.0")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest"), ~info),
        field("WARC-Profile", F.lit(SAME_PAYLOAD), revisit),
        field("WARC-Refers-To", F.concat(F.lit("<"), "first_id", F.lit(">")), revisit),
        field("WARC-Refers-To-Target-URI", F.col("first_uri"), revisit),
        field("WARC-Refers-To-Date", F.col("first_date"), revisit),
        field("Content-Type", kind), field("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    return record.select(F.concat(lines.cast("binary"), block).cast("string").alias("value"))


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, order: Column | None = None, least_bytes: int = 0) -> None:
    """Write all records of the ARC archives under ``arc_path`` as gzipped WARC archives to the new folder ``warc_path``.

    Of responses with equal payloads of at least ``least_bytes``, the first by ``order`` (a
    column over those of ``read_arc``; by default the oldest) is written whole, the others as
    revisits with their HTTP headers. Version blocks become warcinfo records, and blocks without
    HTTP headers resources. An archive without records gives none.
    """
    order = F.col("record_date") if order is None else order
    revisits = find_revisits(read_arc(spark, arc_path, with_payload=False), order, least_bytes)
    # Payloads are shuffled only if there are too many revisits to broadcast.
    records = join_dimension(read_arc(spark, arc_path), revisits, ["archive", "offset"], "left", max_broadcast_rows=MOST_BROADCAST)
    typed = records.withColumn("record_type", F.when(F.col("first_id").isNotNull(), "revisit").otherwise(F.col("record_type")))
    warc_text(typed).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(warc_path)


def with_referred(records: DataFrame, columns: list[str]) -> DataFrame:
    """Records of ``read_warc`` with ``referred``: the named columns of the record that a revisit refers to.

    Null for other records, and where the record is missing. Revisits take its payload's size.
    """
    records = stored(records.select(*[c for c in records.columns if c not in ("head", "payload")]), "archive-records")
    revisits = records.where("record_type = 'revisit'")
    named = records.where("record_type = 'response'").join(
        revisits.select(F.col("refers_to").alias("record_id")).distinct(), "record_id", "left_semi").select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("referred"), F.col("payload_bytes").alias("_bytes"))
    found = join_dimension(revisits, named.dropDuplicates(["refers_to"]), "refers_to", "left", max_broadcast_rows=MOST_BROADCAST)
    others = records.where("record_type != 'revisit'").withColumn("referred", F.lit(None).cast(named.schema["referred"].dataType))
    return others.unionByName(found.withColumn("payload_bytes", F.col("_bytes")).drop("_bytes"))
