"""Write web records as compressed WARC archives, and read archives back in splits.

Every record is a gzip member of its own, so a reader can start anywhere: a task
gets a byte range, looks for the first gzip magic in it that decompresses to a
WARC header, and owns every record that starts inside its range.  Archives of any
size are thus read by many tasks, each holding one record at a time.

Records with a payload that another record has are written as ``revisit`` records
without it: they name the record with the smallest id, keep the payload's digest,
and carry its length in their HTTP header.

Tasks write under new names, and only the files of tasks that succeeded are listed
in the result, so a repeated or lost task leaves no double records.  Files are opened
through Arrow's file systems (local, HDFS, S3, GCS).

A NULL payload is an empty one.  Records of a NULL id are all ``response`` if no
other record has their payload.  Rows that repeat a response's id and payload are
responses too.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.shared import written
from sluice.session import fresh_dir, ship_package

SPLIT_BYTES = 32 << 20
BATCH_BYTES = 8 << 20
_CHUNK = 1 << 20
_MAGIC = b"\x1f\x8b\x08"
_FILES = "path string, bytes long, records long"
_RECORDS = "record_id string, record_type string, refers_to string, target_uri string, payload_bytes long, payload_digest string"


def with_revisits(records: DataFrame, revisit_from_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest id with the same payload, or NULL for the record that keeps it.

    ``records`` has ``id``, ``target_uri`` and ``payload``.
    """
    keyed = records.withColumn("payload", F.coalesce("payload", F.lit(b""))).withColumn("sha1", F.sha1("payload"))
    first = keyed.where(F.octet_length("payload") >= revisit_from_bytes).groupBy("sha1").agg(F.min("id").alias("first"))
    return keyed.join(first, "sha1", "left").select(
        "id", "target_uri", "payload", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))


def _file(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/") and path[6:7] != "/" else path)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, target_uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One uncompressed WARC record with an HTTP response as its block."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if target_uri is not None:
        head.append("WARC-Target-URI: " + " ".join(target_uri.split()))
    if refers_to:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, id_prefix: str) -> DataFrame:
    """Write the records of ``with_revisits`` into ``folder`` and list the files: ``path, bytes, records``.

    The record of id 7 is named ``<id_prefix>7``.
    """
    ship_package(records.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, size, count = None, f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
        date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        name = lambda i: id_prefix + ("" if i is None else str(i))
        for batch in batches:
            for i in range(batch.num_rows):
                key, uri, payload, refers_to = (column[i].as_py() for column in batch.columns)
                if out is None:
                    system, place = _file(path)
                    system.create_dir(place.rpartition("/")[0])
                    out = system.open_output_stream(place, compression=None)  # each member is packed already
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                record = record_bytes(name(key), uri, payload, None if refers_to is None else name(refers_to), date)
                member = packer.compress(record) + packer.flush()
                out.write(member)
                size, count = size + len(member), count + 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "bytes": size, "records": count}])

    return written(records.select("id", "target_uri", "payload", "refers_to").mapInArrow(write, _FILES), "warc-files")


def _members(source, start: int, end: int, size: int) -> Iterator[bytes]:
    """Decompressed WARC records whose gzip members start in ``[start, end)``."""
    at = start
    while at < end:
        source.seek(at)
        chunk = source.read(min(_CHUNK, size - at))
        hit = chunk.find(_MAGIC)
        if hit < 0:
            at += max(1, len(chunk) - 2) if at + len(chunk) < size else len(chunk)
            continue
        at += hit
        if at >= end:
            return
        while at < end:  # members follow each other; after anything else the search goes on
            source.seek(at)
            opened, parts, used = zlib.decompressobj(31), [], 0
            try:
                while not opened.eof and (data := source.read(64 << 10 if not used else _CHUNK)):
                    parts.append(opened.decompress(data))
                    used += len(data)
                    if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
                        break
            except zlib.error:
                parts = []
            if not (opened.eof and parts and parts[0].startswith(b"WARC/")):
                at += 1
                break
            yield b"".join(parts)
            at += used - len(opened.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """The fields of a record; length and digest are those of the full payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields.get("content-length", len(rest)))]
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    revisit = fields.get("warc-type") == "revisit"
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return {
        "record_id": bare("warc-record-id"), "record_type": fields.get("warc-type"), "refers_to": bare("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
        "payload_bytes": int(_fields(http).get("content-length", 0)) if revisit else len(payload),
        "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2] if revisit else digest(payload),
        "payload": None if revisit else payload,
    }


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES, payloads: bool = True) -> DataFrame:
    """The records of archives listed as ``path, bytes``; ``payload`` is left out with ``payloads=False``."""
    spark = files.sparkSession
    ship_package(spark)
    splits = files.where("bytes > 0").select("path", "bytes", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    columns = _RECORDS + (", payload binary" if payloads else "")
    names = [c.split()[0] for c in columns.split(", ")]
    types = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string()) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for split in (row for batch in batches for row in batch.to_pylist()):
            system, place = _file(split["path"])
            with system.open_input_file(place) as source:
                stop = min(split["start"] + split_bytes, split["bytes"])
                for record in _members(source, split["start"], stop, split["bytes"]):
                    fields = parse_record(record)
                    rows.append({n: fields[n] for n in names})
                    held += len(record) if payloads else 200
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, types)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, types)

    tasks = max(1, splits.count())
    return splits.repartition(tasks, "path", "start").mapInArrow(read, columns)


def archive_folder(spark) -> str:
    """A new folder for archives in the area that all executors share."""
    return fresh_dir(spark, "warc")
