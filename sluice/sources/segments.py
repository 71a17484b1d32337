"""Reading log segment directories straight from storage, and writing them.

``binaryFile`` lists every file under a root folder (recursively) and reads
each file's bytes as one row, so the segment operators take the same
``(path, modified_at, length, content)`` listing whether it comes from storage
or from a table.  Contents are read file by file, which keeps memory bounded
even for segments of tens of megabytes.

Storage listings skip hidden names (starting with ``.`` or ``_``), which are
never segments, and empty files.  An empty segment holds no records, so the
import is the same; an empty ``.START`` or ``.END`` marker, however, is not
seen, and its directory is read as if the marker were absent.

Files are written by the tasks that hold them, each under its log's own directory.  A file
appears under its name only when it is complete, so a task that is lost and run again
leaves the same files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import ship_package


def read_segment_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as ``path, modified_at, length, content``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select("path", F.col("modificationTime").alias("modified_at"), "length", "content")


def write_segment_files(files: DataFrame, root: str) -> DataFrame:
    """Write every row's ``content`` to ``<root>/<log_id>/<file_name>`` once the result is computed; rows pass unchanged.

    Characters of a log's name that don't belong in a directory's name are percent-encoded.
    """
    ship_package(files.sparkSession)
    uri = f"file://{root[5:]}" if root.startswith("file:/") and not root.startswith("file://") else root

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for log_id, name, content in zip(*(batch.column(c) for c in ("log_id", "file_name", "content")), strict=True):
                # A name of dots alone would be another directory.
                folder = f"{base}/{quote(log_id.as_py(), safe='') if log_id.as_py().strip('.') else log_id.as_py().replace('.', '%2E') or '%'}"
                part = f"{folder}/.{name}.{uuid.uuid4().hex}"
                system.create_dir(folder)
                with system.open_output_stream(part, compression=None) as out:
                    out.write(content.as_buffer())
                system.move(part, f"{folder}/{name}")
            yield batch

    return files.mapInArrow(write, files.schema)
