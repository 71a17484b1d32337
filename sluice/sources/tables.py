"""Fixed schemas for the input tables and a reader that applies them.

Schemas are declared, never inferred: the reader asks Parquet only for the
declared columns, and Catalyst prunes them further to what a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("ordering_key", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("delivery_attempt", T.IntegerType()),
    T.StructField("payload", T.BinaryType()),
])

KEY_UPDATES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("event_ms", T.LongType()),
])

LOG_ENTRIES = T.StructType([
    T.StructField("log_id", T.StringType()),
    T.StructField("idx", T.LongType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("written_at", T.TimestampType()),
])

LOG_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("log_id", T.StringType()),
    T.StructField("batch_pos", T.IntegerType()),
    T.StructField("idx", T.LongType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("submitted_at", T.TimestampType()),
])

LOG_CUTS = T.StructType([
    T.StructField("cut_id", T.LongType()),
    T.StructField("log_id", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("at_idx", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])

LOG_LOOKUPS = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("log_id", T.StringType()),
    T.StructField("idx", T.LongType()),
])

LOG_RANGES = T.StructType([
    T.StructField("range_id", T.LongType()),
    T.StructField("log_id", T.StringType()),
    T.StructField("from_idx", T.LongType()),
    T.StructField("to_idx", T.LongType()),
])

SEGMENT_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

TARGET_COLUMNS = T.StructType([
    T.StructField("column_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
])

SCHEMAS = {
    "text_lines": TEXT_LINES,
    "messages": MESSAGES,
    "key_updates": KEY_UPDATES,
    "log_entries": LOG_ENTRIES,
    "log_batches": LOG_BATCHES,
    "log_cuts": LOG_CUTS,
    "log_lookups": LOG_LOOKUPS,
    "log_ranges": LOG_RANGES,
    "segment_files": SEGMENT_FILES,
    "target_columns": TARGET_COLUMNS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of ``folder`` as a file stream with its declared schema.

    The table may be one file or a folder of part files; a file stream takes only a
    pattern for the former, so the path is written as one.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(folder, name)[:-1] + "[t]")
