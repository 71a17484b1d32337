"""Exactly-once micro-batch sinks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.session import fresh_dir

BATCH = "batch_id"
SHOWN = 20


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a write into ``folder`` completed: the job commit leaves a ``_SUCCESS`` marker."""
    try:
        spark.read.format("binaryFile").load(f"{folder}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def write_once(df: DataFrame, folder: str) -> None:
    """Write ``df`` into ``folder`` unless an earlier attempt already committed it.

    ``folder`` belongs to this one write.  An attempt that was cut short may have left
    data files without the commit marker; the next one replaces them.
    """
    if not is_committed(df.sparkSession, folder):
        df.write.mode("overwrite").parquet(folder)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> str:
    """Write one micro-batch's rows to ``folder/batch_id=<n>`` exactly once, also on a replay."""
    path = f"{folder}/{BATCH}={batch_id}"
    write_once(df, path)
    return path


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every row written by :func:`write_batch` (without the batch column)."""
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())


def print_rows(df: DataFrame, label: str) -> None:
    """Print every row as a line of JSON to text files in the shared scratch area, and the first lines here."""
    spark = df.sparkSession
    folder = fresh_dir(spark, "printed")
    df.select(F.to_json(F.struct(*df.columns))).write.text(folder)
    for (line,) in spark.read.text(folder).head(SHOWN):
        print(label, line)
    print(f"{label}: all rows are in {folder}")
