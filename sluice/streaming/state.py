"""What streaming jobs remember between micro-batches.

Counts and latest values are plain streaming aggregates: Spark's state store is the only place
that holds them, and :func:`state_table` reads it as a table.

Jobs that give every row a running total need the totals before the micro-batch.  Each
micro-batch writes the totals of all keys, starting from those that the one before it wrote.
Two folders take turns, so a micro-batch that is run again finds the same start.  Within a
micro-batch the totals are the batch operator's, which splits a hot key into ranges.  Rows must
arrive in order across micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.running import range_bucket, running_total
from sluice.streaming.sinks import is_committed, write_once

TOTAL = T.DecimalType(38, 0)


def state_table(spark: SparkSession, checkpoint: str, columns: Sequence[str]) -> DataFrame:
    """A streaming aggregate as of its last finished micro-batch, from the job's checkpoint folder.

    ``columns`` names the grouping columns and then the values that the aggregate keeps.
    """
    return spark.read.format("statestore").load(checkpoint).select("key.*", "value.*").toDF(*columns)


def start_from(rows: DataFrame, folder: str) -> None:
    """Give the first micro-batch of a job ``rows`` to start from; a restarted job keeps its first ones."""
    write_once(rows, f"{folder}/start")


def carried(spark: SparkSession, folder: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """What the micro-batch before ``batch_id`` left in ``folder``."""
    if batch_id == 0 and not is_committed(spark, f"{folder}/start"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/{'start' if batch_id == 0 else (batch_id - 1) % 2}")


def carry(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Leave ``rows`` for the micro-batch after ``batch_id``."""
    rows.write.mode("overwrite").parquet(f"{folder}/{batch_id % 2}")


def continue_totals(rows: DataFrame, key: str, folder: str, batch_id: int, order: Sequence[str], out: str,
                    value: Column | None = None) -> DataFrame:
    """Add ``out``: the key's running sum of ``value`` (a running count without one) over all micro-batches."""
    step = F.lit(1) if value is None else value
    before = carried(rows.sparkSession, folder, batch_id, T.StructType([T.StructField(key, T.StringType()), T.StructField("total", TOTAL)]))
    added = rows.select(key, F.coalesce(step.cast(TOTAL), F.lit(0)).cast(TOTAL).alias("total"))
    carry(before.unionByName(added).groupBy(key).agg(F.sum("total").cast(TOTAL).alias("total")), folder, batch_id)
    inside = running_total(rows, [key], order, range_bucket(rows, order[0]), step, "_inside", TOTAL.simpleString())
    start = before.select(key, F.col("total").alias("_before"))
    return inside.join(start, key, "left").select(
        *rows.columns, (F.coalesce("_before", F.lit(0)) + F.col("_inside")).cast(TOTAL).alias(out))
