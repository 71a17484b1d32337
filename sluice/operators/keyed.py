"""Operators on keyed readings ``(seq, key, value, event_ms)``.

Keys compare exactly: case, leading spaces and the empty key are significant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.running import range_bucket, running_total

SUM_TYPE = "decimal(38,0)"


def latest_value_per_key(rows: DataFrame) -> DataFrame:
    """Per key, the seq and value of its row with the greatest seq.

    ``max`` and ``max_by`` over fixed-width columns run as a hash aggregate
    that combines map-side, so a key holding a large share of the rows costs
    one partial row per task.  Rows sharing a seq are identical copies.
    """
    return rows.groupBy("key").agg(F.max("seq").alias("seq"), F.max_by("value", "seq").alias("value"))


def running_value_sum(rows: DataFrame, rows_per_bucket: int = 200_000) -> DataFrame:
    """Per input row, the key's sum of values so far in seq order, as DECIMAL(38,0)."""
    bucket = range_bucket(rows.select("seq"), "seq", rows_per_bucket)
    out = running_total(rows.select("seq", "key", "value"), keys=["key"], order=["seq"], bucket=bucket,
                        value=F.col("value"), out="running_sum", out_type=SUM_TYPE)
    return out.select("seq", "key", "running_sum")


def epoch_seconds(ms: str) -> F.Column:
    """Epoch milliseconds to seconds, truncating toward zero (-1999 gives -1)."""
    return F.call_function("div", F.col(ms), F.lit(1000)).cast("long")


def clock_seconds(rows: DataFrame) -> DataFrame:
    """``seq, value, seconds`` for every row; NULL stays NULL."""
    return rows.select("seq", "value", epoch_seconds("value").alias("seconds"))


def hour_of_millis(ms: str) -> F.Column:
    """Start of the UTC hour holding an epoch-millisecond instant."""
    c = F.col(ms)
    return F.timestamp_millis(c - F.pmod(c, F.lit(3_600_000)))


def approx_distinct_keys_per_hour(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct keys per UTC hour of event time."""
    return (rows.groupBy(hour_of_millis("event_ms").alias("hour_start"))
            .agg(F.approx_count_distinct("key", rsd).cast("long").alias("distinct_keys")))
