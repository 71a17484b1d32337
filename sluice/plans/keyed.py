"""Queries over the keyed readings in ``key_updates``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import keyed as ops
from sluice.sources.tables import read_table
from sluice.streaming.sinks import print_rows


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "key_updates")


def latest_value_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the value of its latest arrival (greatest seq)."""
    return ops.latest_value_per_key(_rows(spark, tables_dir))


def running_value_sum_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading, the key's running sum of values in arrival order."""
    return ops.running_value_sum(_rows(spark, tables_dir))


def clock_seconds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch-millisecond readings as epoch seconds, truncated toward zero; prints them."""
    out = ops.clock_seconds(_rows(spark, tables_dir))
    print_rows(out, "seconds")
    return out


def approx_distinct_keys_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys per UTC hour of event time."""
    return ops.approx_distinct_keys_per_hour(_rows(spark, tables_dir))


# ---------------------------------------------------------------- SQL statements of the same results

LATEST_VALUE_PER_KEY_SQL = """
SELECT key, seq, value FROM (
  SELECT key, seq, value, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM key_updates) WHERE rn = 1
"""

RUNNING_VALUE_SUM_PER_KEY_SQL = """
SELECT seq, key, coalesce(sum(value::DECIMAL(38,0)) OVER (PARTITION BY key ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::DECIMAL(38,0) AS running_sum
FROM key_updates
"""

CLOCK_SECONDS_SQL = """
SELECT seq, value, CASE WHEN value >= 0 THEN value // 1000 ELSE -((-value) // 1000) END::BIGINT AS seconds FROM key_updates
"""

DISTINCT_KEYS_PER_HOUR_EXACT_SQL = """
SELECT make_timestamp((event_ms - ((event_ms % 3600000) + 3600000) % 3600000) * 1000) AS hour_start,
       count(DISTINCT key)::BIGINT AS distinct_keys
FROM key_updates GROUP BY 1
"""
