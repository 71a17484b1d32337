"""Fold the rows of every key into one with a function that the caller supplies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_FOLD = 1000


def folded(rows: DataFrame, key: str, value: Column, reduce: Callable[[Column, Column], Column], apart: Column,
           rows_per_fold: int = ROWS_PER_FOLD) -> DataFrame:
    """``key`` and ``value``: all values of the key joined by ``reduce``, two at a time.

    ``reduce`` takes two partial results and returns one of the same type.  It must give the same result in
    any order and grouping, as a sum, a minimum or a union does.  ``apart`` tells the rows of a key apart: by its
    hash they are dealt into parts of about ``rows_per_fold``, whose results are folded again until one is
    left.  So a key of any size is spread over many tasks, and each holds a few values at a time.
    """
    values = rows.select(key, value.alias("value"), F.xxhash64(apart).alias("part"))
    kind = values.schema["value"].dataType
    parts = max(1, -(-rows.count() // rows_per_fold))
    while True:
        lists = values.groupBy(key, F.pmod("part", F.lit(parts)).alias("part")).agg(F.collect_list("value").alias("values"))
        joined = F.reduce(F.slice("values", 2, F.size("values")), F.get("values", F.lit(0)), lambda a, b: reduce(a, b).cast(kind))
        values = lists.where(F.size("values") > 0).select(key, joined.alias("value"), "part")
        if parts == 1:
            return values.select(key, "value")
        parts = -(-parts // rows_per_fold)
