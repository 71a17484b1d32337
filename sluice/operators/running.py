"""Per-key running totals that stay parallel when one key is huge.

A window partitioned only by the key would put every row of a hot key into a
single task.  Instead each key's rows are cut into contiguous ranges of the
order column ("buckets"):

1. a window over ``(key, bucket)`` gives the running total inside a bucket;
2. a partial aggregate gives each ``(key, bucket)`` total, a table with one row
   per bucket, and a window over it gives the total of all earlier buckets;
3. an equi-join on ``(key, bucket)`` adds that offset to the local total.

The only shuffle of the full rows is the one on ``(key, bucket)``, which
spreads a hot key over as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_run_bucket"
_VALUE = "_run_value"
_LOCAL = "_run_local"
_OFFSET = "_run_offset"


def range_buckets(df: DataFrame, order_col: str, rows_per_bucket: int = 200_000) -> tuple[Column, int]:
    """A bucket number that never decreases along ``order_col``, and how many buckets there are.

    Cuts the value range of ``order_col`` into about ``count / rows_per_bucket``
    equal-width ranges.  Needs one small aggregate (min, max, count) over that
    single column.
    """
    lo, hi, n = df.agg(F.min(order_col), F.max(order_col), F.count(order_col)).first()
    if not n:
        return F.lit(0).cast("long"), 1
    buckets = max(1, -(-n // rows_per_bucket))
    width = max(1, -(-(hi - lo + 1) // buckets))
    return F.call_function("div", F.col(order_col) - F.lit(lo), F.lit(width)).cast("long"), buckets


def range_bucket(df: DataFrame, order_col: str, rows_per_bucket: int = 200_000) -> Column:
    """The bucket column of :func:`range_buckets`."""
    return range_buckets(df, order_col, rows_per_bucket)[0]


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: Column | None = None,
    out: str = "running",
    out_type: str = "long",
    how: str = "sum",
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the sum (``how="sum"``), maximum (``"max"``), minimum
    (``"min"``) or last non-NULL value (``"last"``) of ``value`` over the key's
    rows up to and including this one in ``order`` (strictly before it with
    ``inclusive=False``).

    ``bucket`` must not decrease along ``order`` within a key.  For sums, NULL
    values add nothing and a sum of no values is 0 (``value`` defaults to 1 per
    row, a running count).  For maxima NULLs are skipped and the result is NULL
    until a value is seen.  Rows tying in ``order`` must be interchangeable.
    """
    keys = list(keys)
    if how == "last":
        return _running_last(df, keys, order, bucket, value, out, out_type, inclusive)
    agg = {"sum": F.sum, "max": F.max, "min": F.min}[how]
    v = F.lit(1) if value is None else value
    v = v.cast(out_type)
    if how == "sum":
        v = F.coalesce(v, F.lit(0).cast(out_type))
    staged = df.withColumn(_BUCKET, bucket).withColumn(_VALUE, v)
    upto = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    local = staged.withColumn(_LOCAL, agg(_VALUE).over(inside))
    totals = staged.groupBy(*keys, _BUCKET).agg(agg(_VALUE).alias("_run_total"))
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, _BUCKET, agg("_run_total").over(earlier).alias(_OFFSET))
    joined = local.join(offsets, on=[*keys, _BUCKET], how="inner")
    if how == "sum":
        combined = F.coalesce(F.col(_OFFSET), F.lit(0).cast(out_type)) + F.coalesce(F.col(_LOCAL), F.lit(0).cast(out_type))
    elif how == "max":
        combined = F.greatest(F.col(_OFFSET), F.col(_LOCAL))
    else:
        combined = F.least(F.col(_OFFSET), F.col(_LOCAL))
    return joined.select(*df.columns, combined.cast(out_type).alias(out))


def _running_last(df: DataFrame, keys: list[str], order: Sequence[str], bucket: Column, value: Column,
                  out: str, out_type: str, inclusive: bool) -> DataFrame:
    """Last non-NULL ``value`` so far, stitched across buckets like the other totals."""
    staged = df.withColumn(_BUCKET, bucket).withColumn(_VALUE, value.cast(out_type))
    upto = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    local = staged.withColumn(_LOCAL, F.last(_VALUE, ignorenulls=True).over(inside))
    # Every bucket needs an offset, also one without values: max_by passes over rows whose order is NULL.
    at = F.when(F.col(_VALUE).isNotNull(), F.struct(*order))
    totals = staged.groupBy(*keys, _BUCKET).agg(F.max_by(_VALUE, at).alias("_run_total"))
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, _BUCKET, F.last("_run_total", ignorenulls=True).over(earlier).alias(_OFFSET))
    joined = local.join(offsets, on=[*keys, _BUCKET], how="left")
    return joined.select(*df.columns, F.coalesce(F.col(_LOCAL), F.col(_OFFSET)).cast(out_type).alias(out))
