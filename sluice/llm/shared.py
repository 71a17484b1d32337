"""Small helpers that several operators of this package use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.sequenced import materialize
from sluice.session import fresh_dir

BITMAP_BITS = 1 << 26  # 8 MB, whatever the table's size


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch area and read back: later steps survive lost executors."""
    return materialize(df, fresh_dir(df.sparkSession, name))


def fold(id_col: str, folds: int):
    """The row's fold, from the CRC-32 of its id as text; a NULL id falls in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def bitmap_slot(*keys: Column) -> Column:
    """The bit of a bitmap that stands for ``keys``."""
    return F.pmod(F.xxhash64(*keys), F.lit(BITMAP_BITS - 1)) + 1


def bitmap_of(slots: DataFrame) -> DataFrame:
    """The bitmap (``word``, ``bits``) of a table's column ``slot``: at most 2048 rows of 4 KB."""
    return slots.groupBy(F.bitmap_bucket_number("slot").alias("word")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))


def with_bit(rows: DataFrame, bitmap: DataFrame, out: str) -> DataFrame:
    """``rows`` with whether the bit of their column ``slot`` is set."""
    place = F.bitmap_bit_position("slot")
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.coalesce(byte.bitwiseAND(F.lit(1) * F.pow(F.lit(2), place % 8).cast("int")) != 0, F.lit(False))
    found = rows.withColumn("word", F.bitmap_bucket_number("slot")).join(F.broadcast(bitmap), "word", "left")
    return found.withColumn(out, bit).drop("word", "bits", "slot")


def without_rows(docs: DataFrame, keys: dict[str, Column], dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``keys`` are in ``dropped``; NULL equals NULL.

    A bitmap of fixed size tells most other rows apart, so only those that may have to go
    pass through the join and its shuffle.
    """
    bitmap = bitmap_of(dropped.select(bitmap_slot(*map(F.col, keys)).alias("slot")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), *[key.alias(name) for name, key in keys.items()])
    rows = with_bit(rows.withColumn("slot", bitmap_slot(*map(F.col, keys))), bitmap, "doubtful")
    same = None
    for name in keys:
        equal = F.col(f"r.{name}").eqNullSafe(F.col(f"d.{name}"))
        same = equal if same is None else same & equal
    kept = rows.where("doubtful").alias("r").join(dropped.alias("d"), same, "left_anti")
    return rows.where("NOT doubtful").unionByName(kept).select("row.*")


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """Up to ``per_label`` rows of every label, spread evenly over the hashes of ``key``.

    Hashes fall into ``per_label`` bins and the smallest of each bin and label is
    taken, so the choice is the same on every run.  Of several rows with the same key,
    NULL included, the smallest is taken.  The first pass reads only the two columns.
    """
    mark = F.xxhash64(F.col(key))
    picked = rows.groupBy(F.col(label).alias("_label"), F.pmod(mark, F.lit(per_label)).alias("_bin")).agg(
        F.min(mark).alias("_mark"))
    return (rows.select(F.struct(*rows.columns).alias("_row"), F.col(label).alias("_of"), mark.alias("_key_mark"))
            .join(F.broadcast(picked), (F.col("_of") == F.col("_label")) & (F.col("_key_mark") == F.col("_mark")))
            .groupBy("_label", "_bin").agg(F.min("_row").alias("_row")).select("_row.*"))
