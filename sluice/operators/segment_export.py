"""Cut logs into binary segment files, the way back from :mod:`sluice.operators.segments`.

A file holds a run of consecutive records and ends with the one that brings it to the
wanted size, or before a gap in the indexes.  So each cut depends on the one before it.
No log is walked record by record in one task:

1. Running totals give every record its gap-free run and its place in bytes within it.
2. Runs that fit one file are done.  In longer ones every record points at the record that
   would begin the next file if it began one itself: the first whose place is at least a
   file's size further on.
3. The records on the path from the run's first record are those that begin files.

Only indexes and lengths take part; payloads are joined to their files at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.running import range_bucket, range_buckets, running_total
from sluice.operators.sequenced import materialize, nodes_on_paths
from sluice.session import fresh_dir

SEGMENT_BYTES = 20 * 1024 * 1024
RECORDS_PER_RANGE = 200_000


def _varint_bytes(n: Column) -> Column:
    """How many bytes the unsigned LEB128 form of a length has."""
    return F.lit(1) + sum((n >= (1 << 7 * i)).cast("int") for i in range(1, 5))


def _varint_hex(n: Column) -> Column:
    """The unsigned LEB128 form of a length below 2 ** 31: seven bits a byte, lowest first, the top bit set on all but the last."""
    def byte(i: int) -> Column:
        low = F.shiftright(n, 7 * i).bitwiseAND(F.lit(127))
        more = F.when(n >= (1 << 7 * (i + 1)), F.lit(128)).otherwise(F.lit(0))
        return F.lpad(F.hex(low + more), 2, "0")

    return F.concat(byte(0), *[F.when(n >= (1 << 7 * i), byte(i)).otherwise(F.lit("")) for i in range(1, 5)])


def file_starts(index: DataFrame, segment_bytes: int = SEGMENT_BYTES, records_per_range: int = RECORDS_PER_RANGE) -> DataFrame:
    """``log_id`` and ``idx`` of every record that begins a file, from ``log_id, idx, length`` of all records."""
    scratch = fresh_dir(index.sparkSession, "segment-cuts")
    by_idx = range_bucket(index, "idx", records_per_range)
    sized = index.select("log_id", "idx", (F.col("length") + _varint_bytes(F.col("length"))).cast("long").alias("bytes"))
    before = running_total(sized, ["log_id"], ["idx"], by_idx, F.col("idx"), "before", how="max", inclusive=False)
    begins = F.when(F.col("before").isNull() | (F.col("idx") > F.col("before") + 1), F.col("idx"))
    runs = materialize(running_total(before, ["log_id"], ["idx"], by_idx, begins, "run", how="max").drop("before"), f"{scratch}/runs")
    sizes = runs.groupBy("log_id", "run").agg(F.sum("bytes").alias("all"), F.count("*").alias("n"))
    sizes = materialize(sizes, f"{scratch}/sizes")
    firsts = sizes.select("log_id", F.col("run").alias("idx"))
    long_runs = sizes.where(F.col("all") > segment_bytes)
    if long_runs.isEmpty():
        return firsts

    # Records of long runs are numbered through, run after run, so that a number names one record.
    turned = long_runs.withColumn("turn", F.xxhash64("log_id", "run").bitwiseAND(F.lit((1 << 62) - 1))).withColumn("one", F.lit(0))
    numbered = running_total(turned, ["one"], ["turn", "log_id", "run"], range_bucket(turned, "turn", records_per_range), F.col("n"), "upto")
    long_runs = materialize(numbered.select("log_id", "run", (F.col("upto") - F.col("n")).alias("offset")), f"{scratch}/long-runs")
    placed = runs.join(long_runs, ["log_id", "run"]).select("log_id", "run", (F.col("offset") + F.col("idx") - F.col("run")).alias("node"), "idx", "bytes")
    placed = materialize(running_total(placed, ["log_id", "run"], ["idx"], by_idx, F.col("bytes"), "end"), f"{scratch}/placed")
    place = F.col("end") - F.col("bytes")
    # Going down from the largest place, the smallest node so far is the first at or after it.
    asked = placed.select("log_id", "run", (-(place + segment_bytes)).alias("down"), F.lit(None).cast("long").alias("found"), F.col("node").alias("asks"))
    there = placed.select("log_id", "run", (-place).alias("down"), F.col("node").alias("found"), F.lit(None).cast("long").alias("asks"))
    events = materialize(asked.unionByName(there).withColumn("later", F.col("asks").isNotNull()), f"{scratch}/events")
    after = running_total(events, ["log_id", "run"], ["down", "later"], range_bucket(events, "down", records_per_range), F.col("found"), "next", how="min")
    bucket, ranges = range_buckets(placed, "node", records_per_range)
    nodes = after.where("later").select(F.col("asks").alias("node"), "next").select("node", "next", bucket.alias("range"))
    begun = nodes_on_paths(nodes, long_runs.select(F.col("offset").alias("m")), ranges, scratch)
    return firsts.unionByName(placed.join(begun, "node").where("idx <> run").select("log_id", "idx"))


def segment_files(records: DataFrame, segment_bytes: int = SEGMENT_BYTES, records_per_range: int = RECORDS_PER_RANGE) -> DataFrame:
    """One row per file: ``log_id``, ``file_name``, ``records``, ``length`` and ``content``.

    ``records`` holds ``log_id, idx, data``, one row per index; indexes below 1 and NULL payloads are
    left out.  A file's content is built by one task and holds at most ``segment_bytes`` and one record.
    """
    kept = records.where("idx >= 1 AND data IS NOT NULL AND log_id IS NOT NULL")
    index = kept.select("log_id", "idx", F.octet_length("data").alias("length"))
    starts = file_starts(index, segment_bytes, records_per_range).select("log_id", "idx", F.lit(True).alias("starts"))
    joined = kept.join(starts, ["log_id", "idx"], "left")
    begun = F.when(F.col("starts"), F.col("idx"))
    filed = running_total(joined, ["log_id"], ["idx"], range_bucket(index, "idx", records_per_range), begun, "first", how="max")
    record = F.struct("idx", F.concat(_varint_hex(F.octet_length("data")), F.hex("data")).alias("hex"))
    content = F.unhex(F.array_join(F.transform(F.sort_array(F.collect_list(record)), lambda r: r["hex"]), ""))
    return filed.groupBy("log_id", "first").agg(F.count("*").alias("records"), content.alias("content")).select(
        "log_id", F.lpad(F.col("first").cast("string"), 20, "0").alias("file_name"), "records",
        F.octet_length("content").cast("long").alias("length"), "content")
