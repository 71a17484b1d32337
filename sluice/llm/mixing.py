"""Interleave sources so that every stretch of the result follows their target weights.

The order comes from proportionate-fair (Pfair) scheduling.  A source's rows are
dealt into blocks, and block ``k`` of a source with weight ``w`` may be placed
from slot ``floor((k - 1) / w)`` on and before slot ``ceil(k / w)``.  Each slot
takes the released block with the earliest deadline, so at any point a source is
less than one block away from its exact share.

Weights are taken as they are, in whole-number arithmetic over the whole run.  The
driver computes the order of the blocks from the sources' sizes and weights alone; rows
find their block's place by a join.

Every row appears exactly once.  When a source has no rows left, the others move
up and keep their proportions to each other.  Rows of a NULL source are a source
of their own.  Sources of weight 0 come last.  A source without a target weight is an error.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.shared import written

BLOCK_ROWS = 8
ROWS_PER_SHARD = 20_000
SLOTS_PER_BATCH = 1_000_000


def weights_by_size(docs: DataFrame, source_col: str = "source", power: float = 0.5) -> DataFrame:
    """Target weights (``source``, ``weight``) that grow as ``rows ** power``, so small sources count for more."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))



def block_order(weights: list[float], blocks: list[int]) -> Iterator[int]:
    """The source of each slot, for sources of so many blocks."""
    exact = [Fraction(w) for w in weights]
    total = sum(exact)
    # Block k may be placed from slot floor(k * up / down) on and before slot ceil((k + 1) * up / down).
    spans = [(total / w).as_integer_ratio() if w else None for w in exact]
    done = [0] * len(blocks)
    waiting = [(0, i) for i, span in enumerate(spans) if span and blocks[i]]
    ready: list[tuple[int, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])  # nothing is left of the sources whose turn it was
        while waiting and waiting[0][0] <= slot:
            i = heapq.heappop(waiting)[1]
            up, down = spans[i]
            heapq.heappush(ready, (-(-(done[i] + 1) * up // down), i))
        i = heapq.heappop(ready)[1]
        yield i
        slot += 1
        done[i] += 1
        if done[i] < blocks[i]:
            up, down = spans[i]
            heapq.heappush(waiting, (done[i] * up // down, i))
    for i, span in enumerate(spans):
        if not span:
            yield from [i] * blocks[i]


def schedule(sources: DataFrame) -> DataFrame:
    """``source``, ``block`` (from 0) and ``slot`` of every block, from ``source``, ``weight`` and ``blocks``."""
    spark = sources.sparkSession
    listed = sources.select("source", F.col("weight").cast("double"), F.col("blocks").cast("long")).orderBy("source").toArrow()
    names, done, slot = listed["source"].combine_chunks(), [0] * len(listed), 0
    order = block_order(listed["weight"].to_pylist(), listed["blocks"].to_pylist())
    plan = spark.createDataFrame([], f"source {dict(sources.dtypes)['source']}, block long, slot long")
    while chosen := list(islice(order, SLOTS_PER_BATCH)):
        nth = []
        for i in chosen:
            nth.append(done[i])
            done[i] += 1
        placed = pa.table({"source": names.take(pa.array(chosen)), "block": nth, "slot": range(slot, slot + len(chosen))})
        plan = plan.unionByName(written(spark.createDataFrame(placed), "mix-schedule"))
        slot += len(chosen)
    return plan


def interleave(docs: DataFrame, weights: DataFrame, source_col: str = "source", id_col: str = "doc_id",
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``docs`` in mixed order with ``mix_slot`` (its block's slot) and ``mix_rank`` (its place in the block).

    Within a source the order is that of the ids' hashes.  Sources are numbered in
    shards of a few thousand rows, so one source may hold most of the table.
    """
    sizes_by_source = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
    sources = written(sizes_by_source.alias("d").join(weights.alias("w"), F.expr("d.source <=> w.source"), "left").select(
        "d.source", "n", "weight", F.ceil(F.col("n") / block_rows).alias("blocks")), "mix-sources")
    found = sources.agg(F.sum("n").alias("rows"), F.count_if(
        ~F.coalesce((F.col("weight") >= 0) & (F.col("weight") < float("inf")), F.lit(False))).alias("unknown")).first()
    if found["unknown"]:
        raise ValueError(f"{found['unknown']} sources of the documents have no target weight")
    plan = schedule(sources)
    key = F.xxhash64(F.col(id_col))
    # A shard is an equal part of the hashes' range, so shards in order keep the order of the hashes.
    shards = max(1, -(-(found["rows"] or 0) // ROWS_PER_SHARD))
    shard = F.floor((key.cast("double") / 2.0**64 + 0.5) * shards).cast("int")
    # Inside a struct NULL equals NULL, so the join needs no other keys than the numbering and no second shuffle.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.struct(F.col(source_col).alias("name")).alias("source"),
                       F.col(id_col).alias("id"), key.alias("key"), shard.alias("shard"))
    sizes = rows.groupBy("source", "shard").agg(F.count("*").alias("n"))
    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("source", "shard", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    first, last = F.floor(F.col("start") / block_rows), F.floor((F.col("start") + F.col("n") - 1) / block_rows)
    # Every shard gets the slots of its blocks as one array, so rows need no further shuffle.
    turns = starts.select("source", "shard", "start", F.explode(F.sequence(first, last)).alias("block"))
    slots = turns.alias("t").join(plan.alias("p"), F.expr("t.source.name <=> p.source AND t.block = p.block")).groupBy(
        "t.source", "shard", "start").agg(F.sort_array(F.collect_list("slot")).alias("slots"))
    inside = Window.partitionBy("source", "shard").orderBy("key", "id")
    placed = rows.withColumn("nth", F.row_number().over(inside) - 1).alias("r").join(
        slots.alias("s"), F.expr("r.source = s.source AND r.shard = s.shard")).select(
        "row", "slots", (F.col("start") % block_rows + F.col("nth")).alias("nth"))
    return placed.select(
        "row.*", F.get("slots", F.floor(F.col("nth") / block_rows).cast("int")).alias("mix_slot"),
        (F.col("nth") % block_rows).cast("int").alias("mix_rank")).orderBy("mix_slot", "mix_rank")
