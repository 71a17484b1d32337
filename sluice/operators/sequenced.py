"""Operators on sequenced logs: tables of ``(log_id, idx, data)`` records.

A log's records are gap-free by construction: a batch of ``n`` rows is
appended only when its rows, by ``batch_pos`` 1..n, carry ``idx = last +
batch_pos``.  Truncation keeps ``idx >= k`` (front, retention) or ``idx <= k``
(back, rollback) for a ``k`` inside the current bounds.  Bounds of a log
without records are (0, 0).

Append verdicts depend on every earlier verdict of the same log.  They are
computed without gathering a log into one task: every consistent batch is a
node pointing at the first later batch of its log that starts where it ends,
and the accepted batches are exactly the path from the log's head.  That path
is walked inside bounded batch-id ranges and stitched across ranges by
pointer doubling, one join per doubling step.

Cuts of one side are judged by running extremes.  Verdicts of cuts of both sides, and replays
that mix appends with cuts, depend on every earlier event of the log.  Events are scanned in order in pandas, many
logs to a call and a bounded block of each log at a time.
Only per-batch and per-cut summaries take part; records are filtered by joins.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, Row, Window
from pyspark.sql import functions as F

from sluice.operators.running import range_bucket, range_buckets, running_total
from sluice.session import fresh_dir, ship_package

OK = "ok"
OUT_OF_ORDER = "out_of_order"
OUT_OF_RANGE = "out_of_range"
_MIN_LONG = -(2 ** 63)


def log_records(entries: DataFrame) -> DataFrame:
    """Distinct ``(log_id, idx, data)`` rows: exported copies count once.

    All three columns are grouping keys, so this stays a hash aggregate even
    though ``data`` is binary.
    """
    return entries.select("log_id", "idx", "data").distinct()


def write_log(records: DataFrame, folder: str) -> DataFrame:
    """Write a log table so that reads skip what they don't ask for, and read it back.

    Every file holds one stretch of ``(log_id, idx)`` in order.  Filters on these columns leave out whole
    files and row groups, and a log with most of the records is spread over many files.
    """
    place = ["log_id", "idx"]
    records.repartitionByRange(*place).sortWithinPartitions(*place).write.mode("errorifexists").parquet(folder)
    return records.sparkSession.read.parquet(folder)


def requested_records(entries: DataFrame, wanted: DataFrame) -> DataFrame:
    """The records at the ``wanted`` indexes only: other payloads are dropped before copies are removed.

    The lowest and highest log and index asked for are filters of the scan, so of a table that
    :func:`write_log` wrote only the files around them are read.
    """
    keys = wanted.select("log_id", "idx").distinct()
    ends = keys.agg(*[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in keys.columns]).first()
    near = entries
    for c in keys.columns:
        near = near.where(F.col(c).between(F.lit(ends[f"min_{c}"]), F.lit(ends[f"max_{c}"])))
    return log_records(near.join(keys, keys.columns, "left_semi"))


def bounds(records: DataFrame) -> DataFrame:
    """``log_id, first_idx, last_idx, records`` of every log that has records."""
    return records.groupBy("log_id").agg(
        F.min("idx").alias("first_idx"), F.max("idx").alias("last_idx"), F.count(F.lit(1)).alias("records"))


def named_logs(*tables: DataFrame) -> DataFrame:
    """Distinct log ids named by any of ``tables``."""
    ids = None
    for t in tables:
        d = t.select("log_id").distinct()
        ids = d if ids is None else ids.unionByName(d)
    return ids.distinct()


def bounds_of(logs: DataFrame, record_bounds: DataFrame) -> DataFrame:
    """Bounds for every log in ``logs``; (0, 0, 0) where it has no records."""
    b = logs.join(record_bounds, "log_id", "left")
    return b.select("log_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("first_idx", "last_idx", "records")])


def gap_audit(entries: DataFrame) -> DataFrame:
    """Per log: rows, distinct records, bounds, missing indexes, repeated rows, bytes."""
    per_idx = entries.groupBy("log_id", "idx").agg(F.count(F.lit(1)).alias("n"), F.max(F.octet_length("data")).alias("len"))
    agg = per_idx.groupBy("log_id").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("records"),
        F.min("idx").alias("first_idx"), F.max("idx").alias("last_idx"), F.sum("len").cast("long").alias("bytes"))
    return agg.select(
        "log_id", "rows", "records", "first_idx", "last_idx",
        (F.col("last_idx") - F.col("first_idx") + 1 - F.col("records")).alias("missing"),
        (F.col("rows") - F.col("records")).alias("repeated"), "bytes")


def bulk_read(lookups: DataFrame, records: DataFrame) -> DataFrame:
    """Answer point reads; unknown logs, index 0, NULL and out-of-bounds are not found."""
    hits = records.select("log_id", "idx", "data", F.lit(True).alias("_hit"))
    joined = lookups.join(hits, on=["log_id", "idx"], how="left")
    return joined.select("lookup_id", "log_id", "idx", F.coalesce("_hit", F.lit(False)).alias("found"), "data")


def range_read(ranges: DataFrame, records: DataFrame, block: int = 4096) -> tuple[DataFrame, DataFrame]:
    """Records inside requested ranges, and a per-range report.

    ``ranges`` holds ``range_id, log_id, from_idx, to_idx`` (inclusive).  The
    join is an equi-join on ``(log_id, block)``, where a block is ``block``
    consecutive indexes; each range is expanded into the blocks it spans, so a
    long range or a large log becomes many small join keys instead of one hot
    one.  Returns ``(rows, report)``: ``range_id, log_id, idx, data`` for every
    record found, and ``range_id, log_id, from_idx, to_idx, found, missing`` per
    range (an empty or reversed range, or one with a NULL bound, asks for
    nothing; index 0 and below are never records).
    """
    blk = F.lit(block)
    lo = F.greatest(F.col("from_idx"), F.lit(1))
    asks = F.col("from_idx").isNotNull() & F.col("to_idx").isNotNull() & (F.col("to_idx") >= lo)
    wanted = ranges.where(asks)
    spans = wanted.select("range_id", "log_id", "from_idx", "to_idx",
                          F.explode(F.sequence(F.call_function("div", lo, blk), F.call_function("div", F.col("to_idx"), blk)))
                          .alias("_blk"))
    keyed = records.select("log_id", "idx", "data", F.call_function("div", F.col("idx"), blk).alias("_blk"))
    rows = (spans.join(keyed, ["log_id", "_blk"])
            .where(F.col("idx").between(F.col("from_idx"), F.col("to_idx")))
            .select("range_id", "log_id", "idx", "data"))
    found = rows.groupBy("range_id").agg(F.count(F.lit(1)).alias("found"))
    size = F.when(asks, F.col("to_idx") - lo + 1).otherwise(F.lit(0))
    report = (ranges.join(found, "range_id", "left")
              .select("range_id", "log_id", "from_idx", "to_idx", F.coalesce("found", F.lit(0)).alias("found"),
                      (F.coalesce(size, F.lit(0)) - F.coalesce("found", F.lit(0))).alias("missing")))
    return rows, report


def read_ranges(ranges: DataFrame, records: DataFrame) -> DataFrame:
    """Cover each range with one row per record found and one per run of absent indexes.

    A NULL end stands for the log's own first or last index.  Ranges are cut to the
    log's bounds before records are looked up, so one that reaches far past the end
    costs no more than the log itself.
    """
    index = records.select("log_id", "idx").distinct()
    ends = materialize(bounds(index), fresh_dir(records.sparkSession, "log-bounds"))
    asked = ranges.join(ends, "log_id", "left").select(
        "range_id", "log_id", F.coalesce("from_idx", "first_idx").alias("from_idx"),
        F.coalesce("to_idx", "last_idx").alias("to_idx"), "first_idx", "last_idx").where("from_idx <= to_idx")
    inside = asked.select("range_id", "log_id", F.greatest("from_idx", "first_idx").alias("from_idx"),
                          F.least("to_idx", "last_idx").alias("to_idx")).where("first_idx IS NOT NULL AND from_idx <= to_idx")
    found = range_read(inside, records)[0].select(
        "range_id", "log_id", "idx", F.col("idx").alias("end_idx"), F.lit(True).alias("found"), "data")
    before = running_total(index, ["log_id"], ["idx"], range_bucket(index, "idx"), F.col("idx"), "before", how="max", inclusive=False)
    gaps = materialize(before.where("idx > before + 1").selectExpr("log_id", "before + 1 AS low", "idx - 1 AS high"),
                       fresh_dir(records.sparkSession, "log-gaps"))
    met = overlaps(inside, gaps).selectExpr("range_id", "log_id", "greatest(from_idx, low) AS idx", "least(to_idx, high) AS end_idx")
    # What is asked for before the first record and after the last; without records it is all before.
    outside = asked.select("range_id", "log_id", F.explode(F.array(
        F.struct(F.col("from_idx").alias("idx"), F.least("to_idx", F.col("first_idx") - 1).alias("end_idx")),
        F.struct(F.greatest("from_idx", F.col("last_idx") + 1).alias("idx"), F.when(F.col("last_idx").isNotNull(), F.col("to_idx")).alias("end_idx")),
    )).alias("part")).select("range_id", "log_id", "part.*").where("idx <= end_idx")
    return found.unionByName(met.unionByName(outside).select(
        "*", F.lit(False).alias("found"), F.lit(None).cast("binary").alias("data")))


def overlaps(ranges: DataFrame, gaps: DataFrame) -> DataFrame:
    """Every range (``range_id, log_id, from_idx, to_idx``) with every gap (``log_id, low, high``) that it overlaps.

    Two intervals overlap if one begins inside the other.  An interval is cut into aligned
    blocks of 1, 2, 4, ... indexes, two of each width at most, and a beginning lies in one block
    of each width.  So they meet in a join of equal blocks, and no range is compared with gaps elsewhere
    in its log.
    """
    widest = ranges.selectExpr("to_idx - from_idx + 1 AS n").unionByName(gaps.selectExpr("high - low + 1 AS n")).agg(F.max("n")).first()[0]
    levels = F.sequence(F.lit(0), F.lit((widest or 1).bit_length()))
    halved = lambda n, times: F.call_function("shiftright", n, times)

    def blocks(low: str, high: str) -> Column:
        """The fewest aligned blocks that cover an interval."""
        def of_width(k: Column) -> Column:
            a = -halved(-F.expr(low), k)  # rounded up
            b = halved(F.expr(high) + 1, k)
            return F.filter(F.array(F.when((a < b) & (a % 2 == 1), a), F.when((a < b) & (b % 2 == 1), b - 1)), lambda n: n.isNotNull())
        return F.flatten(F.transform(levels, lambda k: F.transform(
            F.get(F.transform(F.array(k), of_width), 0), lambda n: F.struct(k.alias("level"), n.alias("block")))))

    def around(at: str) -> Column:
        return F.transform(levels, lambda k: F.struct(k.alias("level"), halved(F.col(at), k).alias("block")))

    def meet(intervals: DataFrame, low: str, high: str, points: DataFrame, at: str) -> DataFrame:
        cut = intervals.select("*", F.explode(blocks(low, high)).alias("b")).select("*", "b.level", "b.block").drop("b")
        begun = points.select("*", F.explode(around(at)).alias("b")).select("*", "b.level", "b.block").drop("b")
        return cut.join(begun, ["log_id", "level", "block"]).select("range_id", "log_id", "from_idx", "to_idx", "low", "high")

    return meet(ranges, "from_idx", "to_idx", gaps, "low").unionByName(meet(gaps.where("high > low"), "low + 1", "high", ranges, "from_idx"))


# ---------------------------------------------------------------- appends

def batch_summaries(batches: DataFrame) -> DataFrame:
    """One row per batch: log, row count, and whether its rows form one run.

    ``base`` is the last index the batch expects (``idx - batch_pos`` on every
    row); a batch is consistent when that is constant, its positions are
    1..n, and it names a single log.
    """
    agg = batches.groupBy("batch_id").agg(
        F.min("log_id").alias("log_id"), F.max("log_id").alias("_log_hi"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("batch_pos").alias("_pos_lo"), F.max("batch_pos").alias("_pos_hi"),
        F.min(F.col("idx") - F.col("batch_pos")).alias("base"), F.max(F.col("idx") - F.col("batch_pos")).alias("_base_hi"),
    )
    consistent = ((F.col("log_id") == F.col("_log_hi")) & (F.col("_pos_lo") == 1)
                  & (F.col("_pos_hi") == F.col("n_rows")) & (F.col("base") == F.col("_base_hi")))
    return agg.select("batch_id", "log_id", "n_rows", "base", consistent.alias("consistent"))


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared scratch area and read it back, cutting its lineage."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def accepted_batches(summaries: DataFrame, last_by_log: DataFrame, scratch: str,
                     batches_per_range: int = 100_000) -> DataFrame:
    """Batch ids accepted when each log's batches are applied in batch_id order.

    ``last_by_log`` gives ``log_id, last_idx`` before the first batch (logs
    absent from it start at 0).

    1. Every consistent batch gets ``next``: the first later batch of its log
       that starts where it ends (a window over ``(log_id, index)``, which no
       hot log can overload).  The accepted batches are the path that starts
       at the first batch continuing the log's last index.
    2. Batch ids are cut into ranges of at most ``batches_per_range`` batches
       (all logs together; pointers never cross logs).  A pandas pass per
       range finds where each batch's path leaves its range (``exit``).
    3. Pointer doubling over the exits finds the batch where the path enters
       each range: one join per doubling step, about log2(ranges on the path)
       steps.
    4. A second pandas pass per range follows each log's path from its entry.

    Intermediate tables are written under ``scratch``, cutting the lineage.
    """
    ship_package(summaries.sparkSession)
    nodes = summaries.where("consistent").select("batch_id", "log_id", "base", (F.col("base") + F.col("n_rows")).alias("end"))
    starts = nodes.select("log_id").distinct().join(last_by_log.select("log_id", "last_idx"), "log_id", "left")
    events = (
        nodes.select("log_id", F.col("end").alias("key"), F.col("batch_id").alias("t"), F.lit(0).alias("kind"),
                     F.col("batch_id").alias("src"), F.lit(None).cast("long").alias("cand"))
        .unionByName(starts.select("log_id", F.coalesce("last_idx", F.lit(0)).cast("long").alias("key"),
                                   F.lit(_MIN_LONG).cast("long").alias("t"), F.lit(0).alias("kind"),
                                   F.lit(None).cast("long").alias("src"), F.lit(None).cast("long").alias("cand")))
        .unionByName(nodes.select("log_id", F.col("base").alias("key"), F.col("batch_id").alias("t"), F.lit(1).alias("kind"),
                                  F.lit(None).cast("long").alias("src"), F.col("batch_id").alias("cand")))
    )
    # From the latest event back, the last candidate seen is the first later one: the frame only grows.
    later = Window.partitionBy("log_id", "key").orderBy(F.desc("t"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    links = events.withColumn("next", F.last("cand", ignorenulls=True).over(later)).where(F.col("kind") == 0)
    run = f"{scratch}/chain-{uuid.uuid4().hex[:8]}"
    links = materialize(links.select("log_id", "src", "next"), f"{run}/links")
    bucket, n_ranges = range_buckets(nodes.select("batch_id"), "batch_id", batches_per_range)
    staged = (nodes.select("batch_id", "log_id", bucket.alias("range"))
              .join(links.where(F.col("src").isNotNull()).select(F.col("src").alias("batch_id"), "next"), "batch_id", "left"))
    heads = links.where(F.col("src").isNull() & F.col("next").isNotNull()).select(F.col("next").alias("m"))
    return nodes_on_paths(staged.withColumnRenamed("batch_id", "node"), heads, n_ranges, run).select(F.col("node").alias("batch_id"))


def nodes_on_paths(nodes: DataFrame, heads: DataFrame, n_ranges: int, run: str) -> DataFrame:
    """The ``node`` of every node on the paths from ``heads`` (``m``) along ``next``.

    ``nodes`` holds ``node``, ``next`` (a larger node, or NULL at the end of a path) and ``range``,
    one of ``n_ranges`` of bounded size that never decreases along a path.  No path leads to the head of another.
    """
    if n_ranges == 1:
        entries = heads  # one range: every path starts and ends inside it
    else:
        nodes = materialize(nodes, f"{run}/staged")  # read twice below
        exits = materialize(nodes.groupBy("range").applyInPandas(_range_exits, "node long, exit long"), f"{run}/exits")
        jump = exits.where(F.col("exit").isNotNull()).select(F.col("node").alias("x"), F.col("exit").alias("y"))
        entries = _path_nodes(heads, jump, run)
    flagged = nodes.join(entries.select(F.col("m").alias("node"), F.lit(True).alias("entry")), "node", "left")
    return materialize(flagged.groupBy("range").applyInPandas(_range_path, "node long"), f"{run}/accepted")


def _range_exits(pdf: pd.DataFrame) -> pd.DataFrame:
    """For each node of one range: the first node outside the range on its path, or none."""
    pdf = pdf.sort_values("node", ascending=False)
    inside = set(pdf["node"].tolist())
    exit_of: dict[int, int | None] = {}
    for bid, nxt in zip(pdf["node"].tolist(), pdf["next"].tolist()):
        if nxt is None or pd.isna(nxt):
            exit_of[bid] = None
        else:
            nxt = int(nxt)
            exit_of[bid] = exit_of[nxt] if nxt in inside else nxt
    return pd.DataFrame({"node": list(exit_of), "exit": pd.array(list(exit_of.values()), dtype="Int64")})


def _range_path(pdf: pd.DataFrame) -> pd.DataFrame:
    """Nodes of one range on the paths from the range's entry nodes."""
    nxt = {int(b): (None if n is None or pd.isna(n) else int(n)) for b, n in zip(pdf["node"], pdf["next"])}
    entries = pdf.loc[pdf["entry"].fillna(False).astype(bool), "node"].tolist()
    out = []
    for cur in entries:
        cur = int(cur)
        while cur is not None and cur in nxt:
            out.append(cur)
            cur = nxt[cur]
    return pd.DataFrame({"node": pd.array(out, dtype="Int64")})


def _path_nodes(starts: DataFrame, jump: DataFrame, run: str) -> DataFrame:
    """All nodes reachable from ``starts`` (column ``m``) along ``jump`` (``x -> y``), by doubling.

    After step k the marked set holds every node fewer than 2^k hops from a
    start, and ``jump`` maps each node to the node 2^k hops on.  Paths have no
    cycles, so the nodes reached in a step are always new; the loop stops when
    a step reaches none.
    """
    marked = [starts]
    frontier = starts
    step = 0
    while True:
        reached, n = _written_with_count(
            frontier.join(jump, frontier.m == jump.x).select(F.col("y").alias("m")), f"{run}/reached{step}")
        if n == 0:
            return union_all(marked)
        marked.append(reached)
        frontier = union_all(marked)
        step += 1
        a, b = jump.alias("a"), jump.alias("b")
        jump = materialize(a.join(b, F.col("a.y") == F.col("b.x")).select(F.col("a.x").alias("x"), F.col("b.y").alias("y")),
                             f"{run}/jump{step}")


def _written_with_count(df: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Write ``df`` and learn its row count from the same job."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder), seen.get["n"]


def append_verdicts(summaries: DataFrame, accepted: DataFrame, last_by_log: DataFrame, rows_per_bucket: int = 200_000) -> DataFrame:
    """Per batch: status and the log's last index before and after it."""
    flagged = summaries.join(accepted.select("batch_id", F.lit(True).alias("_acc")), "batch_id", "left")
    flagged = flagged.withColumn("accepted", F.coalesce("_acc", F.lit(False))).drop("_acc")
    end = F.when(F.col("accepted"), F.col("base") + F.col("n_rows"))
    bucket = range_bucket(summaries.select("batch_id"), "batch_id", rows_per_bucket)
    ran = running_total(flagged.withColumn("_end", end), keys=["log_id"], order=["batch_id"], bucket=bucket,
                        value=F.col("_end"), out="_top", how="max")
    with_start = ran.join(last_by_log.select("log_id", F.col("last_idx").alias("_start")), on="log_id", how="left")
    start = F.coalesce(F.col("_start"), F.lit(0))
    last_after = F.greatest(start, F.coalesce(F.col("_top"), start))
    return with_start.select(
        "batch_id", "log_id", "n_rows",
        F.when(F.col("accepted"), F.lit(OK)).otherwise(F.lit(OUT_OF_ORDER)).alias("status"),
        F.when(F.col("accepted"), F.col("base")).otherwise(last_after).cast("long").alias("last_before"),
        last_after.cast("long").alias("last_after"),
    )


def appended_rows(batches: DataFrame, accepted: DataFrame) -> DataFrame:
    """Rows of accepted batches as records."""
    return batches.join(accepted, "batch_id", "left_semi").select("log_id", "idx", "data")


# ---------------------------------------------------------------- truncation and replay

EVENTS_PER_BLOCK = 100_000
REPLAY_SCHEMA = ("log_id string, kind string, side string, id long, ord long, status string, "
                 "first_after long, last_after long")


def _cut_events(cuts: DataFrame, at: Column) -> DataFrame:
    """Cuts as events that take effect in the order of ``at``."""
    return cuts.select(
        "log_id", F.lit("cut").alias("kind"), F.col("cut_id").alias("id"), at.alias("at"), F.lit(1).alias("rank"), "side",
        (F.col("at_idx").isNotNull() & F.coalesce(F.col("side").isin("front", "back"), F.lit(False))).alias("usable"),
        F.coalesce("at_idx", F.lit(0)).cast("long").alias("base"), F.lit(0).cast("long").alias("n_rows"))


def _scan_block(pdf: pd.DataFrame) -> pd.DataFrame:
    """Verdicts of some logs' consecutive events, from the bounds each log has before its first one."""
    out = []
    for log_id, log in pdf.sort_values(["log_id", "ord"]).groupby("log_id", sort=False):
        first, last = int(log["first_idx"].iloc[0]), int(log["last_idx"].iloc[0])
        for kind, side, id_, ord_, usable, base, n_rows in zip(
                *(log[c].tolist() for c in ("kind", "side", "id", "ord", "usable", "base", "n_rows"))):
            if kind == "batch":
                ok = usable and base == last
                if ok:
                    first, last = first or 1, base + n_rows
            else:
                ok = usable and last > 0 and first <= base <= last
                if ok and side == "front":
                    first = base
                elif ok:
                    last = base
            status = OK if ok else OUT_OF_ORDER if kind == "batch" else OUT_OF_RANGE
            out.append((log_id, kind, side, id_, ord_, status, first, last))
    return pd.DataFrame(out, columns=["log_id", "kind", "side", "id", "ord", "status", "first_after", "last_after"])


def _replay(events: DataFrame, record_bounds: DataFrame, scratch: str | None, per_block: int) -> DataFrame:
    """Verdict of every event, and its log's bounds after it.

    A verdict depends on all earlier ones of its log.  Every log's events are
    numbered and cut into blocks of ``per_block``.  All logs' first blocks are
    scanned side by side, then all second blocks from the bounds the first ones
    left, and so on: no task ever holds more than a block of a long log, and the
    number of steps is the longest log's events over ``per_block``, whatever the
    verdicts are.
    """
    spark = events.sparkSession
    ship_package(spark)
    run = f"{scratch or fresh_dir(spark, 'replay')}/scan-{uuid.uuid4().hex[:8]}"
    numbered = running_total(events, ["log_id"], ["at", "rank", "id"], range_bucket(events, "at"), out="ord")
    numbered = materialize(numbered.withColumn("ord", F.col("ord") - 1).withColumn(
        "block", F.call_function("div", F.col("ord"), F.lit(per_block))), f"{run}/events")
    sizes = {r["block"]: r["count"] for r in numbered.groupBy("block").count().collect()}
    state = bounds_of(numbered.select("log_id").distinct(), record_bounds).select("log_id", "first_idx", "last_idx")
    verdicts = [spark.createDataFrame([], REPLAY_SCHEMA)]
    for block in sorted(sizes):
        tasks = -(-sizes[block] // per_block)
        staged = numbered.where(F.col("block") == block).join(state, "log_id")
        scanned = staged.groupBy(F.pmod(F.xxhash64("log_id"), F.lit(tasks))).applyInPandas(_scan_block, REPLAY_SCHEMA)
        verdicts.append(materialize(scanned, f"{run}/block{block}"))
        state = verdicts[-1].groupBy("log_id").agg(F.max_by(F.struct("first_after", "last_after"), "ord").alias("b")).select(
            "log_id", F.col("b.first_after").alias("first_idx"), F.col("b.last_after").alias("last_idx"))
    return union_all(verdicts[1:] or verdicts)


def cut_verdicts(cuts: DataFrame, record_bounds: DataFrame, scratch: str | None = None,
                 per_block: int = EVENTS_PER_BLOCK) -> DataFrame:
    """Verdict and bounds after every cut, cuts of a log applied in cut_id order."""
    verdicts = _replay(_cut_events(cuts, F.col("cut_id")), record_bounds, scratch, per_block)
    return verdicts.select(F.col("id").alias("cut_id"), "log_id", "side", "status", "first_after", "last_after")


def one_sided_verdicts(cuts: DataFrame, record_bounds: DataFrame, side: str, rows_per_bucket: int = 200_000) -> DataFrame:
    """The verdicts of :func:`cut_verdicts` for cuts of one side only, without walking a log's cuts in turn.

    Front cuts only ever raise a log's first index.  So one is valid exactly if it lies within the log's
    records and no such cut before it was higher, and the highest so far is the first index left.  Back cuts
    mirror this.  A running maximum or minimum finds both, and splits a log with very many cuts.
    """
    logs = bounds_of(cuts.select("log_id").distinct(), record_bounds).select("log_id", "first_idx", "last_idx")
    rows = cuts.select("cut_id", "log_id", "side", F.col("at_idx").cast("long").alias("at_idx")).join(logs, "log_id")
    within = F.when((F.col("last_idx") > 0) & F.col("at_idx").between(F.col("first_idx"), F.col("last_idx")), F.col("at_idx"))
    ran = running_total(rows.withColumn("within", within), ["log_id"], ["cut_id"], range_bucket(cuts, "cut_id", rows_per_bucket),
                        F.col("within"), "reached", how="max" if side == "front" else "min")
    valid = F.coalesce(F.col("within") == F.col("reached"), F.lit(False))
    after = {"first_idx": F.col("first_idx"), "last_idx": F.col("last_idx")}
    moved = "first_idx" if side == "front" else "last_idx"
    after[moved] = F.coalesce("reached", moved)
    return ran.select("cut_id", "log_id", "side", F.when(valid, F.lit(OK)).otherwise(F.lit(OUT_OF_RANGE)).alias("status"),
                      after["first_idx"].alias("first_after"), after["last_idx"].alias("last_after"))


def final_bounds(verdicts: DataFrame) -> DataFrame:
    """Bounds of each log after its last cut."""
    last = verdicts.groupBy("log_id").agg(F.max_by(F.struct("first_after", "last_after"), "cut_id").alias("_b"))
    return last.select("log_id", F.col("_b.first_after").alias("keep_from"), F.col("_b.last_after").alias("keep_to"))


def keep_within(records: DataFrame, kept: DataFrame) -> DataFrame:
    """Records inside each log's kept bounds; logs without bounds stay whole."""
    j = records.join(kept, on="log_id", how="left")
    inside = F.col("keep_from").isNull() | F.col("idx").between(F.col("keep_from"), F.col("keep_to"))
    return j.where(inside).select("log_id", "idx", "data")


def replay_events(summaries: DataFrame, batch_times: DataFrame, cuts: DataFrame, record_bounds: DataFrame,
                  scratch: str | None = None, per_block: int = EVENTS_PER_BLOCK) -> DataFrame:
    """Apply appends and cuts of each log together in time order (batches first on ties).

    Returns one row per event with its order within the log, its verdict and
    the bounds after it.  Only per-batch and per-cut summaries travel, never records.
    """
    batches = summaries.join(batch_times, "batch_id").select(
        "log_id", F.lit("batch").alias("kind"), F.col("batch_id").alias("id"), F.unix_micros("submitted_at").alias("at"),
        F.lit(0).alias("rank"), F.lit(None).cast("string").alias("side"),
        F.coalesce("consistent", F.lit(False)).alias("usable"),
        F.coalesce("base", F.lit(0)).cast("long").alias("base"), "n_rows")
    events = batches.unionByName(_cut_events(cuts, F.unix_micros("requested_at")))
    return _replay(events, record_bounds, scratch, per_block)


class OutOfOrder(ValueError):
    """A batch that does not continue its log."""


class OutOfRange(ValueError):
    """A cut outside its log's bounds."""


def until_refused(replayed: DataFrame) -> DataFrame:
    """Per log: the events applied before the first refused one, the bounds then, and what was refused.

    A refused event changes nothing, so the bounds after it are those at the stop.
    """
    refused = F.when(F.col("status") != OK, F.col("ord"))
    event = F.struct("status", "kind", "id", "first_after", "last_after", "ord")
    found = replayed.groupBy("log_id").agg(
        F.min_by(event, refused).alias("stop"), F.max_by(event, F.col("ord")).alias("end"), F.count("*").alias("events"))
    at = F.coalesce("stop", "end")
    return found.select(
        "log_id", F.coalesce("stop.ord", "events").alias("applied"), at["first_after"].alias("first_idx"),
        at["last_after"].alias("last_idx"), F.col("stop.status").alias("error"), F.col("stop.kind").alias("event"),
        F.col("stop.id").alias("event_id"))


def refusal(report: Row) -> ValueError | None:
    """The exception for one row of :func:`until_refused`, for callers that stop on errors."""
    kinds = {OUT_OF_ORDER: OutOfOrder, OUT_OF_RANGE: OutOfRange}
    return kinds[report.error](f"{report.log_id}: {report.event} {report.event_id} is refused") if report.error else None


def replay_records(records: DataFrame, batches: DataFrame, replayed: DataFrame) -> DataFrame:
    """Final records after a replay: the latest accepted write of each index inside the final bounds."""
    accepted = replayed.where((F.col("kind") == "batch") & (F.col("status") == OK)).select(F.col("id").alias("batch_id"), "ord")
    writes = (batches.join(accepted, "batch_id").select("log_id", "idx", "data", "ord")
              .unionByName(records.select("log_id", "idx", "data", F.lit(-1).cast("long").alias("ord"))))
    latest = writes.groupBy("log_id", "idx").agg(F.max_by("data", "ord").alias("data"))
    last_state = replayed.groupBy("log_id").agg(F.max_by(F.struct("first_after", "last_after"), "ord").alias("_b"))
    kept = last_state.select("log_id", F.col("_b.first_after").alias("keep_from"), F.col("_b.last_after").alias("keep_to"))
    return keep_within(latest, kept)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out
