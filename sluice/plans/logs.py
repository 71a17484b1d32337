"""Queries and jobs over the sequenced logs: bounds, appends, cuts, reads, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import sequenced as ops
from sluice.session import fresh_dir
from sluice.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.log_records(_t(spark, tables_dir, "log_entries"))


def _bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds of every log with records; payloads stay unread."""
    return ops.bounds(_t(spark, tables_dir, "log_entries").select("log_id", "idx").distinct())


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def log_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last index of every log any log table names; 0 and 0 without records."""
    logs = ops.named_logs(*[_t(spark, tables_dir, n) for n in ("log_entries", "log_batches", "log_cuts", "log_lookups")])
    return ops.bounds_of(logs, _bounds(spark, tables_dir))


def _append_run(spark: SparkSession, tables_dir: str, scratch: str):
    records = _records(spark, tables_dir)
    batches = _t(spark, tables_dir, "log_batches")
    summaries = ops.materialize(ops.batch_summaries(batches), f"{scratch}/summaries")
    last = ops.materialize(_bounds(spark, tables_dir).select("log_id", "last_idx"), f"{scratch}/last")
    accepted = ops.accepted_batches(summaries, last, scratch)
    verdicts = ops.append_verdicts(summaries, accepted, last)
    return records, batches, accepted, verdicts


def log_append_check(spark: SparkSession, tables_dir: str, scratch: str | None = None) -> DataFrame:
    """Per batch: accepted ('ok') or 'out_of_order', with the log's last index before and after."""
    scratch = scratch or fresh_dir(spark, "log_append_check")
    return _append_run(spark, tables_dir, scratch)[3]


def log_batch_append_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append accepted batches whole to the log table, written as a new table with a per-batch report."""
    out = out_dir or fresh_dir(spark, "log_batch_append_job")
    records, batches, accepted, verdicts = _append_run(spark, tables_dir, f"{out}/_work")
    _write(verdicts, f"{out}/report")
    return ops.write_log(records.unionByName(ops.appended_rows(batches, accepted)), f"{out}/log")


def _truncate_job(spark: SparkSession, tables_dir: str, side: str, out: str) -> DataFrame:
    cuts = _t(spark, tables_dir, "log_cuts").where(F.col("side") == side)
    verdicts = _write(ops.one_sided_verdicts(cuts, _bounds(spark, tables_dir), side), f"{out}/report")
    return ops.write_log(ops.keep_within(_records(spark, tables_dir), ops.final_bounds(verdicts)), f"{out}/log")


def log_front_truncate_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Retention: apply the front cuts in order, keeping records from each valid cut on."""
    return _truncate_job(spark, tables_dir, "front", out_dir or fresh_dir(spark, "log_front_truncate_job"))


def log_back_truncate_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rollback: apply the back cuts in order, keeping records up to each valid cut."""
    return _truncate_job(spark, tables_dir, "back", out_dir or fresh_dir(spark, "log_back_truncate_job"))


def log_cut_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every cut (both sides, in cut_id order per log) and the bounds after it."""
    return ops.cut_verdicts(_t(spark, tables_dir, "log_cuts"), _bounds(spark, tables_dir))


def log_bulk_read_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every point read, flagging indexes that are not found."""
    lookups = _t(spark, tables_dir, "log_lookups")
    return ops.bulk_read(lookups, ops.requested_records(_t(spark, tables_dir, "log_entries"), lookups))


def log_read_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every requested index range, and the runs of indexes that have none."""
    return ops.read_ranges(_t(spark, tables_dir, "log_ranges"), _records(spark, tables_dir))


def log_context_read(spark: SparkSession, tables_dir: str, radius: int = 5) -> DataFrame:
    """For every point read, the records within ``radius`` indexes of it (a read with context).

    Each lookup becomes the range ``[idx - radius, idx + radius]`` of its log,
    answered by the block-keyed range join; lookups without an index ask for
    nothing.
    """
    lookups = _t(spark, tables_dir, "log_lookups")
    ranges = lookups.select(F.col("lookup_id").alias("range_id"), "log_id",
                            (F.col("idx") - radius).alias("from_idx"), (F.col("idx") + radius).alias("to_idx"))
    near = ranges.where("from_idx IS NOT NULL").select("log_id", F.explode(F.sequence("from_idx", "to_idx")).alias("idx"))
    rows, _ = ops.range_read(ranges, ops.requested_records(_t(spark, tables_dir, "log_entries"), near))
    return rows.select(F.col("range_id").alias("lookup_id"), "log_id", "idx", "data")


def log_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, records, bounds, missing indexes and repeated rows per log."""
    return ops.gap_audit(_t(spark, tables_dir, "log_entries"))


def _replayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    batches = _t(spark, tables_dir, "log_batches")
    times = batches.groupBy("batch_id").agg(F.min("submitted_at").alias("submitted_at"))
    return ops.replay_events(ops.batch_summaries(batches), times, _t(spark, tables_dir, "log_cuts"), _bounds(spark, tables_dir))


def log_op_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final records after replaying appends and cuts together in time order."""
    return ops.replay_records(_records(spark, tables_dir), _t(spark, tables_dir, "log_batches"), _replayed(spark, tables_dir))


def log_failfast_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay each log until its first refused append or cut, and name what stopped it."""
    logs = ops.named_logs(*[_t(spark, tables_dir, n) for n in ("log_entries", "log_batches", "log_cuts")])
    start = ops.bounds_of(logs, _bounds(spark, tables_dir)).select(
        "log_id", F.col("first_idx").alias("first"), F.col("last_idx").alias("last"))
    return start.join(ops.until_refused(_replayed(spark, tables_dir)), "log_id", "left").select(
        "log_id", F.coalesce("applied", F.lit(0)).cast("long").alias("applied"), F.coalesce("first_idx", "first").alias("first_idx"),
        F.coalesce("last_idx", "last").alias("last_idx"), "error", "event", "event_id")


# ---------------------------------------------------------------- SQL statements of the same results

_RECORDS_SQL = "SELECT DISTINCT log_id, idx, data FROM log_entries"
_BOUNDS_SQL = f"SELECT log_id, min(idx) AS first_idx, max(idx) AS last_idx, count(*) AS records FROM ({_RECORDS_SQL}) GROUP BY log_id"

LOG_BOUNDS_SQL = f"""
WITH ids AS (SELECT log_id FROM log_entries UNION SELECT log_id FROM log_batches
             UNION SELECT log_id FROM log_cuts UNION SELECT log_id FROM log_lookups)
SELECT i.log_id, coalesce(b.first_idx, 0)::BIGINT AS first_idx, coalesce(b.last_idx, 0)::BIGINT AS last_idx,
       coalesce(b.records, 0)::BIGINT AS records
FROM ids i LEFT JOIN ({_BOUNDS_SQL}) b USING (log_id)
"""

_BATCHES_SQL = """
SELECT batch_id, min(log_id) AS log_id, count(*) AS n_rows, min(idx - batch_pos) AS base,
       (min(log_id) = max(log_id) AND min(batch_pos) = 1 AND max(batch_pos) = count(*)
        AND min(idx - batch_pos) = max(idx - batch_pos)) AS consistent,
       row_number() OVER (PARTITION BY min(log_id) ORDER BY batch_id) AS rn
FROM log_batches GROUP BY batch_id
"""

LOG_APPEND_CHECK_SQL = f"""
WITH RECURSIVE b AS ({_BATCHES_SQL}),
     start AS (SELECT DISTINCT b.log_id, coalesce(x.last_idx, 0) AS last FROM b LEFT JOIN ({_BOUNDS_SQL}) x USING (log_id)),
     r(log_id, rn, batch_id, n_rows, ok, last_before, last_after) AS (
       SELECT log_id, 0::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BOOLEAN, last, last FROM start
       UNION ALL
       SELECT b.log_id, b.rn, b.batch_id, b.n_rows, b.consistent AND b.base = r.last_after, r.last_after,
              CASE WHEN b.consistent AND b.base = r.last_after THEN b.base + b.n_rows ELSE r.last_after END
       FROM r JOIN b ON b.log_id = r.log_id AND b.rn = r.rn + 1)
SELECT batch_id, log_id, n_rows::BIGINT AS n_rows, CASE WHEN ok THEN 'ok' ELSE 'out_of_order' END AS status,
       last_before::BIGINT AS last_before, last_after::BIGINT AS last_after
FROM r WHERE rn > 0
"""

LOG_BATCH_APPEND_SQL = f"""
WITH v AS ({LOG_APPEND_CHECK_SQL})
SELECT log_id, idx, data FROM ({_RECORDS_SQL})
UNION ALL
SELECT b.log_id, b.idx, b.data FROM log_batches b JOIN v ON v.batch_id = b.batch_id AND v.status = 'ok'
"""

_CUT_SCAN_SQL = """
WITH RECURSIVE c AS (SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY cut_id) AS rn FROM log_cuts {where}),
     start AS (SELECT DISTINCT c.log_id, coalesce(x.first_idx, 0) AS f, coalesce(x.last_idx, 0) AS l
               FROM c LEFT JOIN ({bounds}) x USING (log_id)),
     r(log_id, rn, cut_id, side, ok, f, l) AS (
       SELECT log_id, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, NULL::BOOLEAN, f, l FROM start
       UNION ALL
       SELECT c.log_id, c.rn, c.cut_id, c.side,
              coalesce(r.l > 0 AND c.at_idx BETWEEN r.f AND r.l AND c.side IN ('front', 'back'), false),
              CASE WHEN coalesce(r.l > 0 AND c.at_idx BETWEEN r.f AND r.l, false) AND c.side = 'front' THEN c.at_idx ELSE r.f END,
              CASE WHEN coalesce(r.l > 0 AND c.at_idx BETWEEN r.f AND r.l, false) AND c.side = 'back' THEN c.at_idx ELSE r.l END
       FROM r JOIN c ON c.log_id = r.log_id AND c.rn = r.rn + 1)
SELECT cut_id, log_id, side, CASE WHEN ok THEN 'ok' ELSE 'out_of_range' END AS status,
       f::BIGINT AS first_after, l::BIGINT AS last_after, rn FROM r WHERE rn > 0
"""

LOG_CUT_CHECK_SQL = (f"SELECT cut_id, log_id, side, status, first_after, last_after FROM ("
                     f"{_CUT_SCAN_SQL.format(where='', bounds=_BOUNDS_SQL)})")


def _truncated_sql(side: str) -> str:
    scan = _CUT_SCAN_SQL.format(where=f"WHERE side = '{side}'", bounds=_BOUNDS_SQL)
    return f"""
WITH v AS ({scan}), fin AS (SELECT log_id, arg_max(first_after, rn) AS f, arg_max(last_after, rn) AS l FROM v GROUP BY log_id)
SELECT r.log_id, r.idx, r.data FROM ({_RECORDS_SQL}) r LEFT JOIN fin USING (log_id)
WHERE fin.f IS NULL OR r.idx BETWEEN fin.f AND fin.l
"""


LOG_FRONT_TRUNCATE_SQL = _truncated_sql("front")
LOG_BACK_TRUNCATE_SQL = _truncated_sql("back")

LOG_BULK_READ_SQL = f"""
SELECT q.lookup_id, q.log_id, q.idx, r.log_id IS NOT NULL AS found, r.data
FROM log_lookups q LEFT JOIN ({_RECORDS_SQL}) r ON r.log_id = q.log_id AND r.idx = q.idx
"""

LOG_GAP_AUDIT_SQL = """
WITH d AS (SELECT log_id, idx, count(*) AS n, max(octet_length(data)) AS len FROM log_entries GROUP BY log_id, idx)
SELECT log_id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS records, min(idx) AS first_idx, max(idx) AS last_idx,
       (max(idx) - min(idx) + 1 - count(*))::BIGINT AS missing, (sum(n) - count(*))::BIGINT AS repeated,
       sum(len)::BIGINT AS bytes
FROM d GROUP BY log_id
"""

_REPLAY_SQL = f"""
WITH RECURSIVE b AS (SELECT batch_id, min(log_id) AS log_id, count(*) AS n_rows, min(idx - batch_pos) AS base,
                            (min(log_id) = max(log_id) AND min(batch_pos) = 1 AND max(batch_pos) = count(*)
                             AND min(idx - batch_pos) = max(idx - batch_pos)) AS consistent, min(submitted_at) AS t
                     FROM log_batches GROUP BY batch_id),
     e AS (SELECT log_id, 'batch' AS kind, batch_id AS id, t, 0 AS kr, consistent, base, n_rows, NULL::VARCHAR AS side,
                  NULL::BIGINT AS at_idx FROM b
           UNION ALL
           SELECT log_id, 'cut', cut_id, requested_at, 1, NULL, NULL, NULL, side, at_idx FROM log_cuts),
     en AS (SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY t, kr, id) AS rn FROM e),
     start AS (SELECT DISTINCT en.log_id, coalesce(x.first_idx, 0) AS f, coalesce(x.last_idx, 0) AS l
               FROM en LEFT JOIN ({_BOUNDS_SQL}) x USING (log_id)),
     r(log_id, rn, kind, id, ok, f, l) AS (
       SELECT log_id, 0::BIGINT, NULL::VARCHAR, NULL::BIGINT, NULL::BOOLEAN, f, l FROM start
       UNION ALL
       SELECT en.log_id, en.rn, en.kind, en.id,
              CASE WHEN en.kind = 'batch' THEN en.consistent AND en.base = r.l
                   ELSE coalesce(r.l > 0 AND en.at_idx BETWEEN r.f AND r.l AND en.side IN ('front', 'back'), false) END,
              CASE WHEN en.kind = 'batch' AND en.consistent AND en.base = r.l AND r.l = 0 THEN en.base + 1
                   WHEN en.kind = 'cut' AND en.side = 'front' AND coalesce(r.l > 0 AND en.at_idx BETWEEN r.f AND r.l, false) THEN en.at_idx
                   ELSE r.f END,
              CASE WHEN en.kind = 'batch' AND en.consistent AND en.base = r.l THEN en.base + en.n_rows
                   WHEN en.kind = 'cut' AND en.side = 'back' AND coalesce(r.l > 0 AND en.at_idx BETWEEN r.f AND r.l, false) THEN en.at_idx
                   ELSE r.l END
       FROM r JOIN en ON en.log_id = r.log_id AND en.rn = r.rn + 1)
"""

LOG_OP_REPLAY_SQL = f"""{_REPLAY_SQL},
     fin AS (SELECT log_id, arg_max(f, rn) AS f, arg_max(l, rn) AS l FROM r GROUP BY log_id),
     w AS (SELECT log_id, idx, data, -1 AS ord FROM ({_RECORDS_SQL})
           UNION ALL
           SELECT lb.log_id, lb.idx, lb.data, r.rn FROM log_batches lb JOIN r ON r.kind = 'batch' AND r.id = lb.batch_id AND r.ok),
     latest AS (SELECT log_id, idx, arg_max(data, ord) AS data FROM w GROUP BY log_id, idx)
SELECT latest.log_id, latest.idx, latest.data FROM latest LEFT JOIN fin USING (log_id)
WHERE fin.f IS NULL OR latest.idx BETWEEN fin.f AND fin.l
"""

LOG_FAILFAST_REPLAY_SQL = f"""{_REPLAY_SQL},
     stop AS (SELECT log_id, min(rn) AS rn FROM r WHERE NOT ok GROUP BY log_id),
     fin AS (SELECT r.log_id, max(r.rn) AS rn FROM r LEFT JOIN stop USING (log_id) WHERE stop.rn IS NULL OR r.rn <= stop.rn
             GROUP BY r.log_id),
     ids AS (SELECT log_id FROM log_entries UNION SELECT log_id FROM log_batches UNION SELECT log_id FROM log_cuts)
SELECT ids.log_id, coalesce(CASE WHEN r.ok IS false THEN r.rn - 1 ELSE r.rn END, 0)::BIGINT AS applied,
       coalesce(r.f, b.first_idx, 0)::BIGINT AS first_idx, coalesce(r.l, b.last_idx, 0)::BIGINT AS last_idx,
       CASE WHEN r.ok IS false THEN CASE r.kind WHEN 'batch' THEN 'out_of_order' ELSE 'out_of_range' END END AS error,
       CASE WHEN r.ok IS false THEN r.kind END AS event, CASE WHEN r.ok IS false THEN r.id END AS event_id
FROM ids LEFT JOIN fin USING (log_id) LEFT JOIN r ON r.log_id = fin.log_id AND r.rn = fin.rn
LEFT JOIN ({_BOUNDS_SQL}) b ON b.log_id = ids.log_id
"""

LOG_CONTEXT_READ_SQL = f"""
SELECT q.lookup_id, q.log_id, r.idx, r.data
FROM log_lookups q JOIN ({_RECORDS_SQL}) r ON r.log_id = q.log_id AND r.idx BETWEEN q.idx - 5 AND q.idx + 5
"""
