"""Sequenced-log queries against recursive SQL statements on DuckDB and a Python list model."""

from __future__ import annotations

import os
import random

import pytest

from sluice.operators import sequenced as ops
from sluice.plans import logs as plans
from tests.conftest import assert_same_rows, duck, rows_of_spark

SQL_CHECKED = [
    ("log_bounds", plans.log_bounds, plans.LOG_BOUNDS_SQL),
    ("log_append_check", plans.log_append_check, plans.LOG_APPEND_CHECK_SQL),
    ("log_batch_append_job", plans.log_batch_append_job, plans.LOG_BATCH_APPEND_SQL),
    ("log_cut_check", plans.log_cut_check, plans.LOG_CUT_CHECK_SQL),
    ("log_front_truncate_job", plans.log_front_truncate_job, plans.LOG_FRONT_TRUNCATE_SQL),
    ("log_back_truncate_job", plans.log_back_truncate_job, plans.LOG_BACK_TRUNCATE_SQL),
    ("log_bulk_read_job", plans.log_bulk_read_job, plans.LOG_BULK_READ_SQL),
    ("log_gap_audit", plans.log_gap_audit, plans.LOG_GAP_AUDIT_SQL),
    ("log_op_replay", plans.log_op_replay, plans.LOG_OP_REPLAY_SQL),
    ("log_failfast_replay_job", plans.log_failfast_replay_job, plans.LOG_FAILFAST_REPLAY_SQL),
    ("log_context_read", plans.log_context_read, plans.LOG_CONTEXT_READ_SQL),
]


@pytest.mark.parametrize("name,query,sql", SQL_CHECKED, ids=[c[0] for c in SQL_CHECKED])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, query, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(query(spark, d), duck(d), sql)


def _model_appends(last, batches):
    """Plain-Python statement of the append rule over batches in id order."""
    out = []
    for bid, rows in batches:
        ok = all(idx == last + pos for pos, idx in rows) and [p for p, _ in rows] == list(range(1, len(rows) + 1))
        before = last
        if ok:
            last += len(rows)
        out.append((bid, "ok" if ok else "out_of_order", before, last))
    return out


@pytest.mark.parametrize("per_range", [3, 7, 100_000])
def test_append_rules_long_chain(spark, tmp_path, per_range):
    # Made-up batches for the test, with gaps, swaps and repeats on purpose.
    batches = []
    bid = 0
    last = 9
    for i in range(40):  # a long accepted chain with rejected batches mixed in
        bid += 1
        batches.append((bid, [(p, last + p) for p in range(1, 4)]))
        last += 3
        if i % 5 == 0:
            bid += 1
            batches.append((bid, [(1, last + 1), (2, last + 3)]))  # gap
            bid += 1
            batches.append((bid, [(1, last + 2), (2, last + 1)]))  # swapped
            bid += 1
            batches.append((bid, [(1, last - 1)]))  # repeat of an existing index
    batches.append((bid + 1, [(1, 10), (2, 12), (3, 11), (4, 13)]))
    rows = [(b, "L", p, i, b"x") for b, rs in batches for p, i in rs]
    rows += [(900, "new", 1, 2, b"x"), (901, "new", 1, 1, b"x"), (902, "new", 1, 0, b"x")]
    df = spark.createDataFrame(rows, "batch_id long, log_id string, batch_pos int, idx long, data binary")
    start = spark.createDataFrame([("L", 9)], "log_id string, last_idx long")
    summaries = ops.batch_summaries(df)
    accepted = ops.accepted_batches(summaries, start, str(tmp_path), batches_per_range=per_range)
    got = {r.batch_id: (r.status, r.last_before, r.last_after)
           for r in ops.append_verdicts(summaries, accepted, start, rows_per_bucket=7).collect()}
    want = _model_appends(9, batches) + [(b, s, x, y) for b, s, x, y in _model_appends(0, [(900, [(1, 2)]), (901, [(1, 1)]), (902, [(1, 0)])])]
    assert got == {b: (s, x, y) for b, s, x, y in want}


def test_cut_rules(spark):
    records = spark.createDataFrame([("L", i, b"d") for i in range(1, 101)], "log_id string, idx long, data binary")
    cuts = [(1, "L", "front", 0), (2, "L", "front", 101), (3, "L", "front", 1), (4, "L", "front", 81),
            (5, "L", "back", 80), (6, "L", "back", 100), (7, "L", "back", 90), (8, "L", "front", None),
            (9, "L", "front", 90), (10, "L", "back", 90), (11, "E", "back", 1)]
    cdf = spark.createDataFrame(cuts, "cut_id long, log_id string, side string, at_idx long")
    got = {r.cut_id: (r.status, r.first_after, r.last_after) for r in ops.cut_verdicts(cdf, ops.bounds(records)).collect()}
    assert got == {1: ("out_of_range", 1, 100), 2: ("out_of_range", 1, 100), 3: ("ok", 1, 100), 4: ("ok", 81, 100),
                   5: ("out_of_range", 81, 100), 6: ("ok", 81, 100), 7: ("ok", 81, 90), 8: ("out_of_range", 81, 90),
                   9: ("ok", 90, 90), 10: ("ok", 90, 90), 11: ("out_of_range", 0, 0)}
    kept = ops.keep_within(records, ops.final_bounds(ops.cut_verdicts(cdf, ops.bounds(records))))
    assert sorted(r.idx for r in kept.collect()) == [90]


def test_long_logs_are_scanned_in_blocks(spark, tmp_path):
    """One refused batch before a thousand good ones, with cuts among them: as many steps as blocks."""
    from pyspark.sql import functions as F
    batches = spark.range(1001).select(
        F.col("id").alias("batch_id"), F.lit("L").alias("log_id"), F.lit(1).alias("batch_pos"),
        F.when(F.col("id") == 0, 7).otherwise(F.col("id")).alias("idx"), F.timestamp_seconds("id").alias("submitted_at"))
    cuts = spark.createDataFrame([(1, "L", "front", 300, 400), (2, "L", "front", 299, 401), (3, "L", "back", None, 402)],
                                 "cut_id long, log_id string, side string, at_idx long, t long").withColumn(
        "requested_at", F.timestamp_seconds("t"))
    empty = ops.bounds(spark.createDataFrame([], "log_id string, idx long"))
    times = batches.select("batch_id", "submitted_at")
    got = ops.replay_events(ops.batch_summaries(batches), times, cuts, empty, scratch=str(tmp_path), per_block=400).collect()
    assert sorted((r.kind, r.id) for r in got if r.status != "ok") == [("batch", 0), ("cut", 2), ("cut", 3)]
    assert [(r.first_after, r.last_after) for r in got if r.ord == 1003] == [(300, 1000)]
    assert len(list(tmp_path.glob("scan-*/block*"))) == 3


def test_refusals_as_exceptions(spark):
    rows = [("A", "batch", 1, 0, "ok", 1, 4), ("A", "cut", 9, 1, "out_of_range", 1, 4), ("A", "batch", 2, 2, "ok", 1, 6),
            ("B", "batch", 3, 0, "ok", 1, 1)]
    replayed = spark.createDataFrame(rows, "log_id string, kind string, id long, ord long, status string, first_after long, last_after long")
    report = {r.log_id: r for r in ops.until_refused(replayed).collect()}
    assert tuple(report["A"])[1:] == (1, 1, 4, "out_of_range", "cut", 9)
    assert tuple(report["B"])[1:] == (1, 1, 1, None, None, None)
    assert isinstance(ops.refusal(report["A"]), ops.OutOfRange) and ops.refusal(report["B"]) is None


def test_log_lifecycle(spark):
    """The life of one log: appends with out-of-order tries, retention, rollback and re-appends."""
    from pyspark.sql import functions as F
    events, batches, cuts = [], [], []
    t = 0

    def append(indexes, ok):
        nonlocal t
        t += 1
        batches.extend((t, "L", p, i, f"data-{i}".encode(), t) for p, i in enumerate(indexes, start=1))
        events.append(("batch", t, ok))

    def cut(side, at, ok, bounds):
        nonlocal t
        t += 1
        cuts.append((t, "L", side, at, t))
        events.append(("cut", t, ok, bounds))

    append([2], False)                       # a new log starts at 1
    append([1, 2, 3, 4, 5, 6, 7], True)
    append([9, 10], False)                   # a gap
    cut("back", 5, True, (1, 5))
    append([8], False)                       # where the log ended before the cut
    append([6, 7, 8], True)
    cut("front", 3, True, (3, 8))
    cut("front", 2, False, (3, 8))
    cut("back", 9, False, (3, 8))
    append([9, 11], False)                   # a gap inside the batch
    append([9], True)
    cut("front", 8, True, (8, 9))

    bdf = spark.createDataFrame(batches, "batch_id long, log_id string, batch_pos int, idx long, data binary, t long")
    bdf = bdf.withColumn("submitted_at", F.timestamp_seconds("t")).drop("t")
    cdf = spark.createDataFrame(cuts, "cut_id long, log_id string, side string, at_idx long, t long")
    cdf = cdf.withColumn("requested_at", F.timestamp_seconds("t")).drop("t")
    empty = spark.createDataFrame([], "log_id string, idx long, data binary")
    summaries = ops.batch_summaries(bdf)
    times = bdf.groupBy("batch_id").agg(F.min("submitted_at").alias("submitted_at"))
    replayed = {(r.kind, r.id): r for r in ops.replay_events(summaries, times, cdf, ops.bounds(empty)).collect()}
    for ev in events:
        row = replayed[(ev[0], ev[1])]
        assert (row.status == "ok") == ev[2], ev
        if ev[0] == "cut":
            assert (row.first_after, row.last_after) == ev[3], ev
    final = ops.replay_records(empty, bdf, ops.replay_events(summaries, times, cdf, ops.bounds(empty)))
    assert sorted((r.idx, bytes(r.data)) for r in final.collect()) == [(8, b"data-8"), (9, b"data-9")]
    lookups = spark.createDataFrame([(1, "L", 0), (2, "L", 9), (3, "L", 10), (4, "M", 1)], "lookup_id long, log_id string, idx long")
    assert {r.lookup_id: r.found for r in ops.bulk_read(lookups, final).collect()} == {1: False, 2: True, 3: False, 4: False}


def test_range_read_against_brute_force(spark):
    records = [("L", i, f"d{i}".encode()) for i in list(range(5, 60)) + list(range(70, 90))] + [("M", 1, b"m1")]
    rdf = spark.createDataFrame(records, "log_id string, idx long, data binary")
    ranges = [(1, "L", 1, 10), (2, "L", 50, 75), (3, "L", 80, 200), (4, "L", 30, 20), (5, "M", 1, 1),
              (6, "X", 1, 5), (7, "L", None, 9), (8, "L", 0, 6), (9, "L", 10, 10)]
    qdf = spark.createDataFrame(ranges, "range_id long, log_id string, from_idx long, to_idx long")
    rows, report = ops.range_read(qdf, rdf, block=7)
    have = {(l, i): d for l, i, d in records}
    want_rows, want_report = set(), {}
    for rid, log, a, b in ranges:
        n_found = 0
        if a is not None and b is not None:
            for i in range(max(a, 1), b + 1):
                if (log, i) in have:
                    want_rows.add((rid, log, i, have[(log, i)]))
                    n_found += 1
        size = max(0, b - max(a, 1) + 1) if a is not None and b is not None else 0
        want_report[rid] = (n_found, size - n_found)
    assert {(r.range_id, r.log_id, r.idx, bytes(r.data)) for r in rows.collect()} == want_rows
    assert {r.range_id: (r.found, r.missing) for r in report.collect()} == want_report


def test_ranges_are_covered_by_records_and_absent_runs(spark):
    have = {"L": [5, 6, 7, 10, 11, 20], "M": [1]}
    records = spark.createDataFrame([(k, i, b"%d" % i) for k, v in have.items() for i in v * 2], "log_id string, idx long, data binary")
    asks = [(1, "L", 6, 12), (2, "L", None, 7), (3, "L", 11, None), (4, "L", 0, 10**12), (5, "L", 9, 8), (6, "X", 3, 4),
            (7, "X", None, 4), (8, "M", None, None), (9, "L", 30, 40), (10, None, 1, 2), (11, "L", 8, 8)]
    ranges = spark.createDataFrame(asks, "range_id long, log_id string, from_idx long, to_idx long")
    want = set()
    for n, log, low, high in asks:
        own = have.get(log, [])
        low, high = own[0] if low is None and own else low, own[-1] if high is None and own else high
        if low is None or high is None:
            continue
        at = low
        for i in [i for i in own if low <= i <= high] + [high + 1]:
            if at < i:
                want.add((n, log, at, i - 1, False, None))
            if i <= high:
                want.add((n, log, i, i, True, b"%d" % i))
            at = i + 1
    got = [(*r[:5], r.data and bytes(r.data)) for r in ops.read_ranges(ranges, ops.log_records(records)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_overlaps_match_all_pairs(spark):
    made = random.Random(4)
    spans = lambda n: [(i, made.choice("ab"), low, low + made.choice([0, 0, 1, 3, 50, 700])) for i, low in enumerate(made.choices(range(1, 2000), k=n))]
    ranges, gaps = spans(60), spans(80)
    got = ops.overlaps(spark.createDataFrame(ranges, "range_id long, log_id string, from_idx long, to_idx long"),
                       spark.createDataFrame([g[1:] for g in gaps], "log_id string, low long, high long")).collect()
    want = [(r, log, a, b, low, high) for r, log, a, b in ranges for _, other, low, high in gaps if log == other and low <= b and a <= high]
    assert sorted(map(tuple, got)) == sorted(want)


def test_many_ranges_meet_only_their_own_gaps(spark):
    # One log with 10,000 gaps and 10,000 ranges that cover two gaps each: 20,000 of 100 million pairs.
    ranges = spark.range(10_000).selectExpr("id AS range_id", "'hot' AS log_id", "id * 10 + 5 AS from_idx", "id * 10 + 22 AS to_idx")
    gaps = spark.range(1, 10_003).selectExpr("'hot' AS log_id", "id * 10 AS low", "id * 10 + 2 AS high")
    found = ops.overlaps(ranges, gaps)
    assert found.count() == 20_000 and "NestedLoop" not in found._jdf.queryExecution().toString()


@pytest.mark.parametrize("side", ["front", "back"])
def test_one_sided_verdicts_match_the_scan(spark, side):
    made = random.Random(9)
    # Made-up cuts: most of them of one log; some outside the bounds, without an index, or of an unknown log.
    cuts = spark.createDataFrame([(i, made.choice(["hot", "hot", "hot", "b", "gone"]), side, made.choice([None, 0, *range(1, 130)])) for i in range(300)],
                                 "cut_id long, log_id string, side string, at_idx long")
    bounds = spark.createDataFrame([("hot", 10, 110, 101), ("b", 1, 100, 100)], "log_id string, first_idx long, last_idx long, records long")
    scanned = ops.cut_verdicts(cuts, bounds)
    assert sorted(map(tuple, ops.one_sided_verdicts(cuts, bounds, side, rows_per_bucket=20).collect())) == sorted(map(tuple, scanned.collect()))
