"""Streaming jobs: several micro-batches with a stop and restart give the batch results."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators import keyed as keyedops
from sluice.operators import messages as msgops
from sluice.plans import keyed as keyedplans
from sluice.plans import logs as logplans
from sluice.plans import messages as msgplans
from sluice.plans import streams
from sluice.plans import text as textplans
from sluice.sources.tables import KEY_UPDATES, LOG_BATCHES, MESSAGES, TEXT_LINES, read_table
from sluice.streaming import jobs
from sluice.streaming.sinks import read_batches, write_batch
from sluice.streaming.state import continue_totals, start_from, state_table
from tests.conftest import data_root, duck, rows_of_duck, rows_of_spark
from tests.streamkit import release, stage_in_order

DRAIN = {"availableNow": True}


def _feed(spark, schema, feed):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(feed)


def _run_in_two_parts(spark, staged, feed, schema, start_job):
    """Run a job over the first half of the feed, stop, then resume over the rest."""
    release(staged, feed, len(staged) // 2)
    q = start_job(_feed(spark, schema, feed))
    q.awaitTermination()
    first = q.recentProgress
    release(staged, feed, len(staged))
    q = start_job(_feed(spark, schema, feed))
    q.awaitTermination()
    assert q.exception() is None
    return len(first) + len(q.recentProgress)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_word_count_streaming_restart(spark, folder, tmp_path):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lines = read_table(spark, sf001, "text_lines")
    staged = stage_in_order(lines, "line_id", str(tmp_path / "staged"), 4)
    batches = _run_in_two_parts(spark, staged, str(tmp_path / "feed"), TEXT_LINES,
                                lambda s: jobs.word_count(s, str(tmp_path / "ck"), DRAIN))
    assert batches >= 4
    assert rows_of_spark(state_table(spark, str(tmp_path / "ck"), jobs.WORD_COUNTS)) == rows_of_spark(textplans.word_count_job(spark, sf001))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_routed_running_count_restart(spark, folder, tmp_path):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lines = read_table(spark, sf001, "text_lines")
    staged = stage_in_order(lines, "line_id", str(tmp_path / "staged"), 4)
    out = str(tmp_path / "out")
    totals = str(tmp_path / "totals")
    _run_in_two_parts(spark, staged, str(tmp_path / "feed"), TEXT_LINES,
                      lambda s: jobs.routed_running_count(s, out, totals, str(tmp_path / "ck"), trigger=DRAIN))
    got = read_batches(spark, f"{out}/running", T.StructType([
        T.StructField("line_id", T.LongType()), T.StructField("pos", T.LongType()),
        T.StructField("word", T.StringType()), T.StructField("running", T.LongType())]))
    sql = f"""SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos)::BIGINT
              FROM ({textplans.LENGTH_ROUTES_SQL}) WHERE route = 'main'"""
    assert rows_of_spark(got) == rows_of_duck(duck(sf001), sql)
    side = spark.read.parquet(f"{out}/overFive").count() + spark.read.parquet(f"{out}/equalFive").count()
    assert side == duck(sf001).sql(f"SELECT count(*) FROM ({textplans.LENGTH_ROUTES_SQL}) WHERE route <> 'main'").fetchall()[0][0]


def test_running_value_sum_streaming_restart(spark, odd, tmp_path):
    rows = read_table(spark, odd, "key_updates")
    staged = stage_in_order(rows, "seq", str(tmp_path / "staged"), 4)
    out = str(tmp_path / "out")
    totals = str(tmp_path / "totals")
    _run_in_two_parts(spark, staged, str(tmp_path / "feed"), KEY_UPDATES,
                      lambda s: jobs.running_value_sum(s, out, totals, str(tmp_path / "ck"), DRAIN))
    got = read_batches(spark, out, T.StructType([T.StructField("seq", T.LongType()), T.StructField("key", T.StringType()),
                                                 T.StructField("running_sum", T.DecimalType(38, 0))]))
    assert rows_of_spark(got) == rows_of_duck(duck(odd), keyedplans.RUNNING_VALUE_SUM_PER_KEY_SQL)


def test_running_sums_stay_exact_beyond_doubles(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", 2 ** 53 + 1, 0), (2, "a", None, 0), (3, "a", 2, 0)], KEY_UPDATES)
    totals = str(tmp_path / "totals")
    for batch_id, part in enumerate((rows.where("seq < 3"), rows.where("seq = 3"))):
        got = continue_totals(part, "key", totals, batch_id, ["seq"], "sum", F.col("value")).collect()
    assert [int(r["sum"]) for r in got] == [2 ** 53 + 3]


def _latest(spark, checkpoint):
    return state_table(spark, str(checkpoint), jobs.LATEST_VALUES).select("key", "seq", "value")


def test_latest_values_and_passed_readings_restart(spark, odd, tmp_path):
    rows = read_table(spark, odd, "key_updates")
    staged = stage_in_order(rows, "seq", str(tmp_path / "staged"), 4)
    out = str(tmp_path / "out")
    _run_in_two_parts(spark, staged, str(tmp_path / "feed"), KEY_UPDATES,
                      lambda s: jobs.pass_readings(s, out, str(tmp_path / "ck"), DRAIN))
    assert rows_of_spark(read_batches(spark, out, KEY_UPDATES)) == rows_of_spark(rows)
    _run_in_two_parts(spark, staged, str(tmp_path / "feed2"), KEY_UPDATES,
                      lambda s: jobs.latest_value(s, str(tmp_path / "ck2"), DRAIN))
    assert rows_of_spark(_latest(spark, tmp_path / "ck2")) == rows_of_duck(duck(odd), keyedplans.LATEST_VALUE_PER_KEY_SQL)


def test_log_append_streaming_restart(spark, sf001, tmp_path):
    batches = read_table(spark, sf001, "log_batches")
    staged = stage_in_order(batches, "batch_id", str(tmp_path / "staged"), 4, whole="batch_id")
    work = str(tmp_path / "work")
    from sluice.operators import sequenced as seqops
    records = seqops.log_records(read_table(spark, sf001, "log_entries"))
    records.write.parquet(f"{work}/log/batch_id=-1")
    bounds = f"{work}/bounds"
    start_from(records.groupBy("log_id").agg(F.max("idx").alias("last_idx")), bounds)
    _run_in_two_parts(spark, staged, str(tmp_path / "feed"), LOG_BATCHES,
                      lambda s: jobs.log_append(s, f"{work}/log", f"{work}/report", bounds, f"{work}/scratch",
                                                str(tmp_path / "ck"), DRAIN))
    got = read_batches(spark, f"{work}/log", streams.LOG_SCHEMA)
    assert rows_of_spark(got) == rows_of_duck(duck(sf001), logplans.LOG_BATCH_APPEND_SQL)


def test_throttled_ingest_caps_batches(spark, sf001, tmp_path):
    work = str(tmp_path)
    feed = streams.message_feed(spark, sf001, f"{work}/feed")
    jobs.throttled_ingest(feed, f"{work}/out", f"{work}/sizes", f"{work}/ck", DRAIN).awaitTermination()
    sizes = [r.rows for r in spark.read.parquet(f"{work}/sizes").collect()]
    assert len(sizes) > 1 and max(sizes) <= 1000
    got = read_batches(spark, f"{work}/out", T.StructType([
        T.StructField("msg_id", T.LongType()), T.StructField("delivery_attempt", T.IntegerType()),
        T.StructField("topic", T.StringType()), T.StructField("payload", T.BinaryType())]))
    want = read_table(spark, sf001, "messages").select("msg_id", "delivery_attempt", "topic", "payload")
    assert rows_of_spark(got) == rows_of_spark(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_message_jobs_match_batch_decoding(spark, folder):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    ints = msgplans.decode_int_messages(spark, sf001)
    relay = streams.int_topic_relay_job(spark, sf001)
    want = ints.where("status = 'ok'").select("msg_id", "delivery_attempt", "value")
    assert rows_of_spark(relay.select("msg_id", "delivery_attempt", "value")) == rows_of_spark(want)
    assert relay.where(F.col("payload") != msgops.cx.encode_int("value")).count() == 0
    table = streams.int_messages_to_table_job(spark, sf001)
    assert rows_of_spark(table) == rows_of_spark(want.select("value"))
    assert rows_of_spark(streams.int_messages_fan_out_job(spark, sf001)) == rows_of_spark(want.select("value"))
    texts = msgplans.decode_text_messages(spark, sf001)
    trelay = streams.text_topic_relay_job(spark, sf001)
    assert rows_of_spark(trelay.select("msg_id", "delivery_attempt", "text")) == rows_of_spark(texts)
    assert rows_of_spark(streams.text_messages_to_table_job(spark, sf001)) == rows_of_spark(texts.select("text"))
    recs = msgplans.decode_json_records(spark, sf001).where(F.col("status").isin("ok", "fallback"))
    assert rows_of_spark(streams.json_messages_to_table_job(spark, sf001)) == rows_of_spark(recs.select("string", "k", "tag"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_pairs_to_one_column_table(spark, folder):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    from tests import jsonref
    import duckdb
    msgs = duckdb.connect().sql(f"SELECT payload FROM read_parquet('{sf001}/messages.parquet') WHERE topic = 'record-json'").fetchall()
    want = Counter()
    for (p,) in msgs:
        status, texts = jsonref.parse(bytes(p), ["k"])
        if status == "ok":
            want[(texts["k"],)] += 1
    assert rows_of_spark(streams.json_pair_messages_to_table_job(spark, sf001)) == want


def test_stamp_ingestion_time(spark, sf001):
    import datetime as dt
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    got = streams.stamp_ingestion_time(spark, sf001)
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = got.collect()
    ids = [r.line_id for r in rows]
    assert sorted(ids) == sorted(r.line_id for r in read_table(spark, sf001, "text_lines").select("line_id").collect())
    for r in rows:
        ts = r.ingest_ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if r.ingest_ts.tzinfo else r.ingest_ts
        assert start - dt.timedelta(seconds=1) <= ts <= end + dt.timedelta(seconds=1)


def test_a_micro_batch_run_again_continues_from_the_same_totals(spark, tmp_path):
    totals = str(tmp_path / "totals")
    parts = [[(1, "a", 10), (2, "c", 5)], [(3, "a", 1), (4, "b", None)], [(5, "a", 2), (6, "b", 7)]]
    sums = []
    for batch_id, rows in enumerate(parts):
        part = spark.createDataFrame(rows, "seq long, key string, value long")
        for _ in range(2):
            got = continue_totals(part, "key", totals, batch_id, ["seq"], "sum", F.col("value")).orderBy("seq").collect()
        sums += [int(r["sum"]) for r in got]
    assert sums == [10, 5, 11, 0, 13, 7]


def test_replayed_micro_batch_is_written_once(spark, tmp_path):
    from sluice.streaming.sinks import is_committed, write_batch
    folder = str(tmp_path / "sink")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    assert not is_committed(spark, f"{folder}/batch_id=7")
    write_batch(rows, folder, 7)
    assert is_committed(spark, f"{folder}/batch_id=7")
    write_batch(rows, folder, 7)  # the same micro-batch again, as after a restart
    write_batch(rows.limit(1), folder, 8)
    got = read_batches(spark, folder, T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())]))
    assert rows_of_spark(got) == Counter({(1, "a"): 2, (2, "b"): 1})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_word_count_streaming_restart(spark, folder, tmp_path):
    """Lines streamed in line_id order (arrival times out of order) give the batch hourly counts."""
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lines = read_table(spark, d, "text_lines")
    staged = stage_in_order(lines, "line_id", str(tmp_path / "staged"), 4)
    _run_in_two_parts(spark, staged, str(tmp_path / "feed"), TEXT_LINES,
                      lambda s: jobs.hourly_word_count(s, str(tmp_path / "ck"), DRAIN))
    assert rows_of_spark(state_table(spark, str(tmp_path / "ck"), jobs.HOURLY_COUNTS)) == rows_of_duck(duck(d), textplans.HOURLY_WORD_COUNT_SQL)


def test_an_older_reading_never_replaces_a_newer_one(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 30, 0), (2, "b", 20, 0), (3, "a", 10, 0)], KEY_UPDATES)
    staged = stage_in_order(df, "seq", str(tmp_path / "staged"), 3)
    release(staged[::-1], str(tmp_path / "feed"), 3)  # the newest reading comes first
    jobs.latest_value(_feed(spark, KEY_UPDATES, str(tmp_path / "feed")), str(tmp_path / "ck"), DRAIN).awaitTermination()
    assert sorted(map(tuple, _latest(spark, tmp_path / "ck").collect())) == [("a", 3, 10), ("b", 2, 20)]


def test_failure_after_writes_then_restart_repeats_nothing(spark, odd, tmp_path, monkeypatch):
    """A micro-batch that dies after writing is replayed on restart without doubling anything."""
    rows = read_table(spark, odd, "key_updates")
    staged = stage_in_order(rows, "seq", str(tmp_path / "staged"), 3)
    release(staged, str(tmp_path / "feed"), 3)
    out = str(tmp_path / "out")
    calls = {"n": 0}
    real_print = jobs.print_rows

    def failing_once(df, label):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("executor lost after the writes of this micro-batch (made up for the test)")
        real_print(df, label)

    monkeypatch.setattr(jobs, "print_rows", failing_once)
    q = jobs.pass_readings(_feed(spark, KEY_UPDATES, str(tmp_path / "feed")), out, str(tmp_path / "ck"), DRAIN)
    with pytest.raises(Exception):
        q.awaitTermination()
    q = jobs.pass_readings(_feed(spark, KEY_UPDATES, str(tmp_path / "feed")), out, str(tmp_path / "ck"), DRAIN)
    q.awaitTermination()
    assert calls["n"] >= 3
    assert rows_of_spark(read_batches(spark, out, KEY_UPDATES)) == rows_of_spark(rows)


@pytest.mark.parametrize("name", ["word_count_streaming", "latest_value_merge_job", "stamp_ingestion_time"])
def test_a_folder_of_part_files_streams_like_one_file(spark, tmp_path, name):
    small = f"{data_root()}/sf0.001"
    for table in ("text_lines", "key_updates"):
        spark.read.parquet(f"{small}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    query = getattr(streams, name)
    rows = query(spark, str(tmp_path)).count()
    assert rows == query(spark, small).count() > 0


def test_a_write_cut_short_is_replaced_on_replay(spark, tmp_path):
    rows = spark.range(5)
    path = write_batch(rows, str(tmp_path), 0)
    (tmp_path / "batch_id=0" / "_SUCCESS").unlink()
    write_batch(rows, str(tmp_path), 0)
    assert spark.read.parquet(path).count() == 5


def test_shares_of_a_feed_are_taken_side_by_side(spark, sf001, tmp_path):
    work = str(tmp_path)
    got = streams.throttled_message_ingest(spark, sf001, work)
    want = read_table(spark, sf001, "messages").select("msg_id", "delivery_attempt", "topic", "payload")
    assert rows_of_spark(got) == rows_of_spark(want)
    sizes = spark.read.parquet(f"{work}/sizes").groupBy("share").agg(F.max("rows").alias("most")).collect()
    assert len(sizes) == streams.CONSUMERS and all(0 < r.most <= streams.PULL_SIZE for r in sizes)


def test_a_relay_without_messages_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], MESSAGES).write.parquet(f"{tmp_path}/messages.parquet")
    assert streams.text_topic_relay_job(spark, str(tmp_path)).count() == 0
