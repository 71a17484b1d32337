"""Message decoding, profiling and publishing against SQL and brute-force Python."""

from __future__ import annotations

import json
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import codecs as cx
from sluice.plans import messages as plans
from sluice.sources.tables import read_table
from tests import jsonref
from tests.conftest import assert_same_rows, duck

SQL_CHECKED = [
    ("decode_int_messages", plans.decode_int_messages, plans.DECODE_INT_MESSAGES_SQL),
    ("int_codec_round_trip", plans.int_codec_round_trip, plans.INT_CODEC_ROUND_TRIP_SQL),
    ("message_payload_profile", plans.message_payload_profile, plans.MESSAGE_PAYLOAD_PROFILE_SQL),
    ("messages_to_log_job", plans.messages_to_log_job, plans.MESSAGES_TO_LOG_SQL),
    ("dedup_messages", plans.dedup_messages, plans.DEDUP_MESSAGES_SQL),
    ("origin_latest_int", plans.origin_latest_int, plans.ORIGIN_LATEST_INT_SQL),
    ("publish_lines_as_messages", plans.publish_lines_as_messages, plans.PUBLISH_LINES_AS_MESSAGES_SQL),
]


@pytest.mark.parametrize("name,query,sql", SQL_CHECKED, ids=[c[0] for c in SQL_CHECKED])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, query, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(query(spark, d), duck(d), sql)


INT_CASES = [(0, "00"), (9, "09"), (127, "7f"), (128, "0080"), (256, "0100"), (32768, "008000"),
             (2147483647, "7fffffff"), (-1, "ff"), (-128, "80"), (-129, "ff7f"), (-32768, "8000"),
             (-32769, "ff7fff"), (8388608, "00800000"), (-2147483648, "80000000")]


def test_int_codec_cases(spark):
    df = spark.createDataFrame([(v,) for v, _ in INT_CASES], "v int")
    got = df.select("v", F.lower(F.hex(cx.encode_int("v"))).alias("h"),
                    cx.decode_int(cx.encode_int("v")).alias("back")).collect()
    assert [(r.v, r.h) for r in got] == INT_CASES
    assert all(r.back == r.v for r in got)
    dec = spark.createDataFrame([(bytes.fromhex(h),) for h in ["0100000005", "00ffffffff", "3130", ""]], "p binary")
    assert [r[0] for r in dec.select(cx.decode_int("p")).collect()] == [5, -1, 12592, None]


def _messages(folder, topic):
    return duckdb.connect().sql(
        f"SELECT msg_id, delivery_attempt, payload FROM read_parquet('{folder}/messages.parquet') WHERE topic = '{topic}'").fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_text_messages(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = Counter((m, a, bytes(p).decode("utf-8", "replace")) for m, a, p in _messages(d, "note-texts"))
    got = Counter(tuple(r) for r in plans.decode_text_messages(spark, d).collect())
    assert got == want


FIELDS = ["string", "k", "tag"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_queries_match_python(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want_records, want_pairs, want_quarantine = Counter(), Counter(), Counter()
    for m, a, p in _messages(d, "record-json"):
        status, texts = jsonref.parse(bytes(p), FIELDS)
        if status == "ok":
            want_records[(m, a, texts["string"], texts["k"], texts["tag"], "ok")] += 1
            want_pairs[(m, a, "tag", texts["tag"], "ok")] += 1
        elif status == "malformed":
            want_records[(m, a, "test", None, None, "fallback")] += 1
            want_pairs[(m, a, None, None, "error")] += 1
        else:
            want_records[(m, a, None, None, None, "rejected")] += 1
            want_pairs[(m, a, None, None, "error")] += 1
            reason = "missing_field" if status == "missing_field" else "not_object"
            want_quarantine[(m, a, reason, bytes(p))] += 1
    assert Counter(tuple(r) for r in plans.decode_json_records(spark, d).collect()) == want_records
    assert Counter(tuple(r) for r in plans.decode_json_pairs(spark, d).collect()) == want_pairs
    got_q = Counter((r.msg_id, r.delivery_attempt, r.reason, bytes(r.payload))
                    for r in plans.json_message_quarantine(spark, d).collect())
    assert got_q == want_quarantine
    filled = Counter(tuple(r) for r in plans.fill_destination_records(spark, d).collect())
    assert filled == Counter({(m, a, v, v, v): n for (m, a, f, v, st), n in want_pairs.items() if st == "ok"})


# Made-up payloads for the test, including deliberately malformed JSON.
JSON_CASES = [
    ('{"string":"a","k":7,"x":1,"tag":"t"}', "ok", ("a", "7", "t")),
    ('{"string":"a","k":null,"tag":1.50}', "ok", ("a", "null", "1.5")),
    ('{"string":"a","k":[1],"tag":{"x":1}}', "ok", ("a", "", "")),
    ('{"string":"a","k":"[1]","tag":1e3}', "ok", ("a", "[1]", "1000.0")),
    ('{"string":"a","string":"b","k":true,"tag":-0.0} junk', "ok", ("b", "true", "-0.0")),
    ('{bad', "malformed", None),
    ("{'string':'a','k':'b','tag':'c'}", "malformed", None),
    ('{"k":7}', "missing_field", None),
    ('5', "not_object", None),
    ('[{"string":1}]', "not_object", None),
    ('', "blank", None),
    ('  \n', "blank", None),
]


def test_json_field_rules(spark):
    df = spark.createDataFrame([(j,) for j, _, _ in JSON_CASES], "j string")
    got = df.select(cx.json_fields("j", FIELDS).alias("r")).collect()
    for (j, status, texts), row in zip(JSON_CASES, got):
        assert row.r.status == status, j
        if texts:
            assert (row.r.string, row.r.k, row.r.tag) == texts, j


def test_compact_json_round_trip(spark, sf001):
    out = plans.publish_key_updates_json(spark, sf001)
    rows = {r.seq: json.loads(bytes(r.payload).decode()) for r in out.collect()}
    src = duckdb.connect().sql(f"SELECT seq, key, value, event_ms FROM read_parquet('{sf001}/key_updates.parquet')").fetchall()
    assert out.count() == len(src)
    for seq, key, value, event_ms in src:
        assert rows[seq] == {"seq": seq, "key": key, "value": value, "event_ms": event_ms}
    sample = next(bytes(r.payload).decode() for r in out.limit(1).collect())
    assert " " not in sample.replace('" "', "") and list(json.loads(sample)) == ["seq", "key", "value", "event_ms"]


def test_publish_records_json(spark, sf001):
    out = plans.publish_records_json(spark, sf001)
    recs = plans.decode_json_records(spark, sf001).where(F.col("status").isin("ok", "fallback"))
    want = Counter((r.msg_id, r.delivery_attempt, json.dumps({"string": r.string, "k": r.k, "tag": r.tag},
                                                             separators=(",", ":"), ensure_ascii=False))
                   for r in recs.collect())
    got = Counter((r.msg_id, r.delivery_attempt, bytes(r.payload).decode()) for r in out.collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_profile(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duck(d)
    exact = {(t, h.replace(tzinfo=None)): (n, r, lo, hi, med) for t, h, n, r, lo, hi, med in con.sql("""
        SELECT topic, date_trunc('hour', publish_time), count(*), count(*) FILTER (WHERE delivery_attempt > 1),
               min(epoch_us(received_at) - epoch_us(publish_time)) / 1e6, max(epoch_us(received_at) - epoch_us(publish_time)) / 1e6,
               quantile_disc((epoch_us(received_at) - epoch_us(publish_time)) / 1e6, 0.5)
        FROM messages GROUP BY 1, 2""").fetchall()}
    got = plans.message_latency_profile(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        n, red, lo, hi, med = exact[(r.topic, r.hour_start.replace(tzinfo=None))]
        assert (r.deliveries, r.redelivered) == (n, red)
        assert abs(r.min_delay_s - lo) < 1e-6 and abs(r.max_delay_s - hi) < 1e-6
        assert lo <= r.p50_delay_s <= hi and lo <= r.p99_delay_s <= hi


def test_pairs_for_a_two_field_destination(spark):
    # Made-up payloads for the test, one of them malformed on purpose.
    payloads = ['{"string":"a","k":7,"x":1}', '{"string":"a","k":null}', '{"string":"a","k":[1]}',
                '{"string":"a","k":"[1]"}', '{bad', '{"k":7}', '5', '']
    df = spark.createDataFrame([(i, 1, p.encode()) for i, p in enumerate(payloads)], "msg_id long, delivery_attempt int, payload binary")
    from sluice.operators import messages as ops
    records = {r.msg_id: (r.string, r.k, r.status) for r in ops.json_records(df, ["string", "k"]).collect()}
    assert records == {0: ("a", "7", "ok"), 1: ("a", "null", "ok"), 2: ("a", "", "ok"), 3: ("a", "[1]", "ok"),
                       4: ("test", None, "fallback"), 5: (None, None, "rejected"), 6: (None, None, "rejected"),
                       7: (None, None, "rejected")}
    pairs = ops.json_pairs(df, ["string", "k"])
    got = {r.msg_id: (r.field, r.value, r.status) for r in pairs.collect()}
    assert got == {0: ("k", "7", "ok"), 1: ("k", "null", "ok"), 2: ("k", "", "ok"), 3: ("k", "[1]", "ok"),
                   4: (None, None, "error"), 5: (None, None, "error"), 6: (None, None, "error"), 7: (None, None, "error")}
    filled = {r.msg_id: (r.string, r.k) for r in ops.fill_from_pair(pairs.where("status = 'ok'"), ["string", "k"], keep=["msg_id"]).collect()}
    assert filled == {0: ("7", "7"), 1: ("null", "null"), 2: ("", ""), 3: ("[1]", "[1]")}


def test_repeated_names_inside_a_value_load_whatever_the_session_says(spark):
    from sluice.operators import messages as ops
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    # Made-up payloads for the test.
    payloads = ['{"string":"a","k":{"x":1,"x":2}}', '[1,{"a":1,"a":2}]', '{"string":"a","k":1e400}']
    df = spark.createDataFrame([(i, p.encode()) for i, p in enumerate(payloads)], "msg_id long, payload binary")
    got = {r.msg_id: (r.string, r.k, r.status) for r in ops.json_records(df, ["string", "k"]).collect()}
    assert got == {0: ("a", "", "ok"), 1: (None, None, "rejected"), 2: ("a", "Infinity", "ok")}


def test_fail_mode_stops_at_the_first_undecodable_message(spark, tmp_path):
    from sluice.operators import messages as ops
    # Made-up payloads for the test; message 3 lacks a field, message 5 is no object.
    payloads = {1: '{"string":"a","k":1}', 2: "{bad", 3: '{"string":"a"}', 4: '{"string":"b","k":2}', 5: "7"}
    rows = [(ops.JSON_TOPIC, i, 1, p.encode(), i) for i, p in payloads.items()] + [(ops.TEXT_TOPIC, 6, 1, b"", 0)]
    df = spark.createDataFrame(rows, "topic string, msg_id long, delivery_attempt int, payload binary, s long").withColumn(
        "received_at", F.timestamp_seconds("s"))
    schema = T.StructType([T.StructField("string", T.StringType()), T.StructField("k", T.StringType())])
    with pytest.raises(ops.UndecodableMessage, match="message 3, attempt 1: missing_field"):
        ops.load_or_fail(df, ops.JSON_TOPIC, schema, str(tmp_path / "records"))
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "records")).collect())) == [("a", "1"), ("test", None)]
    ops.load_or_fail(df, ops.TEXT_TOPIC, T.StructType([T.StructField("text", T.StringType())]), str(tmp_path / "texts"))
    assert spark.read.parquet(str(tmp_path / "texts")).count() == 1


def test_fail_mode_reports_every_topic(spark, sf001):
    report = {r.topic: r for r in plans.message_failfast_load_job(spark, sf001).collect()}
    totals = {r.topic: r["count"] for r in read_table(spark, sf001, "messages").groupBy("topic").count().collect()}
    assert report["note-texts"].loaded_rows == totals["note-texts"] and report["note-texts"].status == "loaded"
    first = (plans.decode_int_messages(spark, sf001).where("status = 'empty'")
             .join(read_table(spark, sf001, "messages").select("msg_id", "delivery_attempt", "received_at"), ["msg_id", "delivery_attempt"])
             .orderBy("received_at", "msg_id", "delivery_attempt").first())
    assert report["meter-ints"].msg_id == (first.msg_id if first else None)
