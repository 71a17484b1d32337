"""Property tests: codecs round-trip, and random log operations agree with a Python list model."""

from __future__ import annotations

import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions import codecs as cx
from sluice.operators import sequenced as ops

INT32 = st.integers(-(2 ** 31), 2 ** 31 - 1)


def _shortest(v: int) -> bytes:
    for n in (1, 2, 3, 4):
        try:
            return v.to_bytes(n, "big", signed=True)
        except OverflowError:
            continue
    raise AssertionError(v)


@settings(max_examples=4, deadline=None)
@given(st.lists(INT32, min_size=1, max_size=300))
def test_int_codec_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = df.select("v", cx.encode_int("v").alias("b")).select("v", "b", cx.decode_int("b").alias("back")).collect()
    for r in got:
        assert bytes(r.b) == _shortest(r.v)
        assert r.back == r.v


@settings(max_examples=4, deadline=None)
@given(st.lists(st.binary(min_size=1, max_size=9), min_size=1, max_size=200))
def test_int_decode_matches_python(spark, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "p binary")
    got = [r[0] for r in df.select(cx.decode_int("p")).collect()]
    assert got == [int.from_bytes(p[-4:], "big", signed=True) for p in payloads]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=100), st.lists(st.binary(max_size=20), min_size=1, max_size=100))
def test_utf8_round_trip_and_repair(spark, texts, blobs):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(cx.decode_utf8(cx.encode_utf8("t"))).collect()] == texts
    bf = spark.createDataFrame([(b,) for b in blobs], "b binary")
    assert [r[0] for r in bf.select(cx.decode_utf8("b")).collect()] == [b.decode("utf-8", "replace") for b in blobs]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.text(max_size=12), st.one_of(st.none(), st.integers(-(2 ** 63), 2 ** 63 - 1))), min_size=1, max_size=60))
def test_compact_json_round_trip(spark, rows):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq long, key string, value long")
    for r in df.select("seq", "key", "value", cx.compact_json("seq", "key", "value").alias("j")).collect():
        assert json.loads(r.j) == {"seq": r.seq, "key": r.key, "value": r.value}
        assert ", " not in r.j.replace(json.dumps(r.key, ensure_ascii=False), "")


# ---------------------------------------------------------------- logs against a list model

def _model(initial_last: int, events):
    """Apply ('batch', id, rows) and ('cut', id, side, at) events to one log held as a dict."""
    recs = {i: f"e{i}".encode() for i in range(1, initial_last + 1)}
    verdicts = {}
    for ev in events:
        if ev[0] == "batch":
            _, bid, rows = ev
            last = max(recs) if recs else 0
            ok = [p for p, _ in rows] == list(range(1, len(rows) + 1)) and all(i == last + p for p, i in rows)
            verdicts[("batch", bid)] = ok
            if ok:
                for p, i in rows:
                    recs[i] = f"b{bid}-{p}".encode()
        else:
            _, cid, side, at = ev
            first, last = (min(recs), max(recs)) if recs else (0, 0)
            ok = bool(recs) and at is not None and first <= at <= last
            verdicts[("cut", cid)] = ok
            if ok:
                recs = {i: d for i, d in recs.items() if (i >= at if side == "front" else i <= at)}
    return recs, verdicts


_BATCH = st.tuples(st.sampled_from(["ok", "gap", "swap", "zero", "repeat"]), st.integers(1, 4))
_CUT = st.tuples(st.sampled_from(["front", "back"]), st.one_of(st.none(), st.integers(0, 40)))


@settings(max_examples=3, deadline=None)
@given(st.integers(0, 6), st.lists(st.one_of(_BATCH.map(lambda b: ("b",) + b), _CUT.map(lambda c: ("c",) + c)),
                                   min_size=1, max_size=14))
def test_replay_matches_list_model(spark, tmp_path_factory, initial_last, plan):
    events, batch_rows, cut_rows = [], [], []
    last = initial_last
    for n, step in enumerate(plan, start=1):
        if step[0] == "b":
            kind, size = step[1], step[2]
            idx = [last + p for p in range(1, size + 1)]
            if kind == "gap":
                idx[-1] += 1
            elif kind == "swap" and size > 1:
                idx[0], idx[1] = idx[1], idx[0]
            elif kind == "zero":
                idx[0] = 0
            elif kind == "repeat":
                idx = [max(1, last) + p - 1 for p in range(1, size + 1)]
            rows = list(zip(range(1, size + 1), idx))
            events.append(("batch", n, rows))
            batch_rows += [(n, "L", p, i, f"b{n}-{p}".encode(), n) for p, i in rows]
            model_recs, _ = _model(initial_last, events)
            last = max(model_recs) if model_recs else 0
        else:
            events.append(("cut", n, step[1], step[2]))
            cut_rows.append((n, "L", step[1], step[2], n))
            model_recs, _ = _model(initial_last, events)
            last = max(model_recs) if model_recs else 0
    recs, verdicts = _model(initial_last, events)
    spark_recs = spark.createDataFrame([("L", i, f"e{i}".encode()) for i in range(1, initial_last + 1)],
                                       "log_id string, idx long, data binary")
    batches = spark.createDataFrame(batch_rows or [(0, "X", 1, 5, b"", 0)],
                                    "batch_id long, log_id string, batch_pos int, idx long, data binary, t long")
    batches = batches.withColumn("submitted_at", F.timestamp_seconds("t")).drop("t")
    cuts = spark.createDataFrame(cut_rows or [(0, "X", "front", 1, 0)], "cut_id long, log_id string, side string, at_idx long, t long")
    cuts = cuts.withColumn("requested_at", F.timestamp_seconds("t")).drop("t")
    summaries = ops.batch_summaries(batches)
    times = batches.groupBy("batch_id").agg(F.min("submitted_at").alias("submitted_at"))
    replayed = ops.replay_events(summaries, times, cuts, ops.bounds(spark_recs))
    got = {(r.kind, r.id): r.status == "ok" for r in replayed.where(F.col("log_id") == "L").collect()}
    assert got == verdicts
    forced = ops.replay_events(summaries, times, cuts, ops.bounds(spark_recs),
                               scratch=str(tmp_path_factory.mktemp("replay")), per_block=4)
    assert sorted(map(tuple, forced.collect())) == sorted(map(tuple, replayed.collect()))
    final = {r.idx: bytes(r.data) for r in ops.replay_records(spark_recs, batches, replayed).where(F.col("log_id") == "L").collect()}
    assert final == recs


@settings(max_examples=3, deadline=None)
@given(st.integers(0, 5), st.lists(_BATCH, min_size=1, max_size=25), st.integers(1, 6))
def test_append_chain_matches_list_model(spark, tmp_path_factory, initial_last, plan, per_range):
    events, rows = [], []
    last = initial_last
    for n, (kind, size) in enumerate(plan, start=1):
        idx = [last + p for p in range(1, size + 1)]
        if kind == "gap":
            idx[-1] += 1
        elif kind == "swap" and size > 1:
            idx[0], idx[1] = idx[1], idx[0]
        elif kind == "zero":
            idx[0] = 0
        elif kind == "repeat":
            idx = [max(1, last) + p - 1 for p in range(1, size + 1)]
        events.append(("batch", n, list(zip(range(1, size + 1), idx))))
        rows += [(n, "L", p, i, b"x") for p, i in zip(range(1, size + 1), idx)]
        recs, _ = _model(initial_last, events)
        last = max(recs) if recs else 0
    _, verdicts = _model(initial_last, events)
    df = spark.createDataFrame(rows, "batch_id long, log_id string, batch_pos int, idx long, data binary")
    start = spark.createDataFrame([("L", initial_last)], "log_id string, last_idx long")
    summaries = ops.batch_summaries(df)
    accepted = ops.accepted_batches(summaries, start, str(tmp_path_factory.mktemp("chain")), batches_per_range=per_range)
    got = {r.batch_id for r in accepted.collect()}
    assert got == {bid for (_, bid), ok in verdicts.items() if ok}


# ---------------------------------------------------------------- tokenizers and JSON fields

_WORD = re.compile(r"[A-Za-z0-9_]+")
_LEADING = re.compile(r"^[^A-Za-z0-9_]+[A-Za-z0-9_]")
_TEXT = st.text(alphabet=st.sampled_from(list("aZ09_ -.,'\t\n\u00e9\u00fc\u00df") + ["\u0130", "\u212a", "\uff21", "\ufb01", "\U0001F600", "\u0307", "\u00a0"]), max_size=30)


def _raw(t: str) -> list[str]:
    words = _WORD.findall(t)
    return [""] + words if t == "" or _LEADING.match(t) else words


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(st.none(), _TEXT), min_size=1, max_size=80))
def test_tokenizers_match_python(spark, texts):
    from sluice.functions import text as tx
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = df.select("i", tx.lower_words("t").alias("w"), tx.raw_tokens("t").alias("r"),
                    tx.lower_raw_tokens("t").alias("lr")).orderBy("i").collect()
    for r, t in zip(got, texts):
        if t is None:
            assert r.w is None and r.r is None
            continue
        assert r.w == _WORD.findall(t.lower())
        assert r.r == _raw(t)
        assert r.lr == _raw(t.lower())


_JSON_SCALAR = st.one_of(st.none(), st.booleans(), st.integers(-(10 ** 20), 10 ** 20), st.text(max_size=6),
                         st.sampled_from([1.5, -0.25, 1000.0, 0.001, 12.75, -3.0]))
_JSON_VALUE = st.recursive(_JSON_SCALAR, lambda c: st.one_of(st.lists(c, max_size=3),
                                                             st.dictionaries(st.text(max_size=3), c, max_size=3)),
                           max_leaves=5)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.dictionaries(st.sampled_from(["string", "k", "tag", "x", "String"]), _JSON_VALUE, max_size=5),
                min_size=1, max_size=40))
def test_json_fields_match_python(spark, objects):
    from tests import jsonref
    fields = ["string", "k", "tag"]
    payloads = [json.dumps(o, ensure_ascii=False) for o in objects]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i long, p string")
    got = df.select("i", cx.json_fields("p", fields).alias("r")).orderBy("i").collect()
    for r, p in zip(got, payloads):
        status, texts = jsonref.parse(p.encode(), fields)
        assert r.r.status == status, p
        if status == "ok":
            assert (r.r.string, r.r.k, r.r.tag) == (texts["string"], texts["k"], texts["tag"]), p
