"""Message operators: decode payloads, profile the feed, collapse redeliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import codecs as cx
from sluice.operators.running import range_bucket, running_total
from sluice.sources.destinations import conform

INT_TOPIC = "meter-ints"
TEXT_TOPIC = "note-texts"
JSON_TOPIC = "record-json"


def of_topic(messages: DataFrame, topic: str) -> DataFrame:
    return messages.where(F.col("topic") == topic)


def decode_ints(messages: DataFrame) -> DataFrame:
    """``value`` INT and ``status`` ok / empty for every message."""
    return (messages.withColumn("value", cx.decode_int("payload"))
            .withColumn("status", F.when(F.octet_length("payload") > 0, F.lit("ok")).otherwise(F.lit("empty"))))


def decode_texts(messages: DataFrame) -> DataFrame:
    """``text``: the payload decoded as UTF-8 with replacement characters."""
    return messages.withColumn("text", cx.decode_utf8("payload"))


def int_round_trip(messages: DataFrame) -> DataFrame:
    """Decode then re-encode non-empty integer payloads and compare the bytes."""
    decoded = messages.where(F.octet_length("payload") > 0).withColumn("value", cx.decode_int("payload"))
    encoded = decoded.withColumn("_re", cx.encode_int("value"))
    return encoded.select(
        "msg_id", "delivery_attempt",
        F.lower(F.hex("payload")).alias("payload_hex"), "value",
        F.lower(F.hex("_re")).alias("reencoded_hex"),
        (F.col("payload") == F.col("_re")).alias("same"),
    )


def parse_json_records(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``_json``: the parse of the payload against ``fields`` (see ``codecs.json_fields``).

    Turns on the session's setting for repeated names inside a value, which are valid JSON.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return messages.withColumn("_json", cx.json_fields(F.col("payload").cast("string"), fields))


def json_records(messages: DataFrame, fields: Sequence[str], fallback: dict[str, str] | None = None) -> DataFrame:
    """Destination rows with status ok / fallback / rejected.

    ok: an object holding every field.  fallback: malformed JSON, filled from
    ``fallback`` (default ``{"string": "test"}``), other fields NULL.
    rejected: empty, not an object, or a field missing; all fields NULL.
    """
    fallback = {"string": "test"} if fallback is None else fallback
    parsed = parse_json_records(messages, fields)
    st = F.col("_json.status")
    status = (F.when(st == cx.JSON_OK, F.lit("ok"))
              .when(st == cx.JSON_MALFORMED, F.lit("fallback"))
              .otherwise(F.lit("rejected")))
    cols = []
    for f in fields:
        fb = F.lit(fallback[f]) if f in fallback else F.lit(None).cast("string")
        cols.append(F.when(st == cx.JSON_OK, F.col("_json")[f]).when(st == cx.JSON_MALFORMED, fb).alias(f))
    keep = [c for c in messages.columns]
    return parsed.select(*keep, *cols, status.alias("status"))


def json_quarantine(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Messages that cannot be loaded: not_object (incl. empty/blank) or missing_field."""
    return with_json_reason(messages, fields).where(F.col("reason").isNotNull())


def with_json_reason(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``reason``: why a message cannot be loaded, NULL if it can."""
    st = F.col("_json.status")
    reason = (F.when(st.isin(cx.JSON_NOT_OBJECT, cx.JSON_BLANK), F.lit("not_object"))
              .when(st == cx.JSON_MISSING, F.lit("missing_field")))
    return parse_json_records(messages, fields).withColumn("reason", reason).drop("_json")


class UndecodableMessage(ValueError):
    """The message that stopped a load in fail mode."""

    def __init__(self, topic: str, msg_id: int, delivery_attempt: int, reason: str):
        super().__init__(f"{topic}: message {msg_id}, attempt {delivery_attempt}: {reason}")
        self.msg_id, self.delivery_attempt, self.reason = msg_id, delivery_attempt, reason


def load_or_fail(messages: DataFrame, topic: str, schema: T.StructType, folder: str) -> None:
    """Load a topic's messages into the new destination ``folder`` up to the first undecodable one.

    Messages count in the order of ``received_at``, ``msg_id`` and ``delivery_attempt``.
    Those before the undecodable one are written; then :class:`UndecodableMessage` is raised.
    """
    fields = schema.fieldNames()
    rows = of_topic(messages, topic)
    if topic == INT_TOPIC:
        rows = decode_ints(rows).withColumn("reason", F.when(F.col("status") == "empty", F.lit("empty"))).withColumnRenamed(
            "value", fields[0])
    elif topic == TEXT_TOPIC:
        rows = decode_texts(rows).withColumn("reason", F.lit(None).cast("string")).withColumnRenamed("text", fields[0])
    else:
        rows = json_records(with_json_reason(rows, fields), fields)
    order = {"at": F.unix_micros("received_at"), "msg_id": F.col("msg_id"), "delivery_attempt": F.col("delivery_attempt")}
    place = F.struct(*[c.alias(name) for name, c in order.items()])
    stop = rows.where("reason IS NOT NULL").agg(F.min(F.struct(place.alias("place"), "reason")).alias("stop")).first()["stop"]
    if stop:
        end = F.struct(*[F.lit(v).cast("int" if name == "delivery_attempt" else "long").alias(name)
                         for name, v in stop["place"].asDict().items()])
        rows = rows.where(place < end)
    conform(rows, schema).write.parquet(folder)
    if stop:
        raise UndecodableMessage(topic, stop["place"]["msg_id"], stop["place"]["delivery_attempt"], stop["reason"])


def as_logs(messages: DataFrame, scratch: str) -> DataFrame:
    """Each topic as a gap-free log that holds every message once, numbered by first arrival."""
    once = dedup(messages).select(F.col("topic").alias("log_id"), "msg_id", F.col("payload").alias("data"),
                                  F.unix_micros("first_received_at").alias("at"))
    once.write.parquet(scratch)
    once = messages.sparkSession.read.parquet(scratch)
    return running_total(once, ["log_id"], ["at", "msg_id"], range_bucket(once, "at"), out="idx").select(
        "log_id", "idx", "msg_id", "data")


def json_pairs(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``(field, value)`` of the last destination field for valid objects, else an error row."""
    last = fields[-1]
    parsed = parse_json_records(messages, fields)
    ok = F.col("_json.status") == cx.JSON_OK
    return parsed.select(
        *messages.columns,
        F.when(ok, F.lit(last)).alias("field"),
        F.when(ok, F.col("_json")[last]).alias("value"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
    )


def fill_from_pair(pairs: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Set every destination column to the pair's value, whatever its name."""
    return pairs.select(*keep, *[F.col("value").alias(c) for c in columns])


def payload_profile(messages: DataFrame) -> DataFrame:
    """Per topic: rows, distinct messages, redeliveries, empty payloads, byte totals."""
    size = F.octet_length("payload")
    return messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("msg_id").alias("n_messages"),
        F.count(F.when(F.col("delivery_attempt") > 1, F.lit(1))).alias("redelivered"),
        F.count(F.when(size == 0, F.lit(1))).alias("empty"),
        F.sum(size).cast("long").alias("total_bytes"),
        F.max(size).cast("long").alias("max_bytes"),
    )


def dedup(messages: DataFrame) -> DataFrame:
    """One row per msg_id: the first attempt's fields, deliveries and first arrival."""
    first = F.min_by(F.struct("topic", "publish_time", "payload"), "delivery_attempt")
    agg = messages.groupBy("msg_id").agg(
        first.alias("_first"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
    )
    return agg.select("msg_id", "_first.topic", "_first.publish_time", "_first.payload", "deliveries", "first_received_at")


def latest_int_per_origin(messages: DataFrame) -> DataFrame:
    """Per origin, the decoded value of the latest message (publish_time, then msg_id,
    then the earliest attempt).

    The latest publish time per origin is a hash aggregate that combines
    map-side, so a hot origin costs one partial row per task.  Only rows at
    that time survive a join to this one-row-per-origin table (broadcast after
    a size check), and ties among the few survivors are broken last.
    """
    rows = messages.where(F.col("origin").isNotNull() & (F.octet_length("payload") > 0))
    latest = rows.groupBy("origin").agg(F.max("publish_time").alias("_t"))
    top = (rows.select("origin", "publish_time", "msg_id", "delivery_attempt", "payload").join(latest, on="origin", how="inner")
           .where(F.col("publish_time") == F.col("_t")))
    order = F.struct("msg_id", (-F.col("delivery_attempt")).alias("neg_attempt"))
    agg = top.groupBy("origin").agg(F.max_by(F.struct("msg_id", "publish_time", "payload"), order).alias("_l"))
    return agg.select("origin", "_l.msg_id", "_l.publish_time", cx.decode_int("_l.payload").alias("value"))


def delivery_latency(messages: DataFrame) -> DataFrame:
    """Per topic and UTC hour of publishing: deliveries, redeliveries, and the delay from
    publish to receipt in seconds (min, approximate median and 99th percentile, max).

    Every aggregate merges map-side, so a busy topic-hour costs one partial row per task.
    """
    delay = (F.unix_micros("received_at") - F.unix_micros("publish_time")) / F.lit(1_000_000.0)
    return (messages.groupBy("topic", F.window("publish_time", "1 hour").start.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count(F.when(F.col("delivery_attempt") > 1, F.lit(1))).alias("redelivered"),
                 F.min(delay).alias("min_delay_s"),
                 F.percentile_approx(delay, 0.5, 10000).alias("p50_delay_s"),
                 F.percentile_approx(delay, 0.99, 10000).alias("p99_delay_s"),
                 F.max(delay).alias("max_delay_s")))
