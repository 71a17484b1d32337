"""Message queries over ``messages`` and the destination schemas in ``target_columns``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import codecs as cx
from sluice.operators import messages as ops
from sluice.session import fresh_dir
from sluice.sources import topics
from sluice.sources.destinations import destination_schema
from sluice.sources.tables import read_table

RECORD_TABLE = "record_rows"


def _messages(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "messages")
    return ops.of_topic(df, topic) if topic else df


def destination_fields(spark: SparkSession, tables_dir: str, table: str) -> list[str]:
    """Column names of a destination table, in ordinal order."""
    return destination_schema(read_table(spark, tables_dir, "target_columns"), table).fieldNames()


def decode_int_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every integer message decoded to INT; empty payloads marked 'empty'."""
    return ops.decode_ints(_messages(spark, tables_dir, ops.INT_TOPIC)).select("msg_id", "delivery_attempt", "value", "status")


def decode_text_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text message decoded from UTF-8."""
    return ops.decode_texts(_messages(spark, tables_dir, ops.TEXT_TOPIC)).select("msg_id", "delivery_attempt", "text")


def decode_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JSON message as a record_rows row with status ok / fallback / rejected."""
    fields = destination_fields(spark, tables_dir, RECORD_TABLE)
    msgs = _messages(spark, tables_dir, ops.JSON_TOPIC).select("msg_id", "delivery_attempt", "payload")
    return ops.json_records(msgs, fields).drop("payload")


def decode_json_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JSON message as one (field, value) pair for the last record_rows field."""
    fields = destination_fields(spark, tables_dir, RECORD_TABLE)
    msgs = _messages(spark, tables_dir, ops.JSON_TOPIC).select("msg_id", "delivery_attempt", "payload")
    return ops.json_pairs(msgs, fields).drop("payload")


def fill_destination_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """record_rows rows from the valid pairs, every column set to the pair's value."""
    fields = destination_fields(spark, tables_dir, RECORD_TABLE)
    pairs = decode_json_pairs(spark, tables_dir).where(F.col("status") == "ok")
    return ops.fill_from_pair(pairs, fields, keep=["msg_id", "delivery_attempt"])


def int_codec_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode and re-encode integer payloads; flag those not in shortest form."""
    return ops.int_round_trip(_messages(spark, tables_dir, ops.INT_TOPIC))


def message_payload_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: rows, distinct messages, redeliveries, empty payloads, sizes."""
    return ops.payload_profile(_messages(spark, tables_dir))


def message_failfast_load_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load each topic into its table until its first undecodable message, and report what stopped it."""
    out = out_dir or fresh_dir(spark, "message_failfast_load_job")
    columns, messages = read_table(spark, tables_dir, "target_columns"), _messages(spark, tables_dir)
    report = []
    for topic, table in ((ops.INT_TOPIC, "int_rows"), (ops.TEXT_TOPIC, "text_rows"), (ops.JSON_TOPIC, RECORD_TABLE)):
        stop = (None, None, None)
        try:
            ops.load_or_fail(messages, topic, destination_schema(columns, table), f"{out}/{table}")
        except ops.UndecodableMessage as error:
            stop = (error.msg_id, error.delivery_attempt, error.reason)
        loaded = spark.read.parquet(f"{out}/{table}").count()
        if loaded or stop[2]:
            report.append((topic, "failed" if stop[2] else "loaded", loaded, *stop))
    return spark.createDataFrame(
        report, "topic string, status string, loaded_rows long, msg_id long, delivery_attempt int, reason string")


def messages_to_log_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The message feed stored as sequenced logs: one per topic, every message once."""
    out = out_dir or fresh_dir(spark, "messages_to_log_job")
    ops.as_logs(_messages(spark, tables_dir), f"{out}/_messages").write.parquet(f"{out}/log")
    return spark.read.parquet(f"{out}/log")


def json_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON messages that cannot be loaded into record_rows, with the reason."""
    fields = destination_fields(spark, tables_dir, RECORD_TABLE)
    msgs = _messages(spark, tables_dir, ops.JSON_TOPIC).select("msg_id", "delivery_attempt", "payload")
    return ops.json_quarantine(msgs, fields).select("msg_id", "delivery_attempt", "reason", "payload")


def dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message id with its first attempt's payload and delivery count."""
    return ops.dedup(_messages(spark, tables_dir))


def origin_latest_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin, the latest decoded integer reading."""
    return ops.latest_int_per_origin(_messages(spark, tables_dir, ops.INT_TOPIC))


def message_latency_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and hour of publishing: deliveries, redeliveries and publish-to-receipt delays."""
    return ops.delivery_latency(_messages(spark, tables_dir))


def publish_records_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loaded records (ok or fallback) published again as compact JSON messages."""
    fields = destination_fields(spark, tables_dir, RECORD_TABLE)
    records = decode_json_records(spark, tables_dir).where(F.col("status").isin("ok", "fallback"))
    msgs = records.select("msg_id", "delivery_attempt", cx.compact_json(*fields).cast("binary").alias("payload"))
    out = out_dir or fresh_dir(spark, "publish_records_json")
    topics.publish(msgs, out)
    return topics.read_topic(spark, out, msgs.schema)


def publish_lines_as_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every non-NULL line text published as a UTF-8 message."""
    lines = read_table(spark, tables_dir, "text_lines").where(F.col("text").isNotNull())
    msgs = lines.select("line_id", cx.encode_utf8("text").alias("payload"))
    out = out_dir or fresh_dir(spark, "publish_lines_as_messages")
    topics.publish(msgs, out)
    return topics.read_topic(spark, out, msgs.schema)


def publish_key_updates_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every keyed reading published as a compact JSON message."""
    rows = read_table(spark, tables_dir, "key_updates")
    msgs = rows.select("seq", cx.compact_json("seq", "key", "value", "event_ms").cast("binary").alias("payload"))
    out = out_dir or fresh_dir(spark, "publish_key_updates_json")
    topics.publish(msgs, out)
    return topics.read_topic(spark, out, msgs.schema)


# ---------------------------------------------------------------- SQL statements of the same results

# Big-endian two's complement: the last 4 bytes, sign-extended from the payload's width.
_INT_VALUE_SQL = """
  CASE WHEN octet_length(payload) = 0 THEN NULL ELSE
    (CASE WHEN ('0x' || right(hex(payload), 8))::BIGINT >= (1::BIGINT << (8 * least(octet_length(payload), 4) - 1))
          THEN ('0x' || right(hex(payload), 8))::BIGINT - (1::BIGINT << (8 * least(octet_length(payload), 4)))
          ELSE ('0x' || right(hex(payload), 8))::BIGINT END)::INTEGER END
"""

DECODE_INT_MESSAGES_SQL = f"""
SELECT msg_id, delivery_attempt, {_INT_VALUE_SQL} AS value,
       CASE WHEN octet_length(payload) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM messages WHERE topic = 'meter-ints'
"""

INT_CODEC_ROUND_TRIP_SQL = f"""
WITH d AS (SELECT msg_id, delivery_attempt, payload, {_INT_VALUE_SQL} AS value
           FROM messages WHERE topic = 'meter-ints' AND octet_length(payload) > 0),
     e AS (SELECT *, lower(right(lpad(hex(value::BIGINT), 16, '0'),
                  2 * CASE WHEN value BETWEEN -128 AND 127 THEN 1 WHEN value BETWEEN -32768 AND 32767 THEN 2
                           WHEN value BETWEEN -8388608 AND 8388607 THEN 3 ELSE 4 END)) AS reencoded_hex FROM d)
SELECT msg_id, delivery_attempt, lower(hex(payload)) AS payload_hex, value, reencoded_hex,
       lower(hex(payload)) = reencoded_hex AS same FROM e
"""

MESSAGE_PAYLOAD_PROFILE_SQL = """
SELECT topic, count(*)::BIGINT AS n_rows, count(DISTINCT msg_id)::BIGINT AS n_messages,
       count(*) FILTER (WHERE delivery_attempt > 1)::BIGINT AS redelivered,
       count(*) FILTER (WHERE octet_length(payload) = 0)::BIGINT AS empty,
       sum(octet_length(payload))::BIGINT AS total_bytes, max(octet_length(payload))::BIGINT AS max_bytes
FROM messages GROUP BY topic
"""

DEDUP_MESSAGES_SQL = """
SELECT msg_id, arg_min(topic, delivery_attempt) AS topic, arg_min(publish_time, delivery_attempt) AS publish_time,
       arg_min(payload, delivery_attempt) AS payload, count(*)::BIGINT AS deliveries, min(received_at) AS first_received_at
FROM messages GROUP BY msg_id
"""

ORIGIN_LATEST_INT_SQL = f"""
WITH d AS (SELECT origin, msg_id, publish_time, delivery_attempt, {_INT_VALUE_SQL} AS value
           FROM messages WHERE topic = 'meter-ints' AND origin IS NOT NULL AND octet_length(payload) > 0),
     r AS (SELECT *, row_number() OVER (PARTITION BY origin ORDER BY publish_time DESC, msg_id DESC, delivery_attempt ASC) AS rn FROM d)
SELECT origin, msg_id, publish_time, value FROM r WHERE rn = 1
"""

PUBLISH_LINES_AS_MESSAGES_SQL = """
SELECT line_id, encode(text) AS payload FROM text_lines WHERE text IS NOT NULL
"""

MESSAGES_TO_LOG_SQL = """
SELECT topic AS log_id, row_number() OVER (PARTITION BY topic ORDER BY first_at, msg_id)::BIGINT AS idx, msg_id, data
FROM (SELECT msg_id, arg_min(topic, delivery_attempt) AS topic, arg_min(payload, delivery_attempt) AS data,
             min(received_at) AS first_at
      FROM messages GROUP BY msg_id)
"""
