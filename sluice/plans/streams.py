"""Streaming jobs run over a folder of tables: each table is read as a file
stream, the job drains it (``availableNow``), and the runner returns what the
job's sink holds.  Message feeds that must arrive in bounded pulls are first
published to a topic folder with at most ``PULL_SIZE`` messages per file and
read one file per micro-batch.  Where messages need no common order, ``CONSUMERS`` streams
take a share of the topic each, side by side, as subscribers of one topic do.

Jobs that load a destination append to the catalog table ``table``; without one they make
a new table with the columns that ``target_columns`` declares.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.operators import sequenced as seqops
from sluice.operators.messages import INT_TOPIC, JSON_TOPIC, TEXT_TOPIC, of_topic
from sluice.session import fresh_dir
from sluice.sources import topics
from sluice.sources.destinations import create_destination, destination_schema, read_destination, takes_loads_at_once
from sluice.sources.tables import MESSAGES, read_stream_table, read_table
from sluice.streaming import jobs
from sluice.streaming.sinks import read_batches, write_batch
from sluice.streaming.state import start_from, state_table

DRAIN = {"availableNow": True}
PULL_SIZE = 1000
CONSUMERS = 8


def _wait(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stream_table(spark, tables_dir, "text_lines")


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stream_table(spark, tables_dir, "key_updates")


def message_feed(spark: SparkSession, tables_dir: str, folder: str, topic: str | None = None) -> DataFrame:
    """Publish the messages (of one topic, or all) to a topic folder and stream them back.

    Every file holds at most ``PULL_SIZE`` messages and each micro-batch takes one
    file, which caps the rows of a micro-batch.
    """
    messages = read_table(spark, tables_dir, "messages")
    topics.publish(of_topic(messages, topic) if topic else messages, folder, rows_per_file=PULL_SIZE)
    return topics.stream_topic(spark, folder, MESSAGES, files_per_trigger=1)


def _consume(spark: SparkSession, tables_dir: str, work: str, start: Callable[[DataFrame, str], StreamingQuery],
             topic: str | None = None, consumers: int = CONSUMERS) -> None:
    """Publish the messages in shares, one for each of the ``consumers``, and drain a stream over each share.

    ``start`` gets a share's messages and the name of its folders.  Each micro-batch
    takes one file of at most ``PULL_SIZE`` messages.
    """
    messages = read_table(spark, tables_dir, "messages")
    share = F.pmod(F.xxhash64("msg_id", "delivery_attempt"), F.lit(consumers))
    topics.publish((of_topic(messages, topic) if topic else messages).withColumn("share", share), f"{work}/feed", PULL_SIZE, by="share")
    running = []
    try:
        for k in range(consumers):  # a pattern, as a share may have no messages and so no folder
            running.append(start(topics.stream_topic(spark, f"{work}/feed/share=[{k}]", MESSAGES, files_per_trigger=1), f"share={k}"))
        for query in running:
            _wait(query)
    finally:
        for query in running:
            query.stop()


def _relayed(spark: SparkSession, tables_dir: str, work: str, start: Callable[[DataFrame, str], StreamingQuery],
             schema: T.StructType, topic: str | None = None) -> DataFrame:
    """What the streams over all shares of the messages wrote to ``<work>/out``."""
    # So that the folder exists without any message, too.
    write_batch(spark.createDataFrame([], schema), f"{work}/out/share=-1", 0)
    _consume(spark, tables_dir, work, start, topic)
    return read_batches(spark, f"{work}/out", schema)


# ---------------------------------------------------------------- text

def word_count_streaming(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Word counts kept current while lines stream in; the final table equals the batch count."""
    work = work or fresh_dir(spark, "word_count_streaming")
    _wait(jobs.word_count(_lines(spark, tables_dir), f"{work}/checkpoint", DRAIN))
    return state_table(spark, f"{work}/checkpoint", jobs.WORD_COUNTS)


def hourly_word_count_streaming(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Word counts per hour of arrival, kept current while lines stream in (late lines included)."""
    work = work or fresh_dir(spark, "hourly_word_count_streaming")
    _wait(jobs.hourly_word_count(_lines(spark, tables_dir), f"{work}/checkpoint", DRAIN))
    return state_table(spark, f"{work}/checkpoint", jobs.HOURLY_COUNTS)


def stamp_ingestion_time(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Every line with the time the job took it in."""
    work = work or fresh_dir(spark, "stamp_ingestion_time")
    _wait(jobs.stamp_ingestion(_lines(spark, tables_dir), f"{work}/out", f"{work}/checkpoint", DRAIN))
    return read_batches(spark, f"{work}/out", T.StructType([T.StructField("line_id", T.LongType()),
                                                             T.StructField("ingest_ts", T.TimestampType())]))


def routed_running_count_job(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Main-route tokens with per-word running counts; side routes are written beside them."""
    work = work or fresh_dir(spark, "routed_running_count_job")
    _wait(jobs.routed_running_count(_lines(spark, tables_dir), f"{work}/out", f"{work}/totals", f"{work}/checkpoint", trigger=DRAIN))
    return read_batches(spark, f"{work}/out/running", T.StructType([
        T.StructField("line_id", T.LongType()), T.StructField("pos", T.LongType()),
        T.StructField("word", T.StringType()), T.StructField("running", T.LongType())]))


# ---------------------------------------------------------------- keyed readings

def running_value_sum_streaming(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Every reading with its key's running sum, emitted while readings stream in."""
    work = work or fresh_dir(spark, "running_value_sum_streaming")
    _wait(jobs.running_value_sum(_readings(spark, tables_dir), f"{work}/out", f"{work}/totals", f"{work}/checkpoint", DRAIN))
    return read_batches(spark, f"{work}/out", T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("key", T.StringType()),
        T.StructField("running_sum", T.DecimalType(38, 0))]))


def latest_value_merge_job(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The latest value of every key after all readings have streamed in."""
    work = work or fresh_dir(spark, "latest_value_merge_job")
    _wait(jobs.latest_value(_readings(spark, tables_dir), f"{work}/checkpoint", DRAIN))
    return state_table(spark, f"{work}/checkpoint", jobs.LATEST_VALUES).select("key", "seq", "value")


def keyed_latest_value_job(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Readings passed through unchanged; the latest value per key is kept in the state under ``<work>/latest``."""
    work = work or fresh_dir(spark, "keyed_latest_value_job")
    latest = jobs.latest_value(_readings(spark, tables_dir), f"{work}/latest", DRAIN)
    _wait(jobs.pass_readings(_readings(spark, tables_dir), f"{work}/out", f"{work}/checkpoint", DRAIN))
    _wait(latest)
    return read_batches(spark, f"{work}/out", T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("key", T.StringType()),
        T.StructField("value", T.LongType()), T.StructField("event_ms", T.LongType())]))


# ---------------------------------------------------------------- messages

def int_topic_relay_job(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Integer messages relayed to an output topic in shortest form, pulled in capped batches."""
    work = work or fresh_dir(spark, "int_topic_relay_job")
    relay = lambda feed, share: jobs.int_relay(
        feed, f"{work}/out/{share}", f"{work}/quarantine/{share}", f"{work}/checkpoint/{share}", DRAIN)
    return _relayed(spark, tables_dir, work, relay, T.StructType([
        T.StructField("msg_id", T.LongType()), T.StructField("delivery_attempt", T.IntegerType()),
        T.StructField("value", T.IntegerType()), T.StructField("payload", T.BinaryType())]), INT_TOPIC)


def text_topic_relay_job(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Text messages decoded and published again as UTF-8, pulled in capped batches."""
    work = work or fresh_dir(spark, "text_topic_relay_job")
    relay = lambda feed, share: jobs.text_relay(feed, f"{work}/out/{share}", f"{work}/checkpoint/{share}", DRAIN)
    return _relayed(spark, tables_dir, work, relay, T.StructType([
        T.StructField("msg_id", T.LongType()), T.StructField("delivery_attempt", T.IntegerType()),
        T.StructField("text", T.StringType()), T.StructField("payload", T.BinaryType())]), TEXT_TOPIC)


def _new_destination(spark: SparkSession, tables_dir: str, name: str, work: str) -> str:
    """A new catalog table with the declared columns of the destination ``name``."""
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    create_destination(spark, table, destination_schema(read_table(spark, tables_dir, "target_columns"), name), f"{work}/{name}")
    return table


def int_messages_to_table_job(spark: SparkSession, tables_dir: str, work: str | None = None, table: str | None = None) -> DataFrame:
    """Integer messages appended to the destination int_rows."""
    work = work or fresh_dir(spark, "int_messages_to_table_job")
    table = table or _new_destination(spark, tables_dir, "int_rows", work)
    feed = read_stream_table(spark, tables_dir, "messages")
    _wait(jobs.ints_to_table(feed, table, f"{work}/quarantine", f"{work}/checkpoint", trigger=DRAIN))
    return read_destination(spark, table)


def int_messages_fan_out_job(spark: SparkSession, tables_dir: str, work: str | None = None, table: str | None = None) -> DataFrame:
    """Integer messages read once, printed and appended to int_rows."""
    work = work or fresh_dir(spark, "int_messages_fan_out_job")
    table = table or _new_destination(spark, tables_dir, "int_rows", work)
    feed = read_stream_table(spark, tables_dir, "messages")
    _wait(jobs.ints_to_table(feed, table, f"{work}/quarantine", f"{work}/checkpoint",
                             console=True, trigger=DRAIN))
    return read_destination(spark, table)


def text_messages_to_table_job(spark: SparkSession, tables_dir: str, work: str | None = None, table: str | None = None) -> DataFrame:
    """Text messages appended to the destination text_rows."""
    work = work or fresh_dir(spark, "text_messages_to_table_job")
    table = table or _new_destination(spark, tables_dir, "text_rows", work)
    feed = read_stream_table(spark, tables_dir, "messages")
    _wait(jobs.texts_to_table(feed, table, f"{work}/checkpoint", DRAIN))
    return read_destination(spark, table)


def json_messages_to_table_job(spark: SparkSession, tables_dir: str, work: str | None = None, table: str | None = None) -> DataFrame:
    """JSON messages loaded field by field into record_rows, pulled 1,000 at a time."""
    work = work or fresh_dir(spark, "json_messages_to_table_job")
    table = table or _new_destination(spark, tables_dir, "record_rows", work)
    load = lambda feed, share: jobs.json_records_to_table(
        feed, table, f"{work}/quarantine/{share}", f"{work}/checkpoint/{share}", DRAIN)
    _consume(spark, tables_dir, work, load, JSON_TOPIC, CONSUMERS if takes_loads_at_once(spark, table) else 1)
    return read_destination(spark, table)


def json_pair_messages_to_table_job(spark: SparkSession, tables_dir: str, work: str | None = None, table: str | None = None) -> DataFrame:
    """JSON messages loaded into the one-column pair_rows through (field, value) pairs."""
    work = work or fresh_dir(spark, "json_pair_messages_to_table_job")
    table = table or _new_destination(spark, tables_dir, "pair_rows", work)
    feed = read_stream_table(spark, tables_dir, "messages")
    _wait(jobs.json_pairs_to_table(feed, table, f"{work}/quarantine", f"{work}/checkpoint", DRAIN))
    return read_destination(spark, table)


def throttled_message_ingest(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The whole feed taken in micro-batches of at most 1,000 messages."""
    work = work or fresh_dir(spark, "throttled_message_ingest")
    ingest = lambda feed, share: jobs.throttled_ingest(
        feed, f"{work}/out/{share}", f"{work}/sizes/{share}", f"{work}/checkpoint/{share}", DRAIN)
    return _relayed(spark, tables_dir, work, ingest, T.StructType([
        T.StructField("msg_id", T.LongType()), T.StructField("delivery_attempt", T.IntegerType()),
        T.StructField("topic", T.StringType()), T.StructField("payload", T.BinaryType())]))


# ---------------------------------------------------------------- sequenced logs

LOG_SCHEMA = T.StructType([T.StructField("log_id", T.StringType()), T.StructField("idx", T.LongType()),
                           T.StructField("data", T.BinaryType())])


def log_append_streaming(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The log table after appending every streamed batch that continues its log."""
    work = work or fresh_dir(spark, "log_append_streaming")
    records = seqops.log_records(read_table(spark, tables_dir, "log_entries"))
    records.write.parquet(f"{work}/log/batch_id=-1")
    start_from(spark.read.schema(LOG_SCHEMA).parquet(f"{work}/log/batch_id=-1")
               .groupBy("log_id").agg(F.max("idx").alias("last_idx")), f"{work}/bounds")
    stream = read_stream_table(spark, tables_dir, "log_batches")
    _wait(jobs.log_append(stream, f"{work}/log", f"{work}/report", f"{work}/bounds", f"{work}/scratch", f"{work}/checkpoint", DRAIN))
    return read_batches(spark, f"{work}/log", LOG_SCHEMA)
