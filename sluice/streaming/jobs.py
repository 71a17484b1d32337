"""Streaming jobs.  Each takes a streaming DataFrame and output folders and
returns the started query; ``trigger`` defaults to a 10-second processing
trigger (the checkpoint interval the jobs are specified with) and callers pass
``{"availableNow": True}`` to drain what is there and stop.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.functions import codecs as cx
from sluice.functions import text as tx
from sluice.operators import messages as msg
from sluice.operators import sequenced as seqops
from sluice.operators import text as textops
from sluice.sources.destinations import append_load, conform, table_schema
from sluice.streaming.sinks import print_rows, write_batch
from sluice.streaming.state import carried, carry, continue_totals

CHECKPOINT_EVERY = {"processingTime": "10 seconds"}


def _start(df: DataFrame, fn, checkpoint: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or CHECKPOINT_EVERY)).start()


def _keep(aggregate: DataFrame, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Keep an aggregate current in Spark's state store, where ``state.state_table`` reads it."""
    writer = aggregate.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or CHECKPOINT_EVERY)).start()


def _load_id(checkpoint: str, batch_id: int) -> str:
    """Names a micro-batch of the query that keeps its progress in ``checkpoint``, the same after a restart."""
    return f"{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}-{batch_id}"


# ---------------------------------------------------------------- text

WORD_COUNTS = ("word", "count")
HOURLY_COUNTS = ("window_start", "word", "count")


def word_count(lines: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Word counts kept current as lines arrive; the state table has the columns ``WORD_COUNTS``."""
    return _keep(textops.word_counts(textops.lowercase_tokens(lines)), checkpoint, trigger)


def hourly_word_count(lines: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Word counts per UTC hour of arrival, kept current as lines stream in (``HOURLY_COUNTS``).

    Hours have no watermark: a line counts in its own hour however late it arrives.
    """
    toks = lines.select(F.window("received_at", "1 hour")["start"].alias("window_start"), F.explode(tx.lower_words("text")).alias("word"))
    return _keep(toks.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count")), checkpoint, trigger)


def stamp_ingestion(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stamp each line with the micro-batch's time; a replayed batch keeps its time."""
    stamped = lines.select("line_id", F.current_timestamp().alias("ingest_ts"))
    return _start(stamped, lambda b, i: write_batch(b, out, i), checkpoint, trigger)


def routed_running_count(lines: DataFrame, out: str, totals: str, checkpoint: str, threshold: int = 5,
                         trigger: dict | None = None) -> StreamingQuery:
    """Route lower-cased raw tokens by length and count main-route words per row.

    Outputs: ``running`` (main route with running counts), ``overFive`` and
    ``equalFive``.  The folder ``totals`` keeps the counts between micro-batches.
    """
    stamped = lines.withColumn("ingest_ts", F.current_timestamp())
    toks = (stamped.select("line_id", "ingest_ts", F.posexplode(tx.lower_raw_tokens("text")).alias("p0", "word"))
            .select("line_id", (F.col("p0") + 1).cast("long").alias("pos"), "word", "ingest_ts"))
    routed = toks.withColumn("route", tx.length_route("word", threshold))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        main = batch.where("route = 'main'").select("line_id", "pos", "word")
        counted = continue_totals(main, "word", totals, batch_id, ["line_id", "pos"], "running")
        path = write_batch(counted.withColumn("running", F.col("running").cast("long")), f"{out}/running", batch_id)
        for side in ("overFive", "equalFive"):
            write_batch(batch.where(F.col("route") == side).select("line_id", "pos", "word", "ingest_ts"), f"{out}/{side}", batch_id)
        print_rows(batch.sparkSession.read.parquet(path), f"running counts, batch {batch_id}")
        batch.unpersist()

    return _start(routed, sink, checkpoint, trigger)


# ---------------------------------------------------------------- keyed readings

def running_value_sum(rows: DataFrame, out: str, totals: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Emit every reading with its key's running sum; the folder ``totals`` keeps the sums between micro-batches."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        summed = continue_totals(batch.select("seq", "key", "value"), "key", totals, batch_id, ["seq"], "running_sum", F.col("value"))
        path = write_batch(summed.drop("value"), out, batch_id)
        print_rows(batch.sparkSession.read.parquet(path), f"running sums, batch {batch_id}")
        batch.unpersist()

    return _start(rows, sink, checkpoint, trigger)


LATEST_VALUES = ("key", "value", "seq")


def latest_value(rows: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """The value with the greatest seq per key, kept current as readings arrive (``LATEST_VALUES``)."""
    return _keep(rows.groupBy("key").agg(F.max_by("value", "seq").alias("value")), checkpoint, trigger)


def pass_readings(rows: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write and print every reading unchanged."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        path = write_batch(batch.select("seq", "key", "value", "event_ms"), out, batch_id)
        print_rows(batch.sparkSession.read.parquet(path), f"readings, batch {batch_id}")

    return _start(rows, sink, checkpoint, trigger)


# ---------------------------------------------------------------- messages

def int_relay(messages: DataFrame, out_topic: str, quarantine: str, checkpoint: str,
              trigger: dict | None = None) -> StreamingQuery:
    """Decode integer messages and publish them re-encoded in shortest form; empties go to quarantine."""
    decoded = msg.decode_ints(msg.of_topic(messages, msg.INT_TOPIC))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good = batch.where(F.col("status") == "ok").select("msg_id", "delivery_attempt", "value",
                                                            cx.encode_int("value").alias("payload"))
        write_batch(good, out_topic, batch_id)
        write_batch(batch.where(F.col("status") == "empty").select("msg_id", "delivery_attempt", "payload"), quarantine, batch_id)
        print_rows(good.select("msg_id", "value"), f"decoded integers, batch {batch_id}")
        batch.unpersist()

    return _start(decoded, sink, checkpoint, trigger)


def text_relay(messages: DataFrame, out_topic: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode text messages as UTF-8 and publish them again as UTF-8."""
    decoded = msg.decode_texts(msg.of_topic(messages, msg.TEXT_TOPIC)).select(
        "msg_id", "delivery_attempt", "text", cx.encode_utf8("text").alias("payload"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        path = write_batch(batch, out_topic, batch_id)
        print_rows(batch.sparkSession.read.schema(batch.schema).parquet(path).select("msg_id", "text"), f"texts, batch {batch_id}")

    return _start(decoded, sink, checkpoint, trigger)


def ints_to_table(messages: DataFrame, table: str, quarantine: str, checkpoint: str,
                  console: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Append decoded integers to the first column of the catalog table ``table``.

    With ``console`` the same micro-batch also feeds a console sink: the batch
    is persisted once and both sinks read it, so the source is read once.
    """
    decoded = msg.decode_ints(msg.of_topic(messages, msg.INT_TOPIC))
    schema = table_schema(messages.sparkSession, table)
    value_col = schema.fieldNames()[0]

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good = conform(batch.where(F.col("status") == "ok").select(F.col("value").alias(value_col)), schema)
        if console:
            print_rows(good, f"decoded integers, batch {batch_id}")
        append_load(good, table, schema, _load_id(checkpoint, batch_id))
        write_batch(batch.where(F.col("status") == "empty").select("msg_id", "delivery_attempt", "payload"), quarantine, batch_id)
        batch.unpersist()

    return _start(decoded, sink, checkpoint, trigger)


def texts_to_table(messages: DataFrame, table: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Append decoded texts to the first column of the catalog table ``table``."""
    schema = table_schema(messages.sparkSession, table)
    text_col = schema.fieldNames()[0]
    decoded = msg.decode_texts(msg.of_topic(messages, msg.TEXT_TOPIC)).select(F.col("text").alias(text_col))
    return _start(decoded, lambda b, i: append_load(b, table, schema, _load_id(checkpoint, i)), checkpoint, trigger)


def json_records_to_table(messages: DataFrame, table: str, quarantine: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Fill destination rows field by field from JSON; unloadable messages go to quarantine."""
    schema = table_schema(messages.sparkSession, table)
    fields = schema.fieldNames()
    parsed = msg.json_records(msg.of_topic(messages, msg.JSON_TOPIC).select("msg_id", "delivery_attempt", "payload"), fields)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rows = conform(batch.where(F.col("status").isin("ok", "fallback")), schema)
        print_rows(rows, f"records, batch {batch_id}")
        append_load(rows, table, schema, _load_id(checkpoint, batch_id))
        write_batch(batch.where(F.col("status") == "rejected").select("msg_id", "delivery_attempt", "payload"), quarantine, batch_id)
        batch.unpersist()

    return _start(parsed, sink, checkpoint, trigger)


def json_pairs_to_table(messages: DataFrame, table: str, quarantine: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Turn each JSON message into a (field, value) pair of the last destination field
    and fill every destination column with the value."""
    schema = table_schema(messages.sparkSession, table)
    fields = schema.fieldNames()
    pairs = msg.json_pairs(msg.of_topic(messages, msg.JSON_TOPIC).select("msg_id", "delivery_attempt", "payload"), fields)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        ok = batch.where(F.col("status") == "ok")
        print_rows(ok.select("msg_id", "field", "value"), f"pairs, batch {batch_id}")
        rows = conform(msg.fill_from_pair(ok, fields), schema)
        print_rows(rows, f"rows, batch {batch_id}")
        append_load(rows, table, schema, _load_id(checkpoint, batch_id))
        write_batch(batch.where(F.col("status") == "error").select("msg_id", "delivery_attempt", "payload"), quarantine, batch_id)
        batch.unpersist()

    return _start(pairs, sink, checkpoint, trigger)


def throttled_ingest(messages: DataFrame, out: str, sizes: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Take the feed in bounded micro-batches, recording every micro-batch's row count."""
    cols = messages.select("msg_id", "delivery_attempt", "topic", "payload")

    def sink(batch: DataFrame, batch_id: int) -> None:
        path = write_batch(batch, out, batch_id)
        written = batch.sparkSession.read.schema(batch.schema).parquet(path)
        write_batch(written.agg(F.count(F.lit(1)).alias("rows")), sizes, batch_id)

    return _start(cols, sink, checkpoint, trigger)


# ---------------------------------------------------------------- sequenced logs

BOUNDS_SCHEMA = T.StructType([T.StructField("log_id", T.StringType()), T.StructField("last_idx", T.LongType())])


def log_append(batches: DataFrame, log_dir: str, report_dir: str, bounds: str, scratch: str,
               checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append whole accepted batches as they arrive, exactly once across restarts.

    Within a micro-batch, batches of a log are applied in batch_id order,
    starting from the last indexes that the micro-batch before left in the folder ``bounds``.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        work = f"{scratch}/{batch_id}-{uuid.uuid4().hex[:8]}"
        batch.write.parquet(f"{work}/rows")
        rows = spark.read.parquet(f"{work}/rows")
        summaries = seqops.materialize(seqops.batch_summaries(rows), f"{work}/summaries")
        last = carried(spark, bounds, batch_id, BOUNDS_SCHEMA)
        accepted = seqops.accepted_batches(summaries, last, work)
        verdicts = seqops.append_verdicts(summaries, accepted, last)
        write_batch(verdicts, report_dir, batch_id)
        write_batch(seqops.appended_rows(rows, accepted), log_dir, batch_id)
        moved = spark.read.parquet(f"{report_dir}/batch_id={batch_id}").select("log_id", F.col("last_after").alias("last_idx"))
        carry(last.unionByName(moved).groupBy("log_id").agg(F.max("last_idx").alias("last_idx")), bounds, batch_id)

    return _start(batches, sink, checkpoint, trigger)
