"""Rebuild conversations from messages that quote each other.

Mail and forum replies repeat what they answer behind ``>`` marks, nested once
per earlier reply.  All that a message quotes at one level is hashed without marks,
case and spacing and joined to the latest earlier message whose own text is just that.
So is every single line, which finds the originals of shortened quotes.  Quotes of the
shallowest level come from the message that was answered; a message that wrote the whole
passage goes before those that wrote lines of it, and among these the one that wrote
most of the quoted characters is taken.  Following these links to their end gives each
message its conversation and depth.

Lines that very many messages contain do not gather in one task: a line's
occurrences are cut into ranges of the sending order.

A message without a known original starts a conversation.  NULL texts have no
lines.  A message with a NULL id or order is a conversation of its own.  Rows with
the same id are one message and share its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.shared import written
from sluice.operators.running import range_bucket, running_total

_MARKS = r"^(?:\s*>)+"
ATTRIBUTION = r"^\s*On .{1,200} wrote:\s*$"


def _level(line: Column) -> Column:
    return F.char_length(F.regexp_replace(F.regexp_substr(line, F.lit(_MARKS)), "[^>]", ""))


def quoted_lines(text: Column) -> Column:
    """Array of ``(level, line)``: the quote level (0: the author's own) and the line without its marks."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda s: ~s.rlike(ATTRIBUTION))
    return F.transform(lines, lambda s: F.struct(
        F.coalesce(_level(s), F.lit(0)).alias("level"), F.regexp_replace(s, _MARKS, "").alias("line")))


def own_text(text: Column) -> Column:
    """The message without quotes and the lines that introduce them."""
    own = F.filter(quoted_lines(text), lambda s: s["level"] == 0)
    return F.trim(F.array_join(F.transform(own, lambda s: s["line"]), "\n"), F.lit(" \n\t"))


def reply_links(messages: DataFrame, id_col: str, order_col: str, text_col: str) -> DataFrame:
    """``id`` and ``reply_to`` of every message that quotes an earlier one."""
    parts = F.filter(F.transform(quoted_lines(F.col(text_col)), lambda s: F.struct(
        s["level"].alias("level"), F.lower(F.trim(F.regexp_replace(s["line"], r"\s+", " "))).alias("line"),
        F.lit(0).alias("whole"))), lambda s: s["line"] != "")
    passages = F.transform(F.array_distinct(F.col("parts.level")), lambda level: F.struct(
        level.alias("level"), F.array_join(F.transform(F.filter("parts", lambda s: s["level"] == level), lambda s: s["line"]), "\n").alias("line"),
        F.lit(1).alias("whole")))
    lines = (messages.where(F.col(id_col).isNotNull() & F.col(order_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.col(order_col).cast("long").alias("sent"), parts.alias("parts"))
             .select("id", "sent", F.explode(F.concat("parts", passages)).alias("part")).select("id", "sent", "part.*")
             .select("id", "sent", "level", "whole", F.xxhash64("line", "whole").alias("passage"), F.char_length("line").alias("length"),
                     (F.col("level") == 0).cast("int").alias("own")))
    lines = written(lines, "message-lines")
    # A quote sorts before the lines its own message wrote, so it only sees earlier messages.
    traced = running_total(lines, ["passage"], ["sent", "own"], range_bucket(lines, "sent"),
                           F.when(F.col("own") == 1, F.col("id")), "source", how="last", inclusive=False)
    by_source = traced.where("own = 0 AND source IS NOT NULL AND source <> id").groupBy("id", "level", "whole", "source").agg(
        F.sum("length").alias("length"))
    return by_source.groupBy("id").agg(
        F.max_by("source", F.struct(-F.col("level"), F.col("whole"), F.col("length"), F.col("source"))).alias("reply_to"))


def conversations(messages: DataFrame, id_col: str = "message_id", order_col: str = "sent",
                  text_col: str = "text") -> DataFrame:
    """Every message with ``conversation_id``, ``depth``, ``reply_to`` and its own ``body``, in reply order.

    ``conversation_id`` is the id of the message that started it.  ``order_col``
    says which message came first; it also orders the result within a conversation.
    """
    links = written(reply_links(messages, id_col, order_col, text_col), "reply-links")
    # Follow open chains twice as far in every round; a message's link always leads to an earlier one.
    answers = links.select(F.col("id").alias("top"), F.lit(True).alias("answers"))
    chains = written(links.select("id", F.col("reply_to").alias("top"), F.lit(1).alias("depth")).join(answers, "top", "left").select(
        "id", "top", "depth", F.col("answers").isNotNull().alias("open")), "reply-chains")
    while not chains.where("open").isEmpty():
        further = chains.where("open").alias("a").join(chains.alias("b"), F.expr("a.top = b.id")).select(
            "a.id", "b.top", (F.col("a.depth") + F.col("b.depth")).alias("depth"), "b.open")
        chains = written(chains.where("NOT open").unionByName(further), "reply-chains")
    placed = links.join(chains, "id").select("id", "reply_to", "top", "depth")
    return (messages.alias("m").join(placed.alias("p"), F.col(f"m.{id_col}") == F.col("p.id"), "left")
            .select(F.coalesce("p.top", f"m.{id_col}").alias("conversation_id"), F.coalesce("p.depth", F.lit(0)).alias("depth"),
                    F.col(f"m.{id_col}"), F.col("p.reply_to"), F.col(f"m.{order_col}"),
                    own_text(F.col(f"m.{text_col}")).alias("body"))
            .orderBy("conversation_id", order_col, id_col))
