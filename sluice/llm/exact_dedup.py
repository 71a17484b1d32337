"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then of the whole text.

Most texts are told apart by their length and first characters, so only rows that
share both with another row have their full content hashed.  Which rows those are
is kept in a bitmap of fixed size that is broadcast to the scan: texts never move
through a shuffle to be compared, whatever the table's size.  On a very large table
the bitmap fills up and lets more rows through to the full hash, which costs time
and never changes the result.

NULL texts count as empty, and all empty texts are one group.  A NULL id is
smaller than any other.  Rows with equal id and equal text are one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.shared import bitmap_of, bitmap_slot, with_bit, without_rows, written

PREFIX_CHARS = 200


def _shared_beginnings(keys: DataFrame) -> DataFrame:
    """A bitmap (``word``, ``bits``) of the slots of lengths and beginnings that several rows share."""
    lengths = keys.groupBy("size").agg(F.count("*").alias("n")).where("n > 1").select("size")
    slots = (keys.join(lengths, "size").groupBy("size", "beginning").agg(F.count("*").alias("n")).where("n > 1")
             .select(bitmap_slot("size", "beginning").alias("slot")))
    return bitmap_of(slots)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest_all: bool = False) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    ``keep_id`` is the largest id among equal texts.  ``digest`` is the SHA-256 of
    the text in hexadecimal; rows that earlier levels prove unique have NULL there
    unless ``digest_all`` asks for it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("body"), F.octet_length(text).alias("size"),
                       F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("beginning"))
    bitmap = _shared_beginnings(rows.select("size", "beginning"))
    digest = F.sha2("body", 256)
    prints = written(
        with_bit(rows.withColumn("slot", bitmap_slot("size", "beginning")), bitmap, "shared")
        .select("id", "shared", (digest if digest_all else F.when(F.col("shared"), digest)).alias("digest")),
        "text-digests")
    groups = prints.where("shared").groupBy("digest").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    several = prints.where("shared").join(groups, "digest").select(
        "id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
    single = prints.where("NOT shared").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    return several.unionByName(single).withColumnRenamed("id", id_col)


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each distinct text: the one with the largest id."""
    copies = written(
        duplicate_groups(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", "text").where("group_size > 1")
        .groupBy("id", "digest").agg(F.max("kept").alias("kept"), F.count("*").alias("n")), "text-copies")
    keys = {"id": F.col(id_col), "digest": F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)}
    rest = without_rows(docs, keys, copies.where("NOT kept OR n > 1").select("id", "digest"))
    repeated = copies.where("kept AND n > 1").alias("c")
    if repeated.isEmpty():
        return rest
    # Rows that share the id and the text: one of them stays.
    rows = docs.select(F.struct(*docs.columns).alias("row"), *[key.alias(name) for name, key in keys.items()]).alias("r")
    one = rows.join(repeated, F.expr("r.id <=> c.id AND r.digest = c.digest")).select("row", "r.id", "r.digest").dropDuplicates(["id", "digest"])
    return rest.unionByName(one.select("row.*"))
