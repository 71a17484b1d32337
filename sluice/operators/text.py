"""Text operators: tokenizing, routing by length, counting and running counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import text as tx
from sluice.operators.running import range_bucket, running_total
from sluice.session import ensure_scratch_root

ROUTES = ("main", "equalFive", "overFive")


def explode_tokens(df: DataFrame, tokens, keys: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per token: ``keys``, ``pos`` (1-based) and ``word``."""
    return (df.select(*keys, F.posexplode(tokens).alias("pos0", "word"))
            .select(*keys, (F.col("pos0") + 1).cast("long").alias("pos"), "word"))


def lowercase_tokens(lines: DataFrame, keys: Sequence[str] = ("line_id",), text: str = "text") -> DataFrame:
    """Lower-case word tokens with their 1-based positions."""
    return explode_tokens(lines, tx.lower_words(text), keys)


def raw_tokens(lines: DataFrame, keys: Sequence[str] = ("line_id",), text: str = "text") -> DataFrame:
    """Raw tokens (case kept, leading empty token kept) with positions."""
    return explode_tokens(lines, tx.raw_tokens(text), keys)


def lower_raw_tokens(lines: DataFrame, keys: Sequence[str] = ("line_id",), text: str = "text") -> DataFrame:
    """Raw tokens of the lower-cased text with positions."""
    return explode_tokens(lines, tx.lower_raw_tokens(text), keys)


def increment_count(tokens: DataFrame, by: int = 1, n_col: str = "n") -> DataFrame:
    """Pair every token with ``1 + by`` without any grouping."""
    return tokens.withColumn(n_col, (F.lit(1) + F.lit(by)).cast("long"))


def word_counts(tokens: DataFrame, word: str = "word") -> DataFrame:
    """``(word, count)``: a partial aggregate before the shuffle, a final one after."""
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias("count"))


def line_count(lines: DataFrame) -> DataFrame:
    """Number of input rows, whatever their text."""
    return lines.agg(F.count(F.lit(1)).alias("n_lines"))


def route_by_length(tokens: DataFrame, threshold: int = 5) -> DataFrame:
    """Add ``route``: overFive / equalFive / main by token length."""
    return tokens.withColumn("route", tx.length_route("word", threshold))


def route_summary(routed: DataFrame) -> DataFrame:
    """Tokens and distinct words per route; always one row for each of the three routes."""
    per_word = routed.groupBy("route", "word").agg(F.count(F.lit(1)).alias("n"))
    aggs = []
    for r in ROUTES:
        aggs.append(F.coalesce(F.sum(F.when(F.col("route") == r, F.col("n"))), F.lit(0)).cast("long").alias(f"t_{r}"))
        aggs.append(F.count(F.when(F.col("route") == r, F.lit(1))).cast("long").alias(f"w_{r}"))
    one_row = per_word.agg(*aggs)
    stacked = ", ".join(f"'{r}', t_{r}, w_{r}" for r in ROUTES)
    return one_row.selectExpr(f"stack({len(ROUTES)}, {stacked}) as (route, tokens, words)")


def running_word_count(tokens: DataFrame, lines_for_buckets: DataFrame, order_col: str = "line_id",
                       rows_per_bucket: int = 200_000) -> DataFrame:
    """For every token, how many times its word occurred so far in (line, pos) order.

    Hot words are split into line-id ranges (see ``sluice.operators.running``).
    """
    bucket = range_bucket(lines_for_buckets, order_col, rows_per_bucket)
    return running_total(tokens, keys=["word"], order=[order_col, "pos"], bucket=bucket, out="running")


def hourly_word_counts(lines: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Word counts per tumbling UTC hour of ``time_col``."""
    toks = lines.select(F.window(time_col, "1 hour").start.alias("window_start"),
                        F.explode(tx.lower_words("text")).alias("word"))
    return toks.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))


def word_counts_per_document(lines: DataFrame) -> DataFrame:
    """Word counts per ``doc_id``; map-side combining absorbs a huge document."""
    toks = lines.select("doc_id", F.explode(tx.lower_words("text")).alias("word"))
    return toks.groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("count"))


def word_counts_per_source(lines: DataFrame) -> DataFrame:
    """Word counts per ``source`` (upload, crawl, manual, feed, ...)."""
    toks = lines.select("source", F.explode(tx.lower_words("text")).alias("word"))
    return toks.groupBy("source", "word").agg(F.count(F.lit(1)).alias("count"))


def word_document_frequency(lines: DataFrame) -> DataFrame:
    """Per word: distinct documents using it and total occurrences.

    Two plain aggregates ((doc, word) then word) instead of a distinct count, so
    no row is duplicated by an Expand.
    """
    per_doc = word_counts_per_document(lines)
    return per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("documents"), F.sum("count").cast("long").alias("count"))


def document_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """Each document's ``k`` words with the highest ``count * ln(documents / documents using the word)``.

    Scores that agree to 9 decimals are ordered by word.  Words that every document
    uses score 0 and are left out.
    """
    ensure_scratch_root(lines.sparkSession)
    counts = word_counts_per_document(lines).checkpoint(eager=True)
    documents = counts.select("doc_id").distinct().count()
    use = counts.groupBy("word").agg(F.count("*").alias("used")).where(F.col("used") < documents)
    scored = counts.join(use, "word").withColumn("score", F.col("count") * F.log(F.lit(float(documents)) / F.col("used")))
    best = Window.partitionBy("doc_id").orderBy(F.round("score", 9).desc(), "word")
    return scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= k).select(
        "doc_id", "rank", "word", "count", "score")


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word; a per-partition top-k then a merge."""
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("long").alias("rank"), "word", "count")


def tokens_per_line(lines: DataFrame) -> DataFrame:
    """Token counts per line without exploding: sizes of the two token arrays.

    NULL text counts 0 whatever the session's setting for the size of NULL.
    """
    absent = F.col("text").isNull()
    return lines.select(
        "line_id",
        F.when(absent, F.lit(0)).otherwise(F.size(tx.lower_words("text"))).cast("long").alias("n_tokens"),
        F.when(absent, F.lit(0)).otherwise(F.size(tx.raw_tokens("text"))).cast("long").alias("n_raw"),
    )


def arrival_lateness(lines: DataFrame, rows_per_bucket: int = 200_000) -> DataFrame:
    """Per UTC hour of arrival: lines, late lines and the largest lateness in seconds.

    A line is late when a line with a higher ``line_id`` arrived before it; its
    lateness is the gap to the earliest such arrival.  That earliest arrival is
    a running minimum over descending ``line_id``: the whole table is one key,
    so it runs as a bucketed running minimum (no window over all rows in one
    task).
    """
    micros = F.unix_micros("received_at")
    staged = lines.select("line_id", "received_at", (-F.col("line_id")).alias("_neg_id"), micros.alias("_us"),
                          F.lit(0).alias("_all"))
    bucket = range_bucket(staged.select("_neg_id"), "_neg_id", rows_per_bucket)
    ahead = running_total(staged, keys=["_all"], order=["_neg_id"], bucket=bucket, value=F.col("_us"),
                          out="_first_later", how="min", inclusive=False)
    late_us = F.col("_us") - F.col("_first_later")
    return (ahead.groupBy(F.window("received_at", "1 hour").start.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(late_us > 0, F.lit(1))).alias("late_lines"),
                 F.coalesce(F.max(F.when(late_us > 0, late_us)) / F.lit(1_000_000.0), F.lit(0.0)).alias("max_late_s")))


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct lower-case words; sketches merge map-side."""
    toks = lines.select(F.explode(tx.lower_words("text")).alias("word"))
    return toks.agg(F.approx_count_distinct("word", rsd).cast("long").alias("distinct_words"))


def heavy_words(counts: DataFrame, share: float = 0.005) -> DataFrame:
    """Words holding at least ``share`` of all tokens.

    Counts come from the combined word-count aggregate, so the reported counts
    are exact.  The counts (one row per distinct word) are checkpointed to the
    shared scratch folder so the total and the filter read them once.
    """
    ensure_scratch_root(counts.sparkSession)
    counts = counts.checkpoint(eager=True)
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") >= F.lit(share * total)).select("word", F.col("count").alias("est_count"))
