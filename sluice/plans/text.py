"""Text queries over ``text_lines`` (and the text topic of ``messages``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.codecs import decode_utf8
from sluice.functions.text import lower_words
from sluice.operators import text as ops
from sluice.operators.folds import folded
from sluice.session import fresh_dir
from sluice.sources.tables import read_table
from sluice.streaming.sinks import print_rows


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- batch jobs

def word_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch word count: lower-case tokens of every line, counted over all lines.

    Writes ``word_counts`` under ``out_dir`` and prints it.
    """
    out = out_dir or fresh_dir(spark, "word_count_job")
    counts = ops.word_counts(ops.lowercase_tokens(_lines(spark, tables_dir)))
    result = _write_and_read(counts, f"{out}/word_counts")
    print_rows(result, "word counts")
    return result


def raw_word_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Case-sensitive counts of raw tokens, plus the number of input lines.

    Both results are written and printed.
    """
    out = out_dir or fresh_dir(spark, "raw_word_count_job")
    lines = _lines(spark, tables_dir)
    counts = _write_and_read(ops.word_counts(ops.raw_tokens(lines)), f"{out}/word_counts")
    n_lines = lines.count()
    line_total = spark.createDataFrame([(n_lines,)], "n_lines bigint")
    line_total.write.mode("errorifexists").parquet(f"{out}/line_count")
    print_rows(counts, "raw word counts")
    print(f"lines: {n_lines}")
    return counts


def earliest_and_latest(a: Column, b: Column) -> Column:
    """Joins two spans of uses into one that covers both."""
    return F.struct(F.least(a["first"], b["first"]).alias("first"), F.greatest(a["last"], b["last"]).alias("last"))


def word_first_last_use_job(spark: SparkSession, tables_dir: str,
                            reduce: Callable[[Column, Column], Column] = earliest_and_latest) -> DataFrame:
    """When and in which line every word was first and last used.

    Each use is a span of its own, and ``reduce`` joins the spans of a word two at a time.
    """
    use = F.struct(F.col("received_at").alias("at"), F.col("line_id").alias("line"))
    uses = _lines(spark, tables_dir).select("line_id", "received_at", F.posexplode(lower_words("text")).alias("pos", "word"))
    spans = folded(uses, "word", F.struct(use.alias("first"), use.alias("last")), reduce, F.struct("line_id", "pos"))
    return spans.select("word", F.col("value.first.at").alias("first_at"), F.col("value.first.line").alias("first_line"),
                        F.col("value.last.at").alias("last_at"), F.col("value.last.line").alias("last_line"))


def token_increment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lower-case token paired with 2: each (word, 1) incremented once, ungrouped."""
    rows = _write_and_read(ops.increment_count(ops.lowercase_tokens(_lines(spark, tables_dir))), fresh_dir(spark, "token_increment_job"))
    print_rows(rows, "incremented")
    return rows


# ---------------------------------------------------------------- queries

def lowercase_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per lower-case token: line_id, pos, word."""
    return ops.lowercase_tokens(_lines(spark, tables_dir))


def raw_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per raw token (case and leading empty token kept)."""
    return ops.raw_tokens(_lines(spark, tables_dir))


def length_routes(spark: SparkSession, tables_dir: str, out_dir: str | None = None, threshold: int = 5) -> DataFrame:
    """Lower-cased raw tokens routed by length; each route is written as its own output."""
    out = out_dir or fresh_dir(spark, "length_routes")
    routed = ops.route_by_length(ops.lower_raw_tokens(_lines(spark, tables_dir)), threshold)
    routed.write.mode("errorifexists").partitionBy("route").parquet(out)
    return spark.read.parquet(out).select("line_id", "pos", "word", "route")


def route_summary(spark: SparkSession, tables_dir: str, threshold: int = 5) -> DataFrame:
    """Tokens and distinct words on each of the three routes."""
    return ops.route_summary(ops.route_by_length(ops.lower_raw_tokens(_lines(spark, tables_dir)), threshold))


def line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of input lines (rows, not tokens)."""
    return ops.line_count(_lines(spark, tables_dir))


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of each word over all tokens in (line_id, pos) order."""
    lines = _lines(spark, tables_dir)
    return ops.running_word_count(ops.lowercase_tokens(lines), lines.select("line_id"))


def hourly_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per UTC hour of arrival; late rows count in their own hour."""
    return ops.hourly_word_counts(_lines(spark, tables_dir))


def word_count_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per document."""
    return ops.word_counts_per_document(_lines(spark, tables_dir))


def word_count_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per source of the lines, to compare crawled, fed, uploaded and manual text."""
    return ops.word_counts_per_source(_lines(spark, tables_dir))


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word: documents using it and total count."""
    return ops.word_document_frequency(_lines(spark, tables_dir))


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that set each document apart from the others, with their scores."""
    return ops.document_keywords(read_table(spark, tables_dir, "text_lines"))


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent words with ranks."""
    return ops.top_words(ops.word_counts(ops.lowercase_tokens(_lines(spark, tables_dir))), k)


def tokens_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case and raw token counts of every line."""
    return ops.tokens_per_line(_lines(spark, tables_dir))


def text_message_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over the decoded text topic, every delivery counted."""
    msgs = read_table(spark, tables_dir, "messages").where(F.col("topic") == "note-texts")
    texts = msgs.select(F.lit(0).alias("line_id"), decode_utf8("payload").alias("text"))
    return ops.word_counts(ops.lowercase_tokens(texts))


def arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of arrival: lines, lines that arrived after a later line, and the worst delay."""
    return ops.arrival_lateness(_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct words."""
    return ops.approx_distinct_words(_lines(spark, tables_dir))


def approx_heavy_words(spark: SparkSession, tables_dir: str, share: float = 0.005) -> DataFrame:
    """Words holding at least 0.5% of all tokens, with their counts."""
    return ops.heavy_words(ops.word_counts(ops.lowercase_tokens(_lines(spark, tables_dir))), share)


# ---------------------------------------------------------------- SQL statements of the same results

# Full Unicode lower-casing maps U+0130 to "i" plus U+0307 (as the JVM and
# Python do); DuckDB's lower() uses the one-letter mapping, so spell it out.
_LOWER_TEXT = "lower(replace(text, '\u0130', 'i\u0307'))"

_LOWER_TOKENS_SQL = f"""
  SELECT line_id, doc_id, received_at, regexp_extract_all({_LOWER_TEXT}, '[A-Za-z0-9_]+') AS toks FROM text_lines
"""
_RAW_TOKENS_SQL = """
  SELECT line_id, CASE WHEN text = '' OR regexp_matches(text, '^[^A-Za-z0-9_]+[A-Za-z0-9_]')
                       THEN list_prepend('', regexp_extract_all(text, '[A-Za-z0-9_]+'))
                       ELSE regexp_extract_all(text, '[A-Za-z0-9_]+') END AS toks FROM text_lines
"""
_LOWER_RAW_TOKENS_SQL = f"""
  SELECT line_id, CASE WHEN {_LOWER_TEXT} = '' OR regexp_matches({_LOWER_TEXT}, '^[^A-Za-z0-9_]+[A-Za-z0-9_]')
                       THEN list_prepend('', regexp_extract_all({_LOWER_TEXT}, '[A-Za-z0-9_]+'))
                       ELSE regexp_extract_all({_LOWER_TEXT}, '[A-Za-z0-9_]+') END AS toks FROM text_lines
"""

WORD_COUNT_SQL = f"""
WITH t AS ({_LOWER_TOKENS_SQL}), w AS (SELECT unnest(toks) AS word FROM t)
SELECT word, count(*) AS count FROM w GROUP BY word
"""

RAW_WORD_COUNT_SQL = f"""
WITH t AS ({_RAW_TOKENS_SQL}), w AS (SELECT unnest(toks) AS word FROM t)
SELECT word, count(*) AS count FROM w GROUP BY word
"""

LOWERCASE_TOKENS_SQL = f"""
WITH t AS ({_LOWER_TOKENS_SQL})
SELECT line_id, unnest(generate_series(1, len(toks)))::BIGINT AS pos, unnest(toks) AS word FROM t
"""

TOKEN_INCREMENT_SQL = f"""
SELECT line_id, pos, word, 2::BIGINT AS n FROM ({LOWERCASE_TOKENS_SQL})
"""

RAW_TOKENS_SQL = f"""
WITH t AS ({_RAW_TOKENS_SQL})
SELECT line_id, unnest(generate_series(1, len(toks)))::BIGINT AS pos, unnest(toks) AS word FROM t
"""

LENGTH_ROUTES_SQL = f"""
WITH t AS ({_LOWER_RAW_TOKENS_SQL}),
     w AS (SELECT line_id, unnest(generate_series(1, len(toks)))::BIGINT AS pos, unnest(toks) AS word FROM t)
SELECT line_id, pos, word,
       CASE WHEN length(word) > 5 THEN 'overFive' WHEN length(word) = 5 THEN 'equalFive' ELSE 'main' END AS route
FROM w
"""

ROUTE_SUMMARY_SQL = f"""
WITH r AS ({LENGTH_ROUTES_SQL}),
     names(route) AS (VALUES ('main'), ('equalFive'), ('overFive'))
SELECT n.route, count(r.word)::BIGINT AS tokens, count(DISTINCT r.word)::BIGINT AS words
FROM names n LEFT JOIN r ON r.route = n.route GROUP BY n.route
"""

LINE_COUNT_SQL = "SELECT count(*)::BIGINT AS n_lines FROM text_lines"

RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running
FROM ({LOWERCASE_TOKENS_SQL})
"""

HOURLY_WORD_COUNT_SQL = f"""
WITH t AS ({_LOWER_TOKENS_SQL}),
     w AS (SELECT timezone('UTC', time_bucket(INTERVAL 1 HOUR, timezone('UTC', received_at))) AS window_start,
                  unnest(toks) AS word FROM t)
SELECT window_start, word, count(*)::BIGINT AS count FROM w GROUP BY window_start, word
"""

WORD_COUNT_PER_DOCUMENT_SQL = f"""
WITH t AS ({_LOWER_TOKENS_SQL}), w AS (SELECT doc_id, unnest(toks) AS word FROM t)
SELECT doc_id, word, count(*)::BIGINT AS count FROM w GROUP BY doc_id, word
"""

WORD_COUNT_PER_SOURCE_SQL = f"""
WITH t AS (SELECT source, regexp_extract_all({_LOWER_TEXT}, '[A-Za-z0-9_]+') AS toks FROM text_lines),
     w AS (SELECT source, unnest(toks) AS word FROM t)
SELECT source, word, count(*)::BIGINT AS count FROM w GROUP BY source, word
"""

WORD_DOCUMENT_FREQUENCY_SQL = f"""
WITH t AS ({_LOWER_TOKENS_SQL}), w AS (SELECT doc_id, unnest(toks) AS word FROM t)
SELECT word, count(DISTINCT doc_id)::BIGINT AS documents, count(*)::BIGINT AS count FROM w GROUP BY word
"""

TOP_WORDS_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT row_number() OVER (ORDER BY count DESC, word ASC)::BIGINT AS rank, word, count::BIGINT AS count
FROM c ORDER BY count DESC, word ASC LIMIT 20
"""

TOKENS_PER_LINE_SQL = f"""
SELECT l.line_id, coalesce(len(regexp_extract_all(lower(replace(l.text, '\u0130', 'i\u0307')), '[A-Za-z0-9_]+')), 0)::BIGINT AS n_tokens,
       coalesce(len(r.toks), 0)::BIGINT AS n_raw
FROM text_lines l JOIN ({_RAW_TOKENS_SQL}) r USING (line_id)
"""

ARRIVAL_LATENESS_SQL = """
WITH l AS (SELECT line_id, received_at, epoch_us(received_at) AS us,
                  min(epoch_us(received_at)) OVER (ORDER BY line_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS first_later
           FROM text_lines)
SELECT timezone('UTC', time_bucket(INTERVAL 1 HOUR, timezone('UTC', received_at))) AS hour_start,
       count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE us - first_later > 0)::BIGINT AS late_lines,
       coalesce(max(us - first_later) FILTER (WHERE us - first_later > 0) / 1000000.0, 0.0)::DOUBLE AS max_late_s
FROM l GROUP BY 1
"""

DOCUMENT_KEYWORDS_SQL = f"""
WITH c AS ({WORD_COUNT_PER_DOCUMENT_SQL}), n AS (SELECT count(DISTINCT doc_id) AS docs FROM c),
     d AS (SELECT word, count(*) AS used FROM c GROUP BY word),
     s AS (SELECT c.doc_id, c.word, c.count, c.count * ln(n.docs::DOUBLE / d.used) AS score FROM c JOIN d USING (word), n
           WHERE d.used < n.docs)
SELECT doc_id, rank, word, count, score
FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, word)::BIGINT AS rank FROM s)
WHERE rank <= 10
"""

WORD_FIRST_LAST_USE_SQL = f"""
WITH uses AS (SELECT t.word, l.received_at, l.line_id FROM ({LOWERCASE_TOKENS_SQL}) t JOIN text_lines l USING (line_id))
SELECT word, min((received_at, line_id))[1] AS first_at, min((received_at, line_id))[2] AS first_line,
       max((received_at, line_id))[1] AS last_at, max((received_at, line_id))[2] AS last_line
FROM uses GROUP BY word
"""
