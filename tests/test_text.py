"""Text queries against their SQL statements on DuckDB, plus hand-made edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.operators import text as ops
from sluice.operators.folds import folded
from sluice.plans import text as plans
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

SQL_CHECKED = [
    ("word_count_job", plans.word_count_job, plans.WORD_COUNT_SQL),
    ("raw_word_count_job", plans.raw_word_count_job, plans.RAW_WORD_COUNT_SQL),
    ("token_increment_job", plans.token_increment_job, plans.TOKEN_INCREMENT_SQL),
    ("lowercase_tokens", plans.lowercase_tokens, plans.LOWERCASE_TOKENS_SQL),
    ("raw_tokens", plans.raw_tokens, plans.RAW_TOKENS_SQL),
    ("length_routes", plans.length_routes, plans.LENGTH_ROUTES_SQL),
    ("route_summary", plans.route_summary, plans.ROUTE_SUMMARY_SQL),
    ("line_count", plans.line_count, plans.LINE_COUNT_SQL),
    ("running_word_count", plans.running_word_count, plans.RUNNING_WORD_COUNT_SQL),
    ("hourly_word_count", plans.hourly_word_count, plans.HOURLY_WORD_COUNT_SQL),
    ("word_count_per_document", plans.word_count_per_document, plans.WORD_COUNT_PER_DOCUMENT_SQL),
    ("word_document_frequency", plans.word_document_frequency, plans.WORD_DOCUMENT_FREQUENCY_SQL),
    ("word_count_per_source", plans.word_count_per_source, plans.WORD_COUNT_PER_SOURCE_SQL),
    ("arrival_lateness", plans.arrival_lateness, plans.ARRIVAL_LATENESS_SQL),
    ("document_keywords", plans.document_keywords, plans.DOCUMENT_KEYWORDS_SQL),
    ("top_words", plans.top_words, plans.TOP_WORDS_SQL),
    ("tokens_per_line", plans.tokens_per_line, plans.TOKENS_PER_LINE_SQL),
    ("word_first_last_use_job", plans.word_first_last_use_job, plans.WORD_FIRST_LAST_USE_SQL),
]


@pytest.mark.parametrize("name,query,sql", SQL_CHECKED, ids=[c[0] for c in SQL_CHECKED])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, query, sql, folder):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(query(spark, d), duck(d), sql)


EDGE = [
    ("", [""], []),
    (" ", [], []),
    ("--", [], []),
    ("a b", ["a", "b"], ["a", "b"]),
    ("a b.", ["a", "b"], ["a", "b"]),
    ("a\n", ["a"], ["a"]),
    ("--a b", ["", "a", "b"], ["a", "b"]),
    ("--a--", ["", "a"], ["a"]),
    ("café x_1", ["caf", "x_1"], ["caf", "x_1"]),
    ("To be, or not to be,--that is the question:--",
     ["To", "be", "or", "not", "to", "be", "that", "is", "the", "question"],
     ["to", "be", "or", "not", "to", "be", "that", "is", "the", "question"]),
    (None, [], []),
]


def test_tokenizer_edge_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(EDGE)], "line_id long, text string")
    raw = {}
    for r in ops.raw_tokens(df).collect():
        raw.setdefault(r.line_id, []).append((r.pos, r.word))
    low = {}
    for r in ops.lowercase_tokens(df).collect():
        low.setdefault(r.line_id, []).append((r.pos, r.word))
    for i, (_, want_raw, want_low) in enumerate(EDGE):
        assert [w for _, w in sorted(raw.get(i, []))] == want_raw
        assert [w for _, w in sorted(low.get(i, []))] == want_low


def test_word_count_of_verse_line(spark):
    df = spark.createDataFrame([(1, "To be, or not to be,--that is the question:--")], "line_id long, text string")
    got = {r.word: r["count"] for r in ops.word_counts(ops.lowercase_tokens(df)).collect()}
    assert got == {"to": 2, "be": 2, "or": 1, "not": 1, "that": 1, "is": 1, "the": 1, "question": 1}


def test_routes_and_running_counts(spark):
    df = spark.createDataFrame([(1, "--To sleep, to wander.")], "line_id long, text string")
    routed = ops.route_by_length(ops.lower_raw_tokens(df))
    got = sorted((r.pos, r.word, r.route) for r in routed.collect())
    assert got == [(1, "", "main"), (2, "to", "main"), (3, "sleep", "equalFive"), (4, "to", "main"), (5, "wander", "overFive")]
    main = routed.where(F.col("route") == "main")
    running = ops.running_word_count(main, df.select("line_id"))
    assert sorted((r.pos, r.word, r.running) for r in running.collect()) == [(1, "", 1), (2, "to", 1), (4, "to", 2)]


def test_running_count_many_buckets(spark):
    """Hot word spread over many buckets gives the same answer as one window."""
    rows = [(i, " ".join(["hot"] * (i % 3 + 1) + ["w%d" % (i % 7)])) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "line_id long, text string")
    toks = ops.lowercase_tokens(df)
    got = rows_of_spark(ops.running_word_count(toks, df.select("line_id"), rows_per_bucket=10))
    con = __import__("duckdb").connect()
    con.register("p", toks.toPandas())
    want = rows_of_duck(con, "SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos)::BIGINT FROM p")
    assert got == want


def test_approximate_words_within_bounds(spark, sf001):
    con = duck(sf001)
    exact = con.sql(f"SELECT count(*) FROM ({plans.WORD_COUNT_SQL})").fetchall()[0][0]
    est = plans.approx_distinct_words(spark, sf001).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    counts = dict(con.sql(plans.WORD_COUNT_SQL).fetchall())
    n = sum(counts.values())
    heavy = {r.word: r.est_count for r in plans.approx_heavy_words(spark, sf001).collect()}
    for w, c in counts.items():
        if c >= 0.005 * n:
            assert w in heavy and abs(heavy[w] - c) <= 0.001 * n
        if c < 0.004 * n:
            assert w not in heavy


def test_text_message_word_count(spark, sf001):
    import collections
    import re
    import duckdb
    con = duckdb.connect()
    payloads = con.sql(f"SELECT payload FROM read_parquet('{sf001}/messages.parquet') WHERE topic = 'note-texts'").fetchall()
    want = collections.Counter()
    for (p,) in payloads:
        want.update(re.findall(r"[A-Za-z0-9_]+", bytes(p).decode("utf-8", "replace").lower()))
    got = {r.word: r["count"] for r in plans.text_message_word_count(spark, sf001).collect()}
    assert got == dict(want)


def test_arrival_lateness_many_buckets(spark):
    import datetime as dt
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up arrivals for the test: every fifth line arrives two hours behind.
    rows = [(i, base + dt.timedelta(minutes=i) + (dt.timedelta(hours=2) if i % 5 == 0 else dt.timedelta(0)))
            for i in range(1, 300)]
    df = spark.createDataFrame(rows, "line_id long, received_at timestamp")
    got = {r.hour_start.astimezone(dt.timezone.utc): (r.lines, r.late_lines, r.max_late_s)
           for r in ops.arrival_lateness(df, rows_per_bucket=7).collect()}
    want = {}
    for i, t in rows:
        later = [u for j, u in rows if j > i]
        late = (t - min(later)).total_seconds() if later and min(later) < t else 0.0
        h = t.replace(minute=0, second=0, microsecond=0)
        n, k, m = want.get(h, (0, 0, 0.0))
        want[h] = (n + 1, k + (late > 0), max(m, late))
    assert got == want


def test_queries_hold_without_ansi_mode(spark, odd):
    """The same answers when the session runs with ANSI mode off (legacy size of NULL is -1)."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for query, sql in [(plans.tokens_per_line, plans.TOKENS_PER_LINE_SQL), (plans.raw_tokens, plans.RAW_TOKENS_SQL),
                           (plans.route_summary, plans.ROUTE_SUMMARY_SQL)]:
            assert_same_rows(query(spark, odd), duck(odd), sql)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_routes_and_running_counts_of_small_lines(spark):
    import re
    from collections import Counter
    rows = [(n, f"The crane lifts {n} crates; the tide -- slow, grey -- lifts none of the {'ship' if n % 3 else 'barge'}s") for n in range(1, 30)]
    lines = spark.createDataFrame(rows, "line_id long, text string")
    tokens = [w for _, t in rows for w in re.split(r"\W+", t.lower()) if w]
    routed = ops.route_by_length(ops.lower_raw_tokens(lines))
    by_route = {"main": [w for w in tokens if len(w) < 5], "equalFive": [w for w in tokens if len(w) == 5],
                "overFive": [w for w in tokens if len(w) > 5]}
    assert {r.route: (r.tokens, r.words) for r in ops.route_summary(routed).collect()} == {
        k: (len(v), len(set(v))) for k, v in by_route.items()}
    running = ops.running_word_count(routed.where("route = 'main'"), lines.select("line_id"), rows_per_bucket=5)
    final = {r.word: r.m for r in running.groupBy("word").agg(F.max("running").alias("m")).collect()}
    assert final == dict(Counter(by_route["main"]))


@pytest.mark.parametrize("rows_per_fold", [2, 7, 1000])
def test_any_reduce_function_folds_a_hot_key(spark, rows_per_fold):
    rows = spark.range(500).selectExpr("id", "IF(id % 3 = 0, 'hot', CAST(id % 50 AS STRING)) AS word")
    summed = folded(rows, "word", F.col("id"), lambda a, b: a + b, F.col("id"), rows_per_fold)
    assert rows_of_spark(summed) == rows_of_spark(rows.groupBy("word").agg(F.sum("id")))
    longest = folded(rows, "word", F.col("id").cast("string"), lambda a, b: F.greatest(a, b), F.col("id"), rows_per_fold)
    assert rows_of_spark(longest) == rows_of_spark(rows.groupBy("word").agg(F.max(F.col("id").cast("string"))))
    assert folded(rows.limit(0), "word", F.col("id"), lambda a, b: a + b, F.col("id")).count() == 0
