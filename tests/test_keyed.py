"""Keyed-reading queries against SQL statements on DuckDB."""

from __future__ import annotations

import os

import pytest

from sluice.operators import keyed as ops
from sluice.plans import keyed as plans
from tests.conftest import assert_same_rows, duck

SQL_CHECKED = [
    ("latest_value_per_key", plans.latest_value_per_key, plans.LATEST_VALUE_PER_KEY_SQL),
    ("running_value_sum_per_key", plans.running_value_sum_per_key, plans.RUNNING_VALUE_SUM_PER_KEY_SQL),
    ("clock_seconds_job", plans.clock_seconds_job, plans.CLOCK_SECONDS_SQL),
]


@pytest.mark.parametrize("name,query,sql", SQL_CHECKED, ids=[c[0] for c in SQL_CHECKED])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, query, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(query(spark, d), duck(d), sql)


def test_running_sum_hot_key_many_buckets(spark):
    rows = [(i, "hot" if i % 3 else f"k{i % 5}", None if i % 11 == 0 else i * 7, 0) for i in range(1, 500)]
    rows += rows[:20]  # delivered twice
    df = spark.createDataFrame(rows, "seq long, key string, value long, event_ms long")
    got = sorted((r.seq, r.key, int(r.running_sum)) for r in ops.running_value_sum(df, rows_per_bucket=7).collect())
    want, tot = [], {}
    for seq, key, value, _ in sorted(rows, key=lambda r: r[0]):
        tot[key] = tot.get(key, 0) + (value or 0)
        want.append((seq, key, tot[key]))
    assert got == sorted(want)


def test_clock_seconds_truncates(spark):
    df = spark.createDataFrame([(i, v, 0) for i, v in enumerate([0, 999, 1000, -1999, None])], "seq long, value long, event_ms long")
    assert [r.seconds for r in ops.clock_seconds(df).orderBy("seq").collect()] == [0, 0, 1, -1, None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_keys_per_hour_within_five_percent(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    exact = {r[0].replace(tzinfo=None): r[1] for r in duck(d).sql(plans.DISTINCT_KEYS_PER_HOUR_EXACT_SQL).fetchall()}
    got = {r.hour_start.replace(tzinfo=None): r.distinct_keys for r in plans.approx_distinct_keys_per_hour(spark, d).collect()}
    assert set(got) == set(exact)
    for h, n in exact.items():
        assert abs(got[h] - n) <= 0.05 * n
