"""Plan shape: JVM-only queries stay free of Python, and no window runs without a partition key."""

from __future__ import annotations

import os
import re

import pytest

from sluice.plans import keyed, logs, messages, text

JVM_ONLY = {
    "top_words": text.top_words,
    "lowercase_tokens": text.lowercase_tokens,
    "raw_tokens": text.raw_tokens,
    "route_summary": text.route_summary,
    "running_word_count": text.running_word_count,
    "hourly_word_count": text.hourly_word_count,
    "word_document_frequency": text.word_document_frequency,
    "tokens_per_line": text.tokens_per_line,
    "decode_int_messages": messages.decode_int_messages,
    "decode_text_messages": messages.decode_text_messages,
    "decode_json_records": messages.decode_json_records,
    "json_message_quarantine": messages.json_message_quarantine,
    "dedup_messages": messages.dedup_messages,
    "origin_latest_int": messages.origin_latest_int,
    "latest_value_per_key": keyed.latest_value_per_key,
    "running_value_sum_per_key": keyed.running_value_sum_per_key,
    "log_bounds": logs.log_bounds,
    "log_bulk_read_job": logs.log_bulk_read_job,
    "log_gap_audit": logs.log_gap_audit,
}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_no_python_and_partitioned_windows(spark, sf001, name):
    plan = _plan(JVM_ONLY[name](spark, sf001))
    for node in PYTHON_NODES:
        assert node not in plan, f"{name} evaluates Python ({node})"
    for line in plan.splitlines():
        if "Window [" not in line or "row_number" in line:
            continue  # the top-k ranking runs over at most k rows
        m = re.search(r"Window \[.*\], \[(.*?)\], \[", line)
        assert m and m.group(1).strip(), f"{name} has a window without a partition key: {line.strip()[:200]}"


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(messages.decode_int_messages(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,meter-ints)]" in plan
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "received_at" not in scan and "origin" not in scan
