"""Segment export: cuts against a greedy loop, and a round trip through files on disk."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from sluice.operators import segment_export as export

ROWS = "log_id string, idx long, data binary"


def _varint(n):
    out = bytearray()
    while n >= 128:
        out.append(n % 128 + 128)
        n //= 128
    return bytes([*out, n])


def _greedy(rows, size):
    """Files by walking every log from its first record."""
    files, open_log, last = [], None, None
    for log, idx, data in sorted(rows):
        if log != open_log or idx != last + 1 or len(files[-1][2]) >= size:
            files.append([log, f"{idx:020d}", b"", 0])
        files[-1][2] += _varint(len(data)) + data
        files[-1][3] += 1
        open_log, last = log, idx
    return sorted((log, name, n, len(content), content) for log, name, content, n in files)


@pytest.mark.parametrize("size,per_range", [(1, 50), (60, 7), (1000, 40), (1000, 100_000), (10**9, 40)])
def test_cuts_match_a_greedy_walk(spark, size, per_range):
    made = random.Random(size)
    # Made-up logs: "hot" has most records; indexes have gaps; lengths need one to three bytes.
    rows = [(log, i, bytes([i % 251]) * made.choice([0, 1, 5, 5, 40, 127, 128, 300])) for log, n in (("hot", 400), ("b", 40), ("c", 1))
            for i in range(3, 3 + n) if made.random() > 0.01]
    rows += [("d", 1, b"x" * 20_000), ("d", 2, b"")]
    extra = [("d", 0, b"left out"), ("e", -1, b"")]
    found = export.segment_files(spark.createDataFrame(rows + extra, ROWS), size, per_range).collect()
    assert sorted((r.log_id, r.file_name, r.records, r.length, bytes(r.content)) for r in found) == _greedy(rows, size)


def test_odd_log_names_stay_inside_the_folder(spark, tmp_path):
    rows = [("../up", 1, b"a"), ("..", 1, b"b"), ("", 1, b"c"), ("a b/ü", 1, b"d")]
    files = export.segment_files(spark.createDataFrame(rows, ROWS))
    from sluice.sources.segments import write_segment_files
    assert write_segment_files(files, str(tmp_path / "logs")).count() == 4
    assert sorted(os.listdir(tmp_path)) == ["logs"] and len(os.listdir(tmp_path / "logs")) == 4


def test_no_records_give_no_files(spark):
    assert export.segment_files(spark.createDataFrame([], ROWS)).select(F.count("*")).first()[0] == 0
