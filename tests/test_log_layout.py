"""Log tables are laid out so that reads leave out the files they don't need."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.operators import sequenced as ops


@pytest.fixture(autouse=True)
def small_files(spark):
    """Without this, a log as small as these ends up in one file."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _log(spark, folder):
    rows = spark.range(1, 20_001).select(
        F.when(F.col("id") % 4 == 0, F.lit("small")).otherwise(F.lit("hot")).alias("log_id"), F.col("id").alias("idx"),
        F.col("id").cast("string").cast("binary").alias("data"))
    return ops.write_log(rows, folder), rows


def test_a_log_is_written_in_ranges_that_do_not_overlap(spark, tmp_path):
    log, rows = _log(spark, str(tmp_path / "log"))
    assert log.exceptAll(rows).isEmpty() and rows.exceptAll(log).isEmpty()
    place = F.struct("log_id", "idx")
    files = log.groupBy(F.col("_metadata.file_path")).agg(F.min(place).alias("low"), F.max(place).alias("high")).orderBy("low").collect()
    assert len(files) > 4
    assert all(a.high < b.low for a, b in zip(files, files[1:], strict=False))
    assert sum(f.low.log_id == "hot" for f in files) > 2


def test_a_point_read_hands_its_bounds_to_the_scan(spark, tmp_path, capsys):
    log, _ = _log(spark, str(tmp_path / "log"))
    wanted = spark.createDataFrame([("hot", 9001), ("hot", 9002), ("hot", None)], "log_id string, idx long")
    found = ops.requested_records(log, wanted)
    found.explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
    assert all(part in pushed for part in ("GreaterThanOrEqual(idx,9001)", "LessThanOrEqual(idx,9002)", "(log_id,hot)"))
    assert sorted((r.idx, bytes(r.data)) for r in found.collect()) == [(9001, b"9001"), (9002, b"9002")]
    assert ops.requested_records(log, wanted.limit(0)).isEmpty()
