"""The command line lists every named query and runs one."""

from __future__ import annotations

import os

from sluice.__main__ import main


def test_runs_a_query(spark, capsys, tmp_path):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "out")
    assert main(["line_count", d, "--write", out, "--show", "5"]) == 0
    assert spark.read.parquet(out).first().n_lines > 0
    assert "n_lines" in capsys.readouterr().out
