"""Helpers for streaming tests: stage a table as an ordered feed of files and restart jobs."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stage_in_order(df: DataFrame, order_col: str, folder: str, parts: int, whole: str | None = None) -> list[str]:
    """Write ``df`` as ``parts`` files in ``order_col`` order, with increasing modification times.

    With ``whole`` set, rows sharing that column's value stay in one file.
    Returns the file folders in order; feed them to a stream one by one.
    """
    key = whole or order_col
    cuts = sorted(r[0] for r in df.select(key).distinct().collect())
    bounds = [cuts[len(cuts) * i // parts] for i in range(parts)] + [None]
    out = []
    for i in range(parts):
        lo, hi = bounds[i], bounds[i + 1]
        part = df.where(F.col(key) >= lo) if hi is None else df.where((F.col(key) >= lo) & (F.col(key) < hi))
        path = os.path.join(folder, f"part-{i:04d}")
        part.coalesce(1).write.parquet(path)
        out.append(path)
    return out


def release(staged: list[str], feed: str, upto: int) -> None:
    """Move the first ``upto`` staged parts into the feed folder, oldest first."""
    os.makedirs(feed, exist_ok=True)
    now = time.time()
    for i, src in enumerate(staged[:upto]):
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                dst = os.path.join(feed, f"{i:04d}-{name}")
                if not os.path.exists(dst):
                    os.link(os.path.join(src, name), dst)
                    os.utime(dst, (now - 1000 + i, now - 1000 + i))
