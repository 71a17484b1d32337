"""Run a named query over a folder of tables.

    python -m sluice list
    python -m sluice QUERY TABLES_DIR [--show N] [--write PATH] [--master local[8]]

Queries are the public functions of ``sluice.plans`` modules that take
``(spark, tables_dir)`` and nothing else that is required.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sluice.plans import keyed, logs, messages, segments, streams, text
from sluice.session import build_session, ensure_scratch_root

MODULES = (text, messages, keyed, logs, segments, streams)


def available() -> dict:
    """Query name -> function, for every public plan function of ``(spark, tables_dir, ...)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "tables_dir"] and rest_optional:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    queries = available()
    parser = argparse.ArgumentParser(prog="python -m sluice", description="Run a named query over a folder of tables.")
    parser.add_argument("query", help="query name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--write", help="write the result as Parquet to this folder")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    if args.query == "list":
        for name in sorted(queries):
            print(f"{name}: {(inspect.getdoc(queries[name]) or '').splitlines()[0]}")
        return 0
    if args.query not in queries or not args.tables_dir:
        parser.error(f"unknown query {args.query!r} or missing TABLES_DIR; try 'list'")
    spark = build_session(args.master)
    ensure_scratch_root(spark)
    result = queries[args.query](spark, args.tables_dir)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
