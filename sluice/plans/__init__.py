"""Named queries over a folder of input tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
Jobs that produce tables write them under a fresh folder of the shared
scratch area and return what they wrote.  SQL constants beside a query state
the same result in plain SQL; the tests run them on DuckDB as an independent
check.
"""
