"""sluice: text analytics, message ingestion, keyed state and sequenced logs on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can push filters and projections into the scans and
whole-stage code generation keeps the work inside the JVM.  ``sluice.plans``
binds the operators to a folder of Parquet tables and ``sluice.streaming``
runs the same operators as restartable Structured Streaming jobs.
"""

__version__ = "0.1.0"
