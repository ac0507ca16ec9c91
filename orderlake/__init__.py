"""orderlake: online-shop analytics on Apache Spark.

The library prices and totals orders in bulk, publishes store rows as keyed JSON
messages, replicates topic backlogs into validated tables (batch or Structured
Streaming, restart-safe), and builds monthly sales marts and reports.

Layout:

* ``schemas``     -- one definition per store table: columns, key, limits, topic.
* ``sources``     -- Parquet/JDBC store tables and topic sources (batch and stream).
* ``functions``   -- column expressions: calendar, JSON decode/encode.
* ``operators``   -- DataFrame -> DataFrame building blocks (joins, marts, checks).
* ``plans``       -- multi-step batch jobs (mart refresh, backlog merge, capture).
* ``streaming``   -- Structured Streaming jobs (replication, live marts, monitors).
* ``jobs``        -- one entry point per report, taking ``(spark, store_dir)``.
"""

__all__ = ["schemas", "session"]
