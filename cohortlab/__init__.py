"""Product analytics and experimentation on Spark.

Builds activation funnels, cohort retention, lifecycle segments, monthly KPIs,
engagement metrics, retention diagnostics and A/B test readouts from the raw
exports of a rewards app (users, app events, transactions, reward ledger,
campaigns and experiment assignments).

Layout:

* ``sources``   -- declared schemas, raw table readers, warehouse writers.
* ``functions`` -- column expressions shared by operators (rates, rounding,
  normal distribution) and driver-side constants for test planning.
* ``operators`` -- pure ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- jobs of ``(spark, source_dir)`` that read the raw tables and
  compose operators into one logical plan per result.
* ``streaming`` -- Structured Streaming ingestion and incremental rollups.
"""

__version__ = "0.3.0"
