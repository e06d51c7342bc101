"""Spark analytics for an online and in-store shop's growth data.

The package turns raw shop, advertising, web-event and credit-application
tables into the reports an analyst needs: channel comparisons, monthly
retention cohorts, advertising KPIs and rolling return on spend, nested
clickstream summaries, a rule-based application scorecard and dataset
profiling.  Every function takes and returns Spark DataFrames and is built
from native Spark expressions, so the work is planned by Catalyst and runs on
the executors.

Layout:

* ``sources``   -- typed readers for the tables, CSV exports and day shards.
* ``functions`` -- column expressions (date parsing, exact rounding, ratios).
* ``operators`` -- reusable table operators (first row per key, top-k,
  histograms, box statistics, correlation, profiling, partition upserts).
* ``plans``     -- the analyses, one module per domain, each with a
  ``*_job(spark, base_dir)`` entry that reads the tables itself.
* ``streaming`` -- the incremental daily web-activity job.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
