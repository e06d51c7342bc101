"""The analyses, one module per domain.

Each module offers DataFrame-to-DataFrame functions for the analyses and a
``*_job(spark, base_dir)`` per analysis that reads the tables it needs from a
folder of Parquet tables.  SQL constants ending in ``_SQL`` state the same
result in portable SQL over tables registered under their own names; the test
suite runs them in DuckDB as an independent check.
"""
