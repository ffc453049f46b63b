"""Ready-to-run jobs over a folder of feed tables: each takes ``(spark, folder)`` and
returns the result DataFrame. Reference SQL beside a job states the same result for
DuckDB and is used by the tests."""
