"""Column expressions used by the jobs: line parsing, event rendering, tokenising and
time arithmetic. All are built-in Spark expressions, so they run inside generated code."""
