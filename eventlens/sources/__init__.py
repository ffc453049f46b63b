"""Readers for the feeds the jobs consume: Parquet tables, text, CSV, LibSVM, topics
and catalog tables."""
