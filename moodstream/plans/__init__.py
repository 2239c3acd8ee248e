"""Predefined reports over a recording. Each takes `(spark, folder)` and returns a DataFrame.

Reports that use a stream or the store run the actual job to completion in a fresh workspace and read back
its output. Each module has a companion `_sql` module with an independent DuckDB reference implementation.
"""
