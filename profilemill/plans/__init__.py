"""Predefined queries over a directory of Parquet tables.

Each public function takes `(spark, data_dir)` and returns a DataFrame. Queries write any topics,
tables and models to a new work folder, so `data_dir` is never modified. The `*_sql` modules
contain equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
