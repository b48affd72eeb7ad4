"""Named queries over a directory of Parquet tables.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job give it a scratch
directory for its outputs. Where a result can be expressed in SQL, the matching `*_sql` module provides a
DuckDB reference query, and the tests compare the two.
"""
