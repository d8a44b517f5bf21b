"""Batch jobs and reports, one package per domain.

Each report consists of a DataFrame transformation and a ``(spark, data_dir)`` entry point that runs
it on a directory of Parquet datasets. A ``.sql`` file of the same name holds the DuckDB reference
query; the tests compare the two results.
"""
