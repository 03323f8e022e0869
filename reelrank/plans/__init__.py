"""Batch jobs. Each takes ``(spark, data_dir)``, composes operators and returns its result.

Jobs that publish tables also take ``out_dir``, which defaults to a scratch directory.
Each ``*_sql`` module is a brute-force DuckDB SQL reference implementation of the corresponding
job module, which the tests use to verify the jobs' results.
"""
