"""Batch jobs, with one package per subject area.

In each package, the jobs take DataFrames and locations, ``queries`` binds them to a directory of
tables as functions of ``(spark, data_dir)``, and ``sql`` holds independent DuckDB reference queries
that the tests compare the results against.
"""
