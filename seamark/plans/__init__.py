"""Batch jobs.

Each module defines jobs, which take DataFrames or paths, and queries with the signature ``(spark, data_dir)``, which
run a job on a directory of tables and return its result. Queries that write output use a new run directory.
"""
