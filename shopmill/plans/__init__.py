"""Predefined jobs that read the shop tables from a directory, run operators and write the changes.

Every job is called as ``job(spark, data_dir, ...)`` and returns a DataFrame. ``data_dir`` holds
either ``<table>.parquet`` files or a store. A job that writes takes an ``out_dir``, where it
commits a new version and leaves its input unchanged. Jobs given the same ``out_dir`` build on
each other; without one, a job writes to a new directory under ``spark.checkpoint.dir``.

The ``sql`` directory contains a reference DuckDB query for each job with a deterministic result.
"""

from datetime import datetime

# Default business timestamp for jobs. It is fixed so that reruns are deterministic;
# the CLI passes the current time instead.
AS_OF = datetime(2025, 1, 1)
