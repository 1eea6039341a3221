"""Batch jobs.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take an
``output_dir``; without one they write to a new folder inside the shared checkpoint folder.

Each ``*_sql`` module implements the matching module's jobs in plain DuckDB SQL, which the tests
use as a reference.
"""
