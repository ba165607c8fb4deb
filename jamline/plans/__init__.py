"""Batch jobs that export training sets and maintain their inputs.

Each module defines functions on DataFrames and paths, followed by job entry points that take ``(spark, data_dir)``
and run them on the tables in that directory. Jobs that label readings accept ``settings``. Jobs that write output
accept a ``target`` path, which defaults to a new path in the shared directory.
"""
