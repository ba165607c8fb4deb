"""Read-only reports on readings, sensors, labels and congestion.

Each module defines DataFrame transformations, followed by named jobs that take ``(spark, data_dir)`` and apply
them to the tables in a data directory.
"""
