"""Predefined jobs that run on a directory of Parquet tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take
``lake_root``; if it is omitted, they use a temporary lake in the cluster's checkpoint storage.
"""
