"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Tables are read as ``<folder>/<name>.parquet``. Jobs that write (stages, the
serving table, streams, CSV) work in a private folder under the session's
checkpoint directory and return what they wrote, read back.
"""
