"""Runnable jobs, one per report or table, each taking ``(spark, source_dir)``.

``source_dir`` holds the raw tables as ``<entity>.parquet``.  Jobs that publish
tables write them under the session's warehouse (see
:func:`touchline.sources.tables.warehouse_for`) and return the table as written.
"""
