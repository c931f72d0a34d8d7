"""Jobs: the user sync, contract export and document load, their daily composition and reports.

Functions named ``*_job`` or taking ``(spark, tables, ...)`` read the input
tables from a folder of parquet tables and return a DataFrame; the other
functions are the DataFrame-level steps they are built from.
"""
