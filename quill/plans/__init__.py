"""Runnable jobs.  Each job is a function ``(spark, root)`` that reads the
project's tables from the Parquet folder ``root`` and returns its result as a
DataFrame.  Jobs that publish or store data write under the session's shared
checkpoint folder and return what they wrote."""
