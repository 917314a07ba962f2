"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quill.session import scratch_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared checkpoint folder and reads it back.  Its
    lineage ends there, and joins know its real size."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
