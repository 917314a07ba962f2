"""Embedding clusters and approximate neighbours against brute force."""

import os

import numpy as np
import pytest
from quill.sources import tables
from quill.sources.tables import read_table


def test_rows_of_one_row_group_do_not_stay_in_one_partition(spark, tmp_path):
    spark.range(2000).coalesce(1).write.parquet(str(tmp_path / "t"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500b")
    try:
        df = spark.read.parquet(str(tmp_path / "t"))
        assert df.rdd.getNumPartitions() > 4  # one of them has all rows
        sizes = tables.in_small_parts(df, 500).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sum(sizes) == 2000 and max(sizes) <= 510
