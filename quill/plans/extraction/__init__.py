"""Extraction of the comments table: keyset paging, incremental runs and
backfill shards."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.operators import extract
from quill.session import scratch_path
from quill.sources.tables import path_exists, read_table


def _comments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "comments")


def page_through_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Every comment with its keyset page (of 1,000) and position, paging
    from the origin cursor."""
    keys = _comments(spark, root).select("id", "created_at")
    return extract.keyset_pages(keys, 1000).select(F.col("id").alias("comment_id"), "page", "position")


def late_commit_rows(spark: SparkSession, root: str) -> DataFrame:
    """Comments committed after newer rows with an older timestamp."""
    return extract.late_commits(_comments(spark, root), 600.0)


def backfill_shards(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publishes the comments table as raw events, one shard of a day and a
    range of ids at a time, and gives the shards with their row counts.  A
    further run with the same ``store`` only publishes unfinished shards."""
    comments = _comments(spark, root)
    extract.publish_shards(comments, os.path.join(store or scratch_path(spark, "backfill"), "raw"), 100_000)
    return extract.backfill_shards(comments, 100_000)


def incremental_extract(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Resumes the keyset extractor from its newest saved cursor and publishes
    every newer comment.  Topic and advanced cursor go to ``store``, from which
    the next run with that folder resumes; without one, each run starts from
    the table of cursors."""
    base = store or scratch_path(spark, "extract")
    cursors = os.path.join(base, "cursors")
    saves = read_table(spark, root, "extract_cursors")
    if path_exists(spark, cursors, with_data=True):
        saves = saves.unionByName(spark.read.parquet(cursors))
    return extract.incremental_extract(_comments(spark, root), saves, os.path.join(base, "raw"), cursors)
