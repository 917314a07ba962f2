"""Generators, JDBC, per-task model loading, and the physical plans the jobs
rely on at scale: pushed filters, pruned columns and partitions, no shuffle
where none is needed."""

import datetime as dt
import os

import pandas as pd

from quill.operators import extract
from quill.plans import comments
from quill.sources import generate
from quill.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_seed_comments(spark):
    now = dt.datetime(2026, 1, 1, 12, 0, 0)
    a = generate.seed_comments(spark, 500, now).toPandas()
    b = generate.seed_comments(spark, 500, now).toPandas()
    pd.testing.assert_frame_equal(a, b)
    assert list(a["id"]) == list(range(1, 501))
    assert a["user_id"].between(0, 100_000).all()
    assert (a["created_at"] <= pd.Timestamp(now)).all()
    assert (a["created_at"] > pd.Timestamp(now) - pd.Timedelta(hours=1)).all()
    assert (a["text"] == "Sample comment #" + a["id"].astype(str)).all()


def test_synthetic_events(spark):
    ev = generate.synthetic_events(spark.range(1, 101)).toPandas()
    assert ev["user_id"].between(1, 1_000_000).all()
    assert ev["text"].iloc[0] == "Synthetic comment number 1"
    assert (ev["language"] == "en").all()


def test_cursor_filter_reaches_parquet_scan(spark, sf001):
    df = extract.after_cursor(read_table(spark, sf001, "comments"), 1_770_000_000_000_000, 5)
    plan = _plan(df)
    assert "PushedFilters" in plan and "created_at" in plan.split("PushedFilters")[1]


def test_reports_read_only_needed_columns(spark, sf001):
    plan = _plan(comments.sentiment_by_language_route(spark, sf001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "metadata" not in schema and "user_id" not in schema
