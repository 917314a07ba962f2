"""Laws the jobs promise: idempotence, order independence, resumability and
the error bounds of the approximate reports."""

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from compare import assert_same_rows
from quill.operators import cdc, extract
from quill.plans import comments, telemetry
from quill.sources.tables import read_table
from quill.streaming import pipelines as P
from quill.sources.tables import stream_table


def test_snapshot_merge_is_order_independent(spark, sf001):
    feed = read_table(spark, sf001, "change_events")
    whole = cdc.merge_snapshot(None, feed)
    early = feed.filter(F.col("ts_ms") % 2 == 0)
    late = feed.filter(F.col("ts_ms") % 2 == 1)
    split = cdc.merge_snapshot(cdc.merge_snapshot(None, late), early)
    again = cdc.merge_snapshot(whole, feed)
    cols = list(cdc.SNAPSHOT_COLUMNS)
    assert_same_rows(split.select(*cols).toPandas(), whole.select(*cols).toPandas())
    assert_same_rows(again.select(*cols).toPandas(), whole.select(*cols).toPandas())


def test_incremental_extract_resumes_with_nothing_left(spark, sf001, tmp_path):
    src = read_table(spark, sf001, "comments")
    saves = read_table(spark, sf001, "extract_cursors")
    topic, store = str(tmp_path / "raw"), str(tmp_path / "cursors")
    first = extract.incremental_extract(src, saves, topic, store)
    assert first.count() > 0
    second = extract.incremental_extract(src, spark.read.parquet(store), topic, store)
    assert second.count() == 0


def test_keyset_pages_cover_each_row_once(spark, odd):
    pages = extract.keyset_pages(read_table(spark, odd, "comments"), 7).toPandas()
    assert pages["id"].is_unique
    ordered = pages.sort_values(["created_at", "id"])
    assert list(ordered["page"]) == sorted(ordered["page"])
    assert (pages.groupby("page").size().iloc[:-1] == 7).all()


def test_clean_stream_restart_adds_nothing(spark, sf001, tmp_path):
    sink, ckpt = str(tmp_path / "topics"), str(tmp_path / "ckpt")
    for _ in range(2):
        q = P.clean_and_route_stream(stream_table(spark, sf001, "raw_messages"), sink, ckpt)
        q.awaitTermination()
    tasks = spark.read.parquet(os.path.join(sink, "tasks"))
    assert tasks.select("batch_id").distinct().count() == 1


def test_approx_distinct_users_within_five_percent(spark, sf001):
    got = comments.approx_distinct_users(spark, sf001).toPandas().set_index("day")
    src = pd.read_parquet(os.path.join(sf001, "comments.parquet"))
    exact = src.groupby(src["created_at"].dt.date)["user_id"].nunique()
    for day, n in exact.items():
        assert abs(got.loc[day, "users_est"] - n) <= 0.05 * n


def test_approx_latency_percentile_ranks(spark, sf001):
    got = telemetry.approx_latency_percentiles(spark, sf001).toPandas()
    t = pd.read_parquet(os.path.join(sf001, "telemetry.parquet")).drop_duplicates("batch_id")
    t = t[t["latency_ms"].notna()]
    t["hour_start"] = t["ts"].dt.floor("h").dt.tz_localize(None)
    t["model"] = t["model"].fillna("")
    for row in got.itertuples():
        vals = np.sort(t[(t.hour_start == row.hour_start) & (t.stage == row.stage) & (t.model == row.model)]["latency_ms"])
        n = len(vals)
        assert n == row.batches and vals.max() == row.max_ms
        for q, v in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            ranks = np.where(vals == v)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= max(1, 0.01 * n)


def test_trace_ids_reach_results(spark, sf001, tmp_path):
    from quill.operators.messages import header
    from quill.streaming.topics import stream_topic
    topics, ckpt = str(tmp_path / "topics"), str(tmp_path / "ckpt")
    P.clean_and_route_stream(stream_table(spark, sf001, "raw_messages"), topics, ckpt).awaitTermination()
    tasks = spark.read.parquet(os.path.join(topics, "tasks"))
    assert tasks.filter(header("headers", "trace_id").isNull()).count() == 0
    out = str(tmp_path / "scored")
    P.score_stream(stream_topic(spark, os.path.join(topics, "tasks")), out, str(tmp_path / "ck2")).awaitTermination()
    results = spark.read.parquet(os.path.join(out, "results"))
    assert results.count() == tasks.count()
    assert results.filter(header("headers", "trace_id").isNull()).count() == 0
    traced = set(r[0] for r in tasks.select(header("headers", "trace_id")).collect())
    assert set(r[0] for r in results.select(header("headers", "trace_id")).collect()) == traced
