"""Streaming jobs over the raw comment topic.

Each job runs its Structured Streaming query over the topic until the input
available at start is consumed (``Trigger.AvailableNow``), then returns what
the query published.  Sinks and checkpoints live in a fresh folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from quill.session import scratch_path
from quill.sources.tables import read_table, stream_table
from quill.sources.versions import VersionedTables
from quill.streaming import pipelines as P
from quill.streaming import redelivery
from quill.streaming.ingest import SCORED, ingest_stream
from quill.streaming.topics import BATCH_MESSAGES, BrokerTopics, from_position, open_topics, read_topic, stream_topic

TASK_COLUMNS = ("comment_id bigint, user_id bigint, text string, language string, "
                "created_at string, task_type string")


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _clean_topics(spark: SparkSession, root: str) -> str:
    base = scratch_path(spark, "clean-route")
    _await(P.clean_and_route_stream(stream_table(spark, root, "raw_messages"),
                                    os.path.join(base, "topics"), os.path.join(base, "checkpoint")))
    return os.path.join(base, "topics")


def clean_and_route_stream(spark: SparkSession, root: str) -> DataFrame:
    """Validated, normalized, size-routed comments published by the cleaning
    stream (dead letters and cleaned comments go to their own topics)."""
    topics = _clean_topics(spark, root)
    tasks = read_topic(spark, os.path.join(topics, "tasks"))
    return tasks.select(F.from_json(F.col("value").cast("string"), TASK_COLUMNS).alias("t")).select("t.*")


def monitor_cleaned_stream(spark: SparkSession, root: str) -> DataFrame:
    """Live id, language and text length of each cleaned comment."""
    topics = _clean_topics(spark, root)
    base = scratch_path(spark, "monitor")
    cleaned = stream_topic(spark, os.path.join(topics, "cleaned"))
    _await(P.monitor_stream(cleaned, os.path.join(base, "sink"), os.path.join(base, "checkpoint")))
    return spark.read.parquet(os.path.join(base, "sink"))


def score_stream(spark: SparkSession, root: str) -> DataFrame:
    """Results published by the scoring stream for every routed task."""
    topics = _clean_topics(spark, root)
    base = scratch_path(spark, "score")
    tasks = stream_topic(spark, os.path.join(topics, "tasks"))
    _await(P.score_stream(tasks, os.path.join(base, "topics"), os.path.join(base, "checkpoint")))
    return P.decode_results(read_topic(spark, os.path.join(base, "topics", "results"))).select(
        "comment_id", "sentiment", "toxicity", "embedding", "model_version", "processed_at")


def dedup_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw messages left after dropping redeliveries within one hour of publish
    time.  Late messages count, too, and correct earlier decisions."""
    base = scratch_path(spark, "dedup")
    sink = os.path.join(base, "sink")
    _await(redelivery.dedup_stream(stream_table(spark, root, "raw_messages", max_files_per_trigger), sink,
                                   os.path.join(base, "checkpoint")))
    return redelivery.kept_messages(spark, sink)


def topic_ingress_rate(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-minute messages, bytes and distinct keys of the raw topic, computed
    as a stream.  Live readers take the windows behind a 10-minute watermark;
    rows that come later still count."""
    base = scratch_path(spark, "ingress")
    sink = os.path.join(base, "sink")
    parts = {"messages": F.count("*"), "bytes": F.sum(F.coalesce(F.length("value"), F.lit(0)))}
    _await(P.window_parts_stream(stream_table(spark, root, "raw_messages", max_files_per_trigger), "1 minute", ["key"],
                                 parts, sink, os.path.join(base, "checkpoint")))
    per_key = P.merge_windows(spark.read.parquet(sink), ["key"], parts)
    return per_key.groupBy(F.col("window_start").alias("minute_start")).agg(
        F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes"), F.count("key").alias("distinct_keys"))


def merged_score_windows(parts: DataFrame, watermark: str | None = None) -> DataFrame:
    """Comments, mean scores and toxic comments per window and language."""
    merged = P.merge_windows(parts, ["language"], ["comments", "sentiment_sum", "toxicity_sum", "toxic"], watermark)
    return merged.select("window_start", "language", "comments",
                         (F.col("sentiment_sum") / F.col("comments")).alias("mean_sentiment"),
                         (F.col("toxicity_sum") / F.col("comments")).alias("mean_toxicity"), "toxic")


def raw_topic_to_lake(spark: SparkSession, root: str, store: str | None = None, start: str = "earliest",
                      topics: str | None = None, most: int = BATCH_MESSAGES,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Takes raw comment messages through validation, cleaning, routing and
    scoring into the results lake, with every topic in between published.

    A further run with the same ``store`` goes on where the last one ended.
    ``start`` holds for the first run.  ``topics`` is a folder or the address of
    a message broker, from whose raw topic the messages then come."""
    base = store or scratch_path(spark, "ingest")
    tables = VersionedTables(spark, os.path.join(base, "lake"))
    target = open_topics(topics or os.path.join(base, "topics"))
    if isinstance(target, BrokerTopics):
        raw = target.stream(spark, "raw", start, most)
    else:
        raw = from_position(stream_table(spark, root, "raw_messages", max_files_per_trigger),
                            read_table(spark, root, "raw_messages"), start, os.path.join(base, "start"))
    _await(ingest_stream(raw, target, tables, os.path.join(base, "checkpoint"), most))
    return tables.read(SCORED).select("comment_id", "model_version", "task_type", "sentiment", "toxicity", "embedding",
                                      "language", "processed_at", "dt")
