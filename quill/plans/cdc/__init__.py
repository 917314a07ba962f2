"""Jobs over the change feed of the comments table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.functions import events
from quill.operators import cdc
from quill.session import scratch_path
from quill.sources.tables import read_table, stream_table
from quill.sources.versions import VersionedTables
from quill.streaming import changes
from quill.streaming.pipelines import run_query
from quill.streaming.topics import TOPIC_PARTITIONS

EVENT_FIELDS = ("comment_id", "user_id", "text", "language", "created_at", "metadata")


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_events")


def publish_changes(batch: DataFrame, topic_root: str, batch_id: int) -> None:
    """Writes one batch of change events keyed by comment id, clustered so
    that the changes of one comment sit together in lsn order; a replayed
    batch replaces its own folder."""
    msgs = batch.select(
        F.col("comment_id").cast("string").cast("binary").alias("key"),
        events.event_json(*EVENT_FIELDS).cast("binary").alias("value"),
        "lsn", "op", *EVENT_FIELDS)
    msgs.repartition(TOPIC_PARTITIONS, "key").sortWithinPartitions("key", "lsn") \
        .write.mode("overwrite").parquet(os.path.join(topic_root, f"batch_id={batch_id}"))


def append_ingest_stream(feed: DataFrame, topic_root: str, checkpoint: str,
                         redelivery_window: str = "1 day", available_now: bool = True):
    """Starts the stream from a change feed to raw comment events published
    under ``topic_root``.  Redeliveries within ``redelivery_window`` of
    arrival are dropped by streaming state; the checkpoint makes a restart
    neither lose nor repeat output."""
    positioned = cdc.with_positions(feed).withWatermark("arrived_at", redelivery_window)
    events_ = cdc.append_events(positioned)
    return run_query(events_.writeStream.foreachBatch(
        lambda batch, batch_id: publish_changes(batch, topic_root, batch_id)), checkpoint, available_now)


def cdc_append_ingest(spark: SparkSession, root: str, redelivery_window: str = "1 day") -> DataFrame:
    """Streams the change feed into raw comment events (one per create,
    snapshot read or update) keyed by comment id, with changes of one
    comment in lsn order."""
    base = scratch_path(spark, "cdc-append")
    topic = os.path.join(base, "raw")
    query = append_ingest_stream(stream_table(spark, root, "change_events"), topic,
                                 os.path.join(base, "checkpoint"), redelivery_window)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(topic).select("lsn", "op", *EVENT_FIELDS)


def _merged(spark: SparkSession, root: str, merge, store: str | None, max_files_per_trigger: int | None) -> VersionedTables:
    base = store or scratch_path(spark, "changes")
    tables = VersionedTables(spark, os.path.join(base, "tables"))
    feed = stream_table(spark, root, "change_events", max_files_per_trigger)
    query = changes.merge_stream(feed, merge, tables, os.path.join(base, "checkpoint"))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return tables


def cdc_snapshot_merge(spark: SparkSession, root: str, store: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The current comments table, kept by merging each batch of the change
    feed into a stored snapshot.  Deleted comments leave a marker there, so older
    changes that arrive late do no harm.  A further run with the same ``store``
    takes up where the last one ended."""
    tables = _merged(spark, root, changes.merge_snapshot, store, max_files_per_trigger)
    return cdc.current_rows(tables.read(changes.SNAPSHOT)).select(*cdc.SNAPSHOT_COLUMNS)


def change_feed_to_results(spark: SparkSession, root: str, store: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Model results in step with the comments table: new and edited comments
    are scored as their changes arrive, and results of deleted ones go."""
    return changes.live_results(_merged(spark, root, changes.merge_results, store, max_files_per_trigger))


def cdc_op_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly changes and redelivered envelopes per operation type."""
    return cdc.op_counts(_feed(spark, root))


def cdc_replication_lag(spark: SparkSession, root: str) -> DataFrame:
    """Daily distribution of the delay from commit to first arrival."""
    return cdc.replication_lag(_feed(spark, root))
