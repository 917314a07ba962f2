"""Batch jobs over the raw comment topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.operators import messages as M
from quill.operators.clean import clean_comments
from quill.operators.repairs import publish_repaired, repaired_letters
from quill.session import scratch_path
from quill.sources.tables import newest_version, read_table, version_path
from quill.sources.versions import VersionedTables
from quill.streaming.pipelines import clean_and_route


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_messages")


def split_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Raw messages that cannot be processed, with the first reason."""
    return M.dead_letters(_raw(spark, root)).select(
        "partition", "offset", "timestamp", "key", "value", "reason")


def clean_compat(spark: SparkSession, root: str) -> DataFrame:
    """The first cleaner as written, quirks included, for parity checks."""
    decoded = M.decode_compat(_raw(spark, root))
    return clean_comments(decoded, compat=True).select(
        "comment_id", "user_id", "text", "language", "created_at", "task_type")


def decode_versioned(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages of every known version, widened to the newest schema."""
    valid = M.valid_messages(_raw(spark, root))
    return M.decode_events(valid, newest=True, keep=[
        "partition", "offset", F.col("schema_version").cast("int").alias("schema_version")])


def propagate_trace(spark: SparkSession, root: str) -> DataFrame:
    """A trace id for every raw message: its header, or one derived from content."""
    return M.trace_ids(_raw(spark, root)).select("partition", "offset", "trace_id", "derived")


def dead_letter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hourly dead letters by reason."""
    dead = M.dead_letters(_raw(spark, root))
    return dead.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"), "reason").agg(
        F.count(F.lit(1)).alias("dead"), F.countDistinct("key").alias("distinct_keys"))


def schema_version_mix(spark: SparkSession, root: str) -> DataFrame:
    """Daily messages, distinct keys and valid messages per schema version."""
    v = M.with_validation(_raw(spark, root))
    return v.groupBy(F.to_date("timestamp").alias("day"), "schema_version").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("key").alias("distinct_keys"),
        F.count_if(F.col("reason").isNull()).alias("valid"))


def topic_partition_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per-partition volume, offsets, distinct keys and share of the topic."""
    raw = _raw(spark, root)
    total = raw.select(F.count(F.lit(1))).scalar()
    return raw.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.countDistinct("key").alias("distinct_keys"),
    ).withColumn("share", F.col("messages") / total)


def extraction_audit(spark: SparkSession, root: str) -> DataFrame:
    """Comments never published or published more than once since the topic
    begins, and published comment ids with no comment at all."""
    raw = _raw(spark, root)
    start = raw.select(F.min("timestamp")).scalar()
    comments = read_table(spark, root, "comments").select(
        F.col("id").alias("comment_id"), "created_at", (F.col("created_at") >= start).alias("in_window"))
    valid = M.valid_messages(raw).dropDuplicates(["partition", "offset"])
    per_id = M.decode_events(valid).groupBy("comment_id").agg(F.count(F.lit(1)).alias("messages"))
    # One outer join answers both questions: windowed comments without
    # exactly one message, and message ids without a comment.
    both = comments.join(per_id, "comment_id", "full_outer")
    messages = F.coalesce(F.col("messages"), F.lit(0))
    status = (F.when(F.col("created_at").isNull(), F.lit("orphan"))
              .when(messages == 0, F.lit("missing"))
              .when(messages > 1, F.lit("duplicated")))
    flagged = (F.col("created_at").isNull()) | (F.coalesce(F.col("in_window"), F.lit(False)) & (messages != 1))
    return both.filter(flagged).select("comment_id", "created_at", messages.alias("messages"),
                                       status.alias("status"))


# Publish-time range and model version of the replay job.
REPLAY_START = "2026-02-20 00:00:00"
REPLAY_END = "2026-02-21 00:00:00"
REPLAY_VERSION = "v1.0.1"


def dead_letter_replay(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Dead letters after the latest repair that producers sent, with the
    reason that still holds.  Those that now pass are published to the raw topic
    in ``store``; a further run there publishes only what is new."""
    tables = VersionedTables(spark, store or scratch_path(spark, "replayed-letters"))
    letters = repaired_letters(_raw(spark, root), read_table(spark, root, "dead_letter_fixes")).persist()
    publish_repaired(tables, letters)
    return letters.select("topic", "partition", "offset", "value", "reason")
