"""The streaming stages of the comment pipeline."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quill.operators import messages as M
from quill.operators.clean import clean_comments
from quill.operators.score import MODEL_VERSION, predict
from quill.streaming.topics import write_batch

CLEANED_FIELDS = ("comment_id", "user_id", "text", "language", "created_at")
TASK_FIELDS = CLEANED_FIELDS + ("task_type",)
RESULT_FIELDS = ("comment_id", "sentiment", "toxicity", "embedding", "processed_at", "model_version")


def run_query(writer, checkpoint: str, available_now: bool = True, query_name: str | None = None):
    w = writer.option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def clean_and_route(messages: DataFrame, compat: bool = False, keep=()):
    """(dead, cleaned, tasks) for raw messages, batch or streaming: dead
    letters with their reason, validated cleaned comments, and the same
    comments with a size route.  Message columns in ``keep`` are carried."""
    validated = M.with_validation(messages)
    dead = validated.filter(F.col("reason").isNotNull()).drop("payload")
    valid = validated.filter(F.col("reason").isNull())
    decoded = M.decode_events(valid, keep=["headers", *keep])
    tasks = clean_comments(decoded, compat=compat, keep=["headers", *keep])
    return dead, tasks.drop("task_type"), tasks


def clean_and_route_stream(raw: DataFrame, sink_root: str, checkpoint: str,
                           compat: bool = False, available_now: bool = True):
    """Streams raw messages into three topics under ``sink_root``: ``dead``
    (messages with a reason), ``cleaned`` (comments without the route) and
    ``tasks`` (comments with ``task_type``), both keyed by decimal
    comment_id.  One query writes all three from the same input batch, so
    they cannot diverge; the batch is cached once and each output is
    replaced, not appended, when a batch is replayed after a failure."""

    def process(batch: DataFrame, batch_id: int) -> None:
        # Parse each payload once: the validated batch feeds the dead-letter
        # output, and the cleaned tasks feed both comment outputs.
        validated = M.with_validation(M.trace_ids(batch)).persist()
        tasks = None
        try:
            dead = validated.filter(F.col("reason").isNotNull())
            dead.select("key", "value", M.traced_headers().alias("headers"), "partition", "offset",
                        F.col("timestamp").alias("published_at"), "trace_id", "reason") \
                .write.mode("overwrite").parquet(os.path.join(sink_root, "dead", f"batch_id={batch_id}"))
            valid = validated.filter(F.col("reason").isNull())
            decoded = M.decode_events(valid, keep=["trace_id"])
            tasks = clean_comments(decoded, compat=compat, keep=["trace_id"]).persist()
            write_batch(M.encode_messages(tasks.drop("task_type"), fields=CLEANED_FIELDS, trace_id="trace_id"),
                        os.path.join(sink_root, "cleaned"), batch_id)
            write_batch(M.encode_messages(tasks, fields=TASK_FIELDS, trace_id="trace_id"),
                        os.path.join(sink_root, "tasks"), batch_id)
        finally:
            if tasks is not None:
                tasks.unpersist()
            validated.unpersist()

    return run_query(raw.writeStream.foreachBatch(process), checkpoint, available_now)


# The two fields the scorer reads from a task message.
TASK_SCHEMA = StructType([StructField("comment_id", LongType()), StructField("text", StringType())])
CLEANED_SCHEMA = StructType([StructField("comment_id", LongType()), StructField("language", StringType()),
                             StructField("text", StringType())])


def decode_tasks(messages: DataFrame, keep=()) -> DataFrame:
    """Inference items (comment_id, text) from task messages, with the
    message's trace id when it has one.  Message columns in ``keep`` are carried."""
    parsed = F.from_json(F.col("value").cast("string"), TASK_SCHEMA)
    trace = M.header("headers", "trace_id") if "headers" in messages.columns else F.lit(None).cast("string")
    return messages.select(*keep, parsed.alias("t"), trace.alias("trace_id")).select(*keep, "t.*", "trace_id")


def score_stream(tasks: DataFrame, sink_root: str, checkpoint: str,
                 model_version: str = MODEL_VERSION, batch_size: int = 256,
                 available_now: bool = True):
    """Scores task messages and publishes one result per task to the
    ``results`` topic under ``sink_root``, keyed by decimal comment_id with
    ``processed_at`` as ISO text.  Each micro-batch gets one processing time;
    the embedding runs in Arrow batches of ``batch_size`` tasks, which never
    changes a score.  Tasks without an id or text go to the ``dead`` topic.
    Offsets are committed by the checkpoint only after the
    batch's results are written, and a failed write fails the batch."""
    arrow_batch = "spark.sql.execution.arrow.maxRecordsPerBatch"

    def process(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        previous = conf.get(arrow_batch)
        conf.set(arrow_batch, str(batch_size))
        try:
            now = dt.datetime.now(dt.timezone.utc)
            scorable = F.col("comment_id").isNotNull() & F.col("text").isNotNull()
            tasks = decode_tasks(batch, keep=["key", "value", "headers"] if "headers" in batch.columns else ["key", "value"])
            tasks.where(~scorable).drop("comment_id", "text").withColumn("reason", F.lit(M.MISSING_FIELD)) \
                .write.mode("overwrite").parquet(os.path.join(sink_root, "dead", f"batch_id={batch_id}"))
            results = predict(tasks.where(scorable), model_version, processed_at=now, keep=("trace_id",))
            write_batch(M.encode_messages(results, fields=RESULT_FIELDS, timestamps=("processed_at",),
                                          trace_id="trace_id"),
                        os.path.join(sink_root, "results"), batch_id)
        finally:
            conf.set(arrow_batch, previous)

    return run_query(tasks.writeStream.foreachBatch(process), checkpoint, available_now)


def decode_results(messages: DataFrame) -> DataFrame:
    """Result rows from result messages (``processed_at`` back to a timestamp)."""
    schema = ("comment_id bigint, sentiment double, toxicity double, embedding array<float>, "
              "processed_at string, model_version string")
    parsed = F.from_json(F.col("value").cast("string"), schema)
    return messages.select(parsed.alias("r")).select(
        "r.comment_id", "r.sentiment", "r.toxicity", "r.embedding", "r.model_version",
        F.to_timestamp("r.processed_at").alias("processed_at"))


def summarize_cleaned(messages: DataFrame) -> DataFrame:
    """Per cleaned-comment message: comment_id, language ('und' when absent)
    and text length in code points (0 when absent)."""
    parsed = F.from_json(F.col("value").cast("string"), CLEANED_SCHEMA)
    c = messages.select(parsed.alias("c"))
    return c.select(
        F.col("c.comment_id").alias("comment_id"),
        F.coalesce(F.col("c.language"), F.lit("und")).alias("language"),
        F.coalesce(F.length("c.text"), F.lit(0)).cast("int").alias("text_len"))


def monitor_stream(cleaned: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Live summary of the cleaned topic, appended to a Parquet sink."""
    out = summarize_cleaned(cleaned)
    return run_query(out.writeStream.format("parquet").option("path", sink), checkpoint, available_now)


def window_parts_stream(rows: DataFrame, width: str, by, parts: dict, sink: str, checkpoint: str,
                        available_now: bool = True):
    """Streams tumbling windows of the publish ``timestamp``, aligned to the
    epoch and grouped further by ``by``.

    Each micro-batch writes its own part of every window it has rows for, by
    the aggregates in ``parts``, which must add up (counts and sums).  So a row
    counts however late it comes, no state is held, and a replayed batch
    replaces its own parts."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(F.window("timestamp", width).alias("w"), *by).agg(
            *[part.alias(name) for name, part in parts.items()], F.max("timestamp").alias("newest")) \
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *by, *parts, "newest") \
            .write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))

    return run_query(rows.writeStream.foreachBatch(process), checkpoint, available_now)


def merge_windows(parts: DataFrame, by, names, watermark: str | None = None) -> DataFrame:
    """One row per window and group from the parts that the batches wrote.
    While the stream runs, ``watermark`` holds back the windows that end after
    the newest publish time less this delay; at the end of the input all are
    complete."""
    if watermark:
        newest = parts.select(F.max("newest")).scalar()
        parts = parts.where(F.col("window_end") <= newest - F.expr(f"INTERVAL {watermark}"))
    return parts.groupBy("window_start", *by).agg(*[F.sum(name).alias(name) for name in names])
