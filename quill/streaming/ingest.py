"""Raw comment messages to the results lake in one query.

Every batch is validated, cleaned, routed and scored in portions of bounded size;
what each step gives is published, and the lake is updated last, once for all
portions, as every update writes the day's partitions again.  As one query does it all, there is one
position to restart from: after a stop between any two writes the batch is done
again, which replaces its messages and leaves the lake as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.functions import text as T
from quill.operators import messages as M
from quill.operators.clean import clean_comments
from quill.operators.lake import upsert_lake
from quill.operators.score import MODEL_VERSION, predict
from quill.session import scratch_path
from quill.sources.versions import Table, VersionedTables
from quill.streaming.pipelines import CLEANED_FIELDS, RESULT_FIELDS, TASK_FIELDS, run_query
from quill.streaming.topics import BATCH_MESSAGES, BrokerTopics, FileTopics, in_portions

POSITION = ("timestamp", "partition", "offset")
SCORED = Table("scored", "comment_id long, model_version string, task_type string, sentiment double, toxicity double, "
               "embedding array<float>, processed_at timestamp, timestamp timestamp, partition int, offset long, "
               "dt date, language string", ("dt", "language"))


def dead_messages(validated: DataFrame) -> DataFrame:
    """Invalid messages as they came, with a header that says why."""
    reason = F.array(F.struct(F.lit("reason").alias("key"), F.col("reason").cast("binary").alias("value")))
    return validated.where("reason is not null").select("key", "value", F.concat(M.traced_headers(), reason).alias("headers"))


def score_portion(batch: DataFrame, batch_id: int, topics: FileTopics | BrokerTopics, scored: str,
                  model_version: str = MODEL_VERSION) -> None:
    """Publishes what each step gives, and adds the lake's rows to the folder ``scored``."""
    now = dt.datetime.now(dt.timezone.utc)
    validated = M.with_validation(M.trace_ids(batch)).persist()
    topics.publish("dead", dead_messages(validated), batch_id)
    decoded = M.decode_events(validated.where("reason is null"), keep=["trace_id", *POSITION])
    tasks = clean_comments(decoded, keep=["trace_id", *POSITION]).persist()
    topics.publish("cleaned", M.encode_messages(tasks, fields=CLEANED_FIELDS, trace_id="trace_id"), batch_id)
    topics.publish("tasks", M.encode_messages(tasks, fields=TASK_FIELDS, trace_id="trace_id"), batch_id)
    results = predict(tasks, model_version, processed_at=now, keep=("trace_id", "task_type", "language", *POSITION)).persist()
    topics.publish("results", M.encode_messages(results, fields=RESULT_FIELDS, timestamps=("processed_at",), trace_id="trace_id"),
                   batch_id)
    rows = results.withColumn("dt", F.to_date("processed_at")).withColumn("language", T.report_language_trimmed("language"))
    rows.select(*SCORED.names).write.mode("append").parquet(scored)
    for frame in (results, tasks, validated):
        frame.unpersist()


def ingest_stream(raw: DataFrame, topics: FileTopics | BrokerTopics, tables: VersionedTables, checkpoint: str,
                  most: int = BATCH_MESSAGES, available_now: bool = True):
    """Of several messages of a comment, the lake takes the one published last."""

    def process(batch: DataFrame, batch_id: int) -> None:
        scored = scratch_path(batch.sparkSession, "scored")
        in_portions(lambda portion, number: score_portion(portion, number, topics, scored), most)(batch, batch_id)
        upsert_lake(tables, batch.sparkSession.read.schema(SCORED.columns).parquet(scored), SCORED, POSITION)

    return run_query(raw.writeStream.foreachBatch(process), checkpoint, available_now)
