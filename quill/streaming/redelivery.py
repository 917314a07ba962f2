"""Dropping redelivered messages from a stream, however late and in whatever
order messages come.

Each batch stores a decision for each of its messages: kept or dropped.  A late
message can change decisions on later copies of the same message, so these are
made anew and stored again; the newest decision counts.  Messages older than
the delay before a batch can't matter to it, so only decisions since then are
read, an hour or so while messages arrive in time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.sources.tables import path_exists
from quill.streaming.pipelines import run_query

POSITION = ["partition", "offset"]
COPY = ["key_hash", "value_hash"]  # messages that are equal in both are copies
SCHEMA = ("partition int, offset long, timestamp timestamp, key binary, key_hash string, value_hash string, kept boolean")


def messages_with_hashes(raw: DataFrame) -> DataFrame:
    return raw.select(*POSITION, "timestamp", "key",
                      *[F.coalesce(F.sha2(F.col(c), 256), F.lit("")).alias(f"{c}_hash") for c in ("key", "value")])


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """One row per message: the decision of the newest batch that made one."""
    rest = [c for c in decisions.columns if c not in (*POSITION, "batch_id")]
    return decisions.groupBy(*POSITION).agg(F.max_by(F.struct(*rest), "batch_id").alias("d")).select(*POSITION, "d.*")


def _decide(delay: pd.Timedelta):
    """Goes through copies in order of time.  Decisions before the first new
    copy stand; from there on a copy is kept if the last kept one is at least
    ``delay`` older.  Gives new and changed decisions."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        copy, last, open_ = None, None, False
        for frame in frames:
            kept = []
            for key, value, time, known in zip(frame["key_hash"], frame["value_hash"], frame["timestamp"], frame["kept"]):
                if (key, value) != copy:
                    copy, last, open_ = (key, value), None, False
                open_ = open_ or known is None
                keep = (last is None or time - last >= delay) if open_ else known
                last = time if keep else last
                kept.append(keep)
            changed = [new != old for new, old in zip(kept, frame["kept"])]
            yield frame.assign(kept=kept)[changed]

    return run


def decide_batch(batch: DataFrame, known: DataFrame | None, delay: str) -> DataFrame:
    """Decisions on the messages of a batch, and those of ``known`` that change."""
    new = messages_with_hashes(batch).dropDuplicates(POSITION).withColumn("kept", F.lit(None).cast("boolean"))
    rows = new
    if known is not None:
        oldest = new.agg(F.min("timestamp")).first()[0]
        recent = latest_decisions(known.where(F.col("timestamp") >= F.lit(oldest) - F.expr(f"INTERVAL {delay}")))
        new = new.join(recent.select(*POSITION), POSITION, "left_anti")
        rows = new.unionByName(recent.join(new.select(*COPY).distinct(), COPY, "left_semi"))
    ordered = rows.repartition(*COPY).sortWithinPartitions(*COPY, "timestamp", *POSITION)
    return ordered.select(*[c.split()[0] for c in SCHEMA.split(", ")]).mapInPandas(_decide(pd.Timedelta(delay)), SCHEMA)


def dedup_stream(raw: DataFrame, sink: str, checkpoint: str, delay: str = "1 hour", available_now: bool = True):
    """Streams decisions on raw messages to ``sink``.  ``kept_messages`` reads
    what is left.  A replayed batch replaces its own decisions."""
    spark = raw.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        known = None
        if path_exists(spark, sink, with_data=True):
            stored = spark.read.schema(SCHEMA + ", batch_id long").parquet(sink)
            known = stored.where(F.col("batch_id") < batch_id)
        decide_batch(batch, known, delay).write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))

    return run_query(raw.writeStream.foreachBatch(process), checkpoint, available_now)


def kept_messages(spark, sink: str) -> DataFrame:
    """Messages without their redeliveries: partition, offset, timestamp, key."""
    decisions = spark.read.schema(SCHEMA + ", batch_id long").parquet(sink)
    return latest_decisions(decisions).where("kept").select(*POSITION, "timestamp", "key")
