"""Message topics: folders of Parquet files, or topics of a message broker."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.operators.ordered import with_global_index
from quill.session import scratch_path
from quill.sources.kafka import read_kafka, write_kafka
from quill.sources.tables import path_exists, spread

TOPIC_PARTITIONS = 8  # numbers that keys are dealt to; the writing tasks follow the data
BATCH_MESSAGES = 500_000
PORTIONS = 1_000_000  # room for the portions of a batch in its number


def write_batch(messages: DataFrame, topic_root: str, batch_id: int,
                partitions: int = TOPIC_PARTITIONS) -> None:
    """Writes one batch of keyed messages (``key``, ``value`` and optional
    ``headers``) to ``<topic_root>/batch_id=<batch_id>``, replacing what an
    earlier attempt of the same batch wrote.  ``partition`` is a hash of the
    key, and equal keys share a file."""
    cols = ["key", "value"] + (["headers"] if "headers" in messages.columns else [])
    out = messages.select(*cols).withColumn(
        "partition", F.pmod(F.hash("key"), F.lit(partitions)).cast("int")
    ).withColumn("timestamp", F.current_timestamp())
    out.repartition("key").write.mode("overwrite").parquet(os.path.join(topic_root, f"batch_id={batch_id}"))


def read_topic(spark: SparkSession, topic_root: str) -> DataFrame:
    """Batch read of a written topic (with its ``batch_id``)."""
    return spark.read.parquet(topic_root)


def stream_topic(spark: SparkSession, topic_root: str, schema=None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A written topic as a streaming source, from its earliest file."""
    schema = schema or spark.read.parquet(topic_root).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(topic_root)


def from_position(stream: DataFrame, topic: DataFrame, start: str, saved: str) -> DataFrame:
    """A stream over a file topic from its ``earliest`` message, or only what
    comes after the ``latest`` one.  Where that was is saved in the folder
    ``saved`` the first time, so a restart goes on from there and not from a
    newer end of the topic.  ``topic`` is the same topic as a table."""
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be earliest or latest, not {start}")
    spark = stream.sparkSession
    if not path_exists(spark, saved, with_data=True):
        ends = topic.groupBy("partition").agg(F.max("offset").alias("offset"))
        (ends if start == "latest" else ends.limit(0)).write.mode("overwrite").parquet(saved)
    passed = spark.read.schema("partition int, offset long").parquet(saved).collect()  # one row a partition
    if not passed:
        return stream
    last = F.create_map(*[F.lit(x) for r in passed for x in (r.partition, r.offset)])
    return stream.where(F.col("offset") > F.coalesce(F.try_element_at(last, F.col("partition")), F.lit(-1)))


def in_portions(process: Callable[[DataFrame, int], None], most: int = BATCH_MESSAGES) -> Callable[[DataFrame, int], None]:
    """Wraps a batch function so that it never gets more than ``most`` messages
    at once, however many a file holds.  Portions follow publish time, and their
    numbers are the same when a batch is replayed."""

    def run(batch: DataFrame, batch_id: int) -> None:
        portions = -(-batch.count() // most)
        if portions < 2:
            return process(batch, batch_id * PORTIONS)
        spark, folder = batch.sparkSession, scratch_path(batch.sparkSession, "portions")
        numbered = with_global_index(batch, ["timestamp", "partition", "offset"], "_at")
        # In folders of their own, so that each portion only reads its own messages.
        numbered.withColumn("_portion", F.floor(F.col("_at") / most)).drop("_at").write.partitionBy("_portion").parquet(folder)
        for i in range(portions):
            portion = spark.read.schema(batch.schema).parquet(os.path.join(folder, f"_portion={i}"))
            process(spread(portion), batch_id * PORTIONS + i)

    return run


class FileTopics:
    """Topics as folders under ``root``."""

    def __init__(self, root: str):
        self.root = root

    def publish(self, name: str, messages: DataFrame, batch_id: int) -> None:
        write_batch(messages, os.path.join(self.root, name), batch_id)


class BrokerTopics:
    """Topics of a message broker, their names after ``prefix``."""

    def __init__(self, servers: str, prefix: str = ""):
        self.servers = servers
        self.prefix = prefix

    def publish(self, name: str, messages: DataFrame, batch_id: int) -> None:
        """Delivers at least once: a replayed batch is published again."""
        write_kafka(messages, self.servers, self.prefix + name)

    def stream(self, spark: SparkSession, name: str, start: str = "latest", most: int = BATCH_MESSAGES) -> DataFrame:
        return read_kafka(spark, self.servers, self.prefix + name, start, most)


def open_topics(where: str) -> FileTopics | BrokerTopics:
    """Topics by one setting: a folder, or ``kafka://host:port/prefix``."""
    if where.startswith("kafka://"):
        servers, _, prefix = where.removeprefix("kafka://").partition("/")
        return BrokerTopics(servers, prefix)
    return FileTopics(where)
