"""Kafka topics.  Needs Spark's Kafka connector on the classpath; the file
topics in ``quill.streaming.topics`` have the same columns and serve where
it is absent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
               max_offsets_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """A topic as a stream of (key, value, topic, partition, offset,
    timestamp, timestampType, headers), from ``starting`` ('latest',
    'earliest' or offsets JSON) when no checkpoint holds a position."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("subscribe", topic)
              .option("startingOffsets", starting).option("includeHeaders", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_kafka_range(spark: SparkSession, servers: str, topic: str, starting: str, ending: str) -> DataFrame:
    """A bounded batch read between two offset (or timestamp) positions, for
    replays."""
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting)
            .option("endingOffsets", ending).option("includeHeaders", "true").load())


def write_kafka(messages: DataFrame, servers: str, topic: str, checkpoint: str | None = None,
                options: dict | None = None):
    """Appends keyed messages (key, value, optional headers).  Equal keys go
    to the same partition; delivery is at least once, so consumers upsert or
    deduplicate."""
    if messages.isStreaming:
        w = (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
             .option("topic", topic).option("checkpointLocation", checkpoint))
    else:
        w = messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    return w.start() if messages.isStreaming else w.save()
