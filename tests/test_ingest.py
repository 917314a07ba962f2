"""The whole stream from the raw topic to the lake, and its parts."""

import os

import pyarrow.parquet as pq
import pytest
from quill.sources.tables import read_table
from quill.streaming.topics import BrokerTopics, from_position, in_portions, open_topics

SHOWN = ["comment_id", "model_version", "task_type", "language", "sentiment", "toxicity", "embedding"]


def test_start_at_the_end_of_a_topic_and_restart_there(spark, tmp_path):
    schema = "partition int, offset long"
    topic = spark.createDataFrame([(0, 5), (0, 6), (1, 2)], schema)
    newer = spark.createDataFrame([(0, 6), (0, 7), (1, 2), (1, 3), (2, 0)], schema)
    saved = str(tmp_path / "latest")
    assert from_position(topic, topic, "latest", saved).count() == 0
    # After a restart the saved position holds, not the new end.
    assert sorted(map(tuple, from_position(newer, newer, "latest", saved).collect())) == [(0, 7), (1, 3), (2, 0)]
    assert from_position(newer, newer, "earliest", str(tmp_path / "earliest")).count() == 5
    with pytest.raises(ValueError):
        from_position(newer, newer, "middle", saved)


def test_no_portion_exceeds_the_bound(spark):
    rows = [(i // 3, i % 2, i) for i in range(100)]
    batch = spark.createDataFrame(rows, "timestamp long, partition int, offset long")
    seen = []
    in_portions(lambda part, number: seen.append((number, [r.offset for r in part.collect()])), 30)(batch, 2)
    assert [len(part) for _, part in seen] == [30, 30, 30, 10]
    assert sorted(x for _, part in seen for x in part) == list(range(100))
    assert len({number for number, _ in seen}) == 4


def test_topics_are_chosen_by_one_setting():
    broker = open_topics("kafka://one:9092,two:9092/comments.")
    assert isinstance(broker, BrokerTopics) and (broker.servers, broker.prefix) == ("one:9092,two:9092", "comments.")
    assert open_topics("/data/topics").root == "/data/topics"
