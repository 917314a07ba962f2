"""Backfill shards load independently; replays touch only their version."""

import os

from pyspark.sql import functions as F

from quill.operators import extract
from quill.plans import extraction
from quill.sources.tables import read_table


def test_shards_publish_independently(spark, sf001, tmp_path):
    comments = read_table(spark, sf001, "comments")
    topic = str(tmp_path / "raw")
    extract.publish_shards(comments, topic)
    published = spark.read.parquet(topic)
    assert published.count() == comments.count()
    assert published.select("key").distinct().count() == comments.count()
    shards = extract.backfill_shards(comments)
    one = shards.orderBy("day_start", "id_start").limit(1)
    before = {f: os.path.getmtime(f) for f in _files(topic)}
    extract.publish_shards(comments, topic, shards=one)
    after = {f: os.path.getmtime(f) for f in _files(topic)}
    changed = {f for f in set(before) | set(after) if before.get(f) != after.get(f)}
    day = one.select(F.date_format("day_start", "yyyy-MM-dd")).first()[0]
    start = one.select("id_start").first()[0]
    assert changed and all(f"shard_day={day}" in f and f"id_start={start}" in f for f in changed)
    assert spark.read.parquet(topic).count() == comments.count()


def _files(root):
    return [os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs if f.endswith(".parquet")]


def test_extractor_resumes_from_its_store(spark, sf001, tmp_path):
    store = str(tmp_path / "extract")
    assert extraction.incremental_extract(spark, sf001, store).count() > 0
    assert extraction.incremental_extract(spark, sf001, store).count() == 0
