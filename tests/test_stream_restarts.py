"""Restarting a stream on its checkpoint neither loses nor repeats output."""


from quill.plans import cdc as cdc_jobs
from quill.sources.tables import read_table, stream_table


def test_change_feed_ingest_restart(spark, sf001, tmp_path):
    topic, ckpt = str(tmp_path / "raw"), str(tmp_path / "ckpt")
    for _ in range(2):
        cdc_jobs.append_ingest_stream(stream_table(spark, sf001, "change_events"), topic, ckpt).awaitTermination()
    out = spark.read.parquet(topic)
    assert out.select("batch_id").distinct().count() == 1
    assert out.count() == out.select("lsn").distinct().count()
    feed = read_table(spark, sf001, "change_events")
    assert out.count() == feed.filter("op IN ('c', 'r', 'u')").select("source.lsn").distinct().count()
