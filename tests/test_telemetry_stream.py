"""A telemetry report run as a stream gives the batch result for every
window the watermark has closed."""



from compare import assert_same_rows
from quill.operators import telemetry as T
from quill.operators.clean import drop_blank_text
from quill.sources.tables import read_table, stream_table


def test_throughput_stream_matches_batch_for_closed_windows(spark, sf001, tmp_path):
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    q = T.throughput(stream_table(spark, sf001, "telemetry")).writeStream.format("parquet") \
        .option("path", sink).option("checkpointLocation", ckpt).outputMode("append") \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    streamed = spark.read.parquet(sink)
    batch = T.throughput(read_table(spark, sf001, "telemetry"))
    closed = batch.join(streamed.select("window_start").distinct(), "window_start", "left_semi")
    assert streamed.count() > 0
    cols = batch.columns
    assert_same_rows(streamed.select(*cols).toPandas(), closed.select(*cols).toPandas())


def test_drop_blank_text_modes(spark):
    df = spark.createDataFrame([(None,), ("",), ("   ",), ("\t\n",), ("a",)], "text string")
    assert drop_blank_text(df).count() == 1
    assert drop_blank_text(df, compat=True).count() == 2
