"""Windowed stream jobs over a topic that arrives as many files, one per
micro-batch, so the watermark advances between batches."""

import datetime as dt
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from quill.plans import streams
from quill.streaming import redelivery
from test_streams import _greedy_dedup


def _split_topic(src_root: str, dst_root: str, parts: int = 6, order: str = "timestamp") -> None:
    """Writes raw_messages as a folder of files, by default in publish-time order."""
    table = pq.read_table(os.path.join(src_root, "raw_messages.parquet")).sort_by(order)
    folder = os.path.join(dst_root, "raw_messages.parquet")
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.mark.parametrize("order", ["timestamp", "partition", "offset", [("timestamp", "descending")]])
def test_redeliveries_go_whatever_the_order_of_files(spark, sf001, tmp_path, order):
    root = str(tmp_path / "tables")
    os.makedirs(root)
    _split_topic(sf001, root, parts=8, order=order)
    got = streams.dedup_stream(spark, root, max_files_per_trigger=1).toPandas()
    pairs = list(zip(got["partition"], got["offset"]))
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == _greedy_dedup(pd.read_parquet(os.path.join(sf001, "raw_messages.parquet")))


def test_a_late_copy_changes_later_decisions(spark):
    """A chain of copies 40 minutes apart: each new first copy turns it over."""
    minute = [dt.datetime(2026, 2, 1) + dt.timedelta(minutes=m) for m in range(0, 400, 40)]
    rows = [(0, i, t, b"k", b"v") for i, t in enumerate(minute)] + [(1, i, t, None, None) for i, t in enumerate(minute)]
    for order in (rows, rows[::-1], rows[1::2] + rows[::2] + rows[:3]):
        known = None
        for batch_id, start in enumerate(range(0, len(order), 6)):
            batch = spark.createDataFrame(order[start:start + 6], "partition int, offset long, timestamp timestamp, key binary, value binary")
            made = [(*r, batch_id) for r in redelivery.decide_batch(batch, known, "1 hour").collect()]
            decisions = made if known is None else decisions + made
            known = spark.createDataFrame(decisions, redelivery.SCHEMA + ", batch_id long")
        kept = redelivery.latest_decisions(known).where("kept").select("partition", "offset").collect()
        assert sorted(map(tuple, kept)) == [(p, i) for p in (0, 1) for i in (0, 2, 4, 6, 8)]
