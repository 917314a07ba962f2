"""Streaming jobs give the same rows as a plain pass over the whole table."""

import os

import pandas as pd

from quill.plans import streams


def _greedy_dedup(raw: pd.DataFrame) -> set:
    kept = set()
    raw = raw.assign(k=raw["key"].map(lambda b: None if b is None else bytes(b)),
                     v=raw["value"].map(lambda b: None if b is None else bytes(b)))
    raw = raw.sort_values(["timestamp", "partition", "offset"], kind="mergesort")
    last = {}
    for row in raw.itertuples():
        g = (row.k, row.v)
        if g not in last or row.timestamp >= last[g] + pd.Timedelta(hours=1):
            last[g] = row.timestamp
            kept.add((row.partition, row.offset))
    return kept


def test_dedup_stream_matches_greedy_rule(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        got = streams.dedup_stream(spark, root).toPandas()
        raw = pd.read_parquet(os.path.join(root, "raw_messages.parquet"))
        expected = _greedy_dedup(raw)
        pairs = list(zip(got["partition"], got["offset"]))
        # Identical rows written twice share (partition, offset); each kept once.
        assert len(pairs) == len(set(pairs))
        assert set(pairs) == expected
