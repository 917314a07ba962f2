"""Bounded-memory frequency sketches."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _misra_gries(column: str, capacity: int):
    """Per-partition Misra-Gries summary with at most ``capacity`` counters.

    Each counter undercounts its key by at most n_p / (capacity + 1) for a
    partition of n_p rows; keys not held were seen at most that often.  Only
    the summary and one Arrow batch are in memory at a time."""

    def summarize(batches):
        keys = np.empty(0, dtype=np.int64)
        counts = np.empty(0, dtype=np.int64)
        for pdf in batches:
            vals = pdf[column].dropna().to_numpy(dtype=np.int64)
            if len(vals) == 0:
                continue
            k, c = np.unique(vals, return_counts=True)
            merged = pd.Series(np.concatenate([counts, c]), index=np.concatenate([keys, k]))
            merged = merged.groupby(level=0).sum()
            if len(merged) > capacity:
                # Subtract the (capacity+1)-th largest count from every counter.
                cut = np.partition(merged.to_numpy(), -(capacity + 1))[-(capacity + 1)]
                merged = merged[merged > cut] - cut
            keys = merged.index.to_numpy(dtype=np.int64)
            counts = merged.to_numpy(dtype=np.int64)
        yield pd.DataFrame({column: keys, "count": counts})

    return summarize


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01,
                  error: float = 0.001) -> DataFrame:
    """Keys holding more than ``share`` of all rows, with counts.

    Each task keeps a Misra-Gries summary of ``ceil(1 / error)`` counters over
    its partition; summaries merge by a grouped sum, whose total error is at
    most ``error * N``.  Keys whose merged estimate reaches
    ``(share - error) * N`` are candidates; there are at most
    ``1 / (share - error)`` of them, so their exact recount joins against a
    provably small broadcast side.  Reported counts are exact.
    """
    capacity = int(np.ceil(1.0 / error))
    keyed = df.select(F.col(column).cast("long").alias(column))
    summaries = keyed.mapInPandas(_misra_gries(column, capacity), f"{column} long, count long")
    total = df.select(F.count(F.lit(1))).scalar()
    merged = summaries.groupBy(column).agg(F.sum("count").alias("estimate"))
    candidates = merged.filter(F.col("estimate") >= F.lit(share - error) * total).select(column)
    exact = keyed.join(F.broadcast(candidates), column, "left_semi") \
        .groupBy(column).agg(F.count(F.lit(1)).alias("comments_est"))
    return exact.filter(F.col("comments_est") > F.lit(share) * total)
