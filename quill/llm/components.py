"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.session import ensure_checkpoint_dir


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Links every neighbour of ``a`` (column ``b``), and ``a`` itself, to the
    smallest of them.  The smallest comes from a partial aggregate and a join,
    so one node with very many neighbours is never gathered."""
    lowest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    joined = links.join(lowest, "a")
    return joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """From links (``a``, ``b``) of comparable ids, the smallest id that each
    linked id can reach: columns ``node`` and ``component``.

    Alternates between linking larger neighbours and smaller neighbours to the
    smallest one until every node hangs directly on its component's smallest
    id.  Links that repeat, point to themselves or hold nulls do no harm; no
    links give no rows.  Each pass is checkpointed to the shared folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = links.checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        spread = _toward_smallest(both)
        links = _toward_smallest(spread).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
