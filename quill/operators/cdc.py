"""The change feed of the comments table: envelopes with op, before, after
and source position (lsn)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.functions import events
from quill.functions import text as T
from quill.operators.ordered import exact_percentiles

APPEND_OPS = ("c", "r", "u")
SNAPSHOT_COLUMNS = ("id", "user_id", "text", "created_at", "language", "metadata", "lsn", "op")


def distinct_changes(feed: DataFrame) -> DataFrame:
    """One row per change (source.lsn): redelivered envelopes collapse.  On a
    stream, pass a watermarked feed; state then lives as long as the
    watermark delay."""
    if feed.isStreaming:
        return feed.dropDuplicatesWithinWatermark(["lsn"])
    return feed.dropDuplicates(["lsn"])


def with_positions(feed: DataFrame) -> DataFrame:
    """Adds ``lsn``, commit time ``committed_at`` and arrival time
    ``arrived_at`` as top-level columns."""
    return feed.withColumn("lsn", F.col("source.lsn")) \
        .withColumn("committed_at", F.timestamp_millis(F.col("source.ts_ms"))) \
        .withColumn("arrived_at", F.timestamp_millis(F.col("ts_ms")))


def append_events(feed: DataFrame) -> DataFrame:
    """Raw comment events for the raw topic, one per create, snapshot read or
    update: the after-image with the extractor's defaults, plus op and lsn.
    Deletes give nothing."""
    positioned = feed if "lsn" in feed.columns else with_positions(feed)
    changes = distinct_changes(positioned).filter(F.col("op").isin(*APPEND_OPS))
    a = "after."
    return changes.select(
        "lsn", "op",
        F.col(a + "id").alias("comment_id"), F.col(a + "user_id").alias("user_id"),
        F.coalesce(F.col(a + "text"), F.lit("")).alias("text"),
        T.event_language(F.col(a + "language")).alias("language"),
        events.iso_timestamp(F.col(a + "created_at")).alias("created_at"),
        events.metadata_object(F.col(a + "metadata")).alias("metadata"),
        *(["arrived_at"] if feed.isStreaming else []))


def latest_changes(feed: DataFrame) -> DataFrame:
    """Per comment, the change with the greatest lsn (arrival order does not
    matter), as snapshot rows; deletes are kept as tombstones (op 'd') so a
    replayed older change cannot resurrect a row."""
    rows = with_positions(feed).select(
        F.col("key_id").alias("id"),
        F.struct(
            F.col("after.user_id").alias("user_id"), F.col("after.text").alias("text"),
            F.col("after.created_at").alias("created_at"), F.col("after.language").alias("language"),
            F.col("after.metadata").alias("metadata"), F.col("lsn"), F.col("op"),
        ).alias("change"), "lsn", (-F.col("ts_ms")).alias("_early"))
    return _pick_latest(rows)


def _completeness(change: str = "change"):
    fields = ("user_id", "text", "created_at", "language", "metadata")
    return sum(F.col(f"{change}.{f}").isNotNull().cast("int") for f in fields)


def _pick_latest(rows: DataFrame) -> DataFrame:
    """Greatest lsn per id; copies of one change that differ (a damaged
    redelivery) resolve to the most complete image, then the first to arrive."""
    early = F.col("_early") if "_early" in rows.columns else F.lit(0)
    order = F.struct(F.col("lsn"), _completeness().alias("_full"), early.alias("_early"))
    latest = rows.groupBy("id").agg(F.max_by("change", order).alias("c"))
    return latest.select("id", "c.user_id", "c.text", "c.created_at", "c.language",
                         "c.metadata", "c.lsn", "c.op")


def merge_snapshot(snapshot: DataFrame | None, feed: DataFrame) -> DataFrame:
    """Applies a batch of changes to a snapshot table (with tombstones): per
    id the greatest lsn wins, so applying a batch twice, or batches in any
    order, gives the same table."""
    incoming = latest_changes(feed)
    if snapshot is None:
        return incoming
    both = snapshot.unionByName(incoming)
    rows = both.select("id", F.struct(*[c for c in SNAPSHOT_COLUMNS if c != "id"]).alias("change"), "lsn")
    return _pick_latest(rows)


def current_rows(snapshot: DataFrame) -> DataFrame:
    """The live table: the snapshot without tombstones."""
    return snapshot.filter(F.col("op") != "d")


def op_counts(feed: DataFrame) -> DataFrame:
    """Per commit hour and op: distinct changes, deliveries and redeliveries."""
    rows = with_positions(feed)
    return rows.groupBy(F.date_trunc("hour", "committed_at").alias("hour_start"), "op").agg(
        F.countDistinct("lsn").alias("changes"), F.count(F.lit(1)).alias("deliveries"),
    ).withColumn("redelivered", F.col("deliveries") - F.col("changes"))


def replication_lag(feed: DataFrame) -> DataFrame:
    """Per commit day: changes and exact p50, p95 and maximum of the delay
    from commit to first arrival, in seconds.  Percentiles come from a
    distributed ranking, so a busy day is not gathered in one task."""
    first = feed.groupBy(F.col("source.lsn").alias("lsn")).agg(
        F.min("ts_ms").alias("first_ms"), F.min("source.ts_ms").alias("commit_ms"))
    lag = first.select(
        F.to_date(F.timestamp_millis("commit_ms")).alias("day"),
        ((F.col("first_ms") - F.col("commit_ms")) / F.lit(1000.0)).alias("lag_s"))
    q = exact_percentiles(lag, ["day"], "lag_s", [0.5, 0.95])
    top = lag.groupBy("day").agg(F.max("lag_s").alias("max_s"))
    return q.join(top, "day").select("day", F.col("n").alias("changes"), F.col("p0").alias("p50_s"),
                                     F.col("p1").alias("p95_s"), "max_s")
