"""Stored tables kept in step with the change feed of the comments table.

Each batch is merged into what is stored.  The change with the greatest log
position counts, and deleted comments leave a marker with theirs, so changes may
come late, in any order and more than once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quill.functions import text as T
from quill.operators import cdc
from quill.operators.score import MODEL_VERSION, processed_time, with_scores
from quill.sources.versions import Table, VersionedTables
from quill.streaming.pipelines import run_query

RANGE = 1_000_000  # comment ids in a partition
SNAPSHOT = Table("snapshot", "id long, user_id long, text string, created_at timestamp, language string, metadata string, "
                 "lsn long, op string, id_range long", ("id_range",))
RESULTS = Table("results", "comment_id long, lsn long, ts_ms long, image long, language string, sentiment double, "
                "toxicity double, embedding array<float>, model_version string, processed_at timestamp, alive boolean, "
                "id_range long", ("id_range",))
ORDER = ("lsn", "ts_ms", "image")


def id_range(comment_id: str) -> Column:
    return F.floor(F.col(comment_id) / RANGE).cast("long").alias("id_range")


def merge_snapshot(tables: VersionedTables, feed: DataFrame) -> None:
    """Applies changes to the stored comments table."""
    keyed = feed.withColumn("id_range", id_range("key_id"))
    tables.merge(SNAPSHOT, keyed, lambda stored: cdc.merge_snapshot(stored.drop("id_range"), feed).select(
        "*", id_range("id")))


def latest_images(feed: DataFrame) -> DataFrame:
    """Per comment, the change with the greatest log position, then arrival
    time.  ``image`` decides between copies that differ all the same."""
    changes = feed.select(F.col("key_id").alias("comment_id"), F.col("source.lsn").alias("lsn"), "ts_ms",
                          F.xxhash64("op", "after.text", "after.language").alias("image"), "op",
                          F.col("after.text").alias("text"), F.col("after.language").alias("language"))
    rest = [c for c in changes.columns if c != "comment_id"]
    return changes.groupBy("comment_id").agg(F.max_by(F.struct(*rest), F.struct(*ORDER)).alias("c")).select("comment_id", "c.*")


def scored_changes(changes: DataFrame, model_version: str, processed_at: dt.datetime) -> DataFrame:
    """A result for each change that leaves a text to score, and a marker for
    every other one."""
    cleaned = T.clean_text(F.when(F.col("op") != "d", F.coalesce("text", F.lit(""))))
    rows = changes.withColumn("text", F.nullif(cleaned, F.lit(""))).withColumn("alive", F.col("text").isNotNull())
    alive = F.col("alive")
    scored = with_scores(rows, "text", embed=alive)
    return scored.select(
        "comment_id", *ORDER, T.stream_language(T.event_language("language")).alias("language"),
        *[F.when(alive, F.col(c)).alias(c) for c in ("sentiment", "toxicity", "embedding")],
        F.lit(model_version).alias("model_version"), processed_time(processed_at).alias("processed_at"), "alive",
        id_range("comment_id"))


def merge_results(tables: VersionedTables, feed: DataFrame, model_version: str = MODEL_VERSION) -> None:
    """Scores new and edited comments of a batch of changes and stores the
    results; those of deleted and blanked comments go.  Changes that are no news
    are not scored again."""
    now = dt.datetime.now(dt.timezone.utc)
    changes = latest_images(feed).withColumn("id_range", id_range("comment_id"))

    def merged(stored: DataFrame) -> DataFrame:
        known = stored.select("comment_id", F.struct(*ORDER).alias("known"))
        news = changes.join(known, "comment_id", "left").where("known is null or struct(lsn, ts_ms, image) > known")
        new = scored_changes(news.drop("known", "id_range"), model_version, now)
        rest = [c for c in stored.columns if c != "comment_id"]
        return stored.unionByName(new).groupBy("comment_id").agg(
            F.max_by(F.struct(*rest), F.struct(*ORDER)).alias("r")).select("comment_id", "r.*")

    tables.merge(RESULTS, changes, merged)


def live_results(tables: VersionedTables) -> DataFrame:
    return tables.read(RESULTS).where("alive").select(
        "comment_id", "lsn", "language", "sentiment", "toxicity", "embedding", "model_version", "processed_at")


def merge_stream(feed: DataFrame, merge, tables: VersionedTables, checkpoint: str, available_now: bool = True):
    """Merges each batch of a change feed by ``merge``.  A batch that is
    replayed after a failure is merged again, which changes nothing."""
    return run_query(feed.writeStream.foreachBatch(lambda batch, _: merge(tables, batch)), checkpoint, available_now)
