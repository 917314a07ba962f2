"""Keyset extraction of the comments table."""

from __future__ import annotations

import datetime as dt
import os
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.functions import events
from quill.operators.ordered import running_max_before, with_global_index
from quill.sources.tables import path_exists

# A cursor is (created_at in epoch microseconds, id); the origin precedes every row.
ORIGIN = (0, 0)
KEYSET = ("created_at", "id")


def after_cursor(df: DataFrame, last_created_micros: int, last_id: int) -> DataFrame:
    """Rows strictly after the cursor in (created_at, id) order.  Written as
    plain comparisons with a constant, so the filter reaches the Parquet or
    JDBC scan."""
    ts = F.timestamp_micros(F.lit(int(last_created_micros)))
    return df.filter((F.col("created_at") > ts) |
                     ((F.col("created_at") == ts) & (F.col("id") > F.lit(last_id))))


def latest_cursor(saves: DataFrame, job: str):
    """The cursor of ``job``'s latest save, (last_created_at, last_id), or the
    origin when the job has none.  Ties in save time go to the greatest
    cursor.  A cursor is two values, so it is fetched to plan the next
    filter."""
    row = saves.filter(F.col("job") == job).orderBy(
        F.col("saved_at").desc(), F.col("last_created_at").desc(), F.col("last_id").desc()
    ).select(F.unix_micros("last_created_at").alias("micros"), "last_id").first()
    return (row.micros, row.last_id) if row else ORIGIN


def next_page(df: DataFrame, cursor, batch_size: int = 10_000) -> DataFrame:
    """The first ``batch_size`` rows after the cursor, ascending."""
    return after_cursor(df, *cursor).orderBy(*KEYSET).limit(batch_size)


def advance_cursor(page: DataFrame, previous):
    """The page's last (created_at, id) and its row count; an empty page
    leaves the cursor alone."""
    row = page.agg(F.max(F.struct(F.unix_micros("created_at").alias("micros"), "id")).alias("last"),
                   F.count(F.lit(1)).alias("n")).first()
    if not row.n:
        return previous, 0
    return (row["last"]["micros"], row["last"]["id"]), row.n


def keyset_pages(df: DataFrame, page_size: int, cursor=ORIGIN) -> DataFrame:
    """Every row after ``cursor`` with the keyset page it falls in and its
    position there: paging from the cursor in pages of ``page_size`` until an
    empty page visits the rows in (created_at, id) order, so page and
    position follow from each row's rank in that order.  The rank is computed
    in one distributed pass instead of one job per page."""
    indexed = with_global_index(after_cursor(df, *cursor), list(KEYSET), "_rank")
    return indexed.withColumn("page", (F.floor(F.col("_rank") / page_size) + 1).cast("int")) \
        .withColumn("position", (F.col("_rank") % page_size + 1).cast("int")).drop("_rank")


def late_commits(comments: DataFrame, min_lag_s: float = 600.0) -> DataFrame:
    """Comments a keyset cursor can miss: created more than ``min_lag_s``
    seconds before the newest comment with a smaller id."""
    rows = running_max_before(comments.select("id", "user_id", "created_at"), "id", "created_at",
                              "newest_before")
    lag = F.unix_micros("newest_before") - F.unix_micros("created_at")
    return rows.withColumn("lag_seconds", lag / F.lit(1e6)) \
        .filter(F.col("lag_seconds") > min_lag_s).select(
            F.col("id").alias("comment_id"), "user_id", "created_at", "newest_before", "lag_seconds")


def backfill_shards(comments: DataFrame, id_step: int = 100_000) -> DataFrame:
    """Half-open shards of one UTC day by ``id_step`` consecutive ids, with
    row counts: each comment falls in exactly one shard."""
    shard = comments.select(
        F.date_trunc("day", "created_at").alias("day_start"),
        (F.floor(F.col("id") / id_step) * id_step).cast("long").alias("id_start"), "id")
    return shard.groupBy("day_start", "id_start").agg(
        F.count(F.lit(1)).alias("rows"), F.min("id").alias("min_id"), F.max("id").alias("max_id"),
    ).select("day_start", "id_start", (F.col("id_start") + id_step).alias("id_end"),
             "rows", "min_id", "max_id")


def shard_path(topic_path: str, day: dt.datetime, id_start: int) -> str:
    return os.path.join(topic_path, f"shard_day={day:%Y-%m-%d}", f"id_start={id_start}")


def publish_shards(comments: DataFrame, topic_path: str, id_step: int = 100_000,
                   shards: DataFrame | None = None, at_once: int = 8) -> None:
    """Publishes comments as raw events, each shard in a folder and a job of
    its own, ``at_once`` of them together.  A shard's filter reaches the source.

    Completely written folders are the ledger: a rerun only publishes shards
    that have none.  With ``shards`` (day_start, id_start) it publishes exactly
    those, and again if they were finished."""
    spark = comments.sparkSession
    named = shards is not None
    wanted = [(r.day_start, r.id_start) for r in (shards if named else backfill_shards(comments, id_step)).collect()]

    def publish(shard: tuple[dt.datetime, int]) -> None:
        day, start = shard
        folder = shard_path(topic_path, day, start)
        if not named and path_exists(spark, os.path.join(folder, "_SUCCESS")):
            return
        rows = comments.where((F.col("created_at") >= F.lit(day)) & (F.col("created_at") < F.lit(day + dt.timedelta(days=1)))
                              & (F.col("id") >= start) & (F.col("id") < start + id_step))
        publishable(rows).write.mode("overwrite").parquet(folder)

    with ThreadPool(at_once) as pool:
        pool.map(publish, wanted, chunksize=1)


def publishable(rows: DataFrame, keep=()) -> DataFrame:
    """Keyed raw-event messages for source rows, with ``keep`` carried."""
    ev = rows.select(
        F.col("id").alias("comment_id"), "user_id",
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        F.when(F.col("language").isNull() | (F.col("language") == ""), F.lit("und"))
         .otherwise(F.col("language")).alias("language"),
        events.iso_timestamp("created_at").alias("created_at"),
        events.metadata_object("metadata").alias("metadata"),
        *keep)
    return ev.select(
        F.col("comment_id").cast("string").cast("binary").alias("key"),
        events.event_json("comment_id", "user_id", "text", "language", "created_at", "metadata")
        .cast("binary").alias("value"),
        *keep)


EVENT_SCHEMA = ("comment_id bigint, user_id bigint, text string, language string, "
                "created_at string, metadata string")


def decode_published(messages: DataFrame, keep=()) -> DataFrame:
    """Raw-event columns back from published messages (metadata as JSON text)."""
    parsed = F.from_json(F.col("value").cast("string"), EVENT_SCHEMA)
    return messages.select(parsed.alias("e"), *keep).select("e.*", *keep)


def save_cursor(spark: SparkSession, store_path: str, job: str, replica: str, cursor) -> None:
    """Appends one cursor save to the durable store (same shape as the
    extract_cursors table)."""
    saved = spark.createDataFrame([(job, replica, int(cursor[0]), int(cursor[1]))],
                                  "job string, replica string, micros long, last_id long")
    saved.select("job", "replica", F.current_timestamp().alias("saved_at"),
                 F.timestamp_micros("micros").alias("last_created_at"), "last_id") \
        .write.mode("append").parquet(store_path)


def incremental_extract(comments: DataFrame, saves: DataFrame, topic_path: str, store_path: str,
                        job: str = "comments-extract", replica: str = "extractor",
                        page_size: int = 10_000) -> DataFrame:
    """Resumes from the job's latest saved cursor, publishes every newer
    comment as a keyed raw event, and saves the advanced cursor.

    Pages of ``page_size`` rows are numbered in keyset order and published
    in one parallel write under a folder named for the start cursor; the new
    cursor is saved only after that write succeeds.  A crash before the save
    reruns from the same cursor into the same folder, replacing pages rather
    than duplicating them, and never skips a row.  Returns the published
    events with their page."""
    spark = comments.sparkSession
    cursor = latest_cursor(saves, job)
    paged = keyset_pages(comments, page_size, cursor)
    messages = publishable(paged, keep=("page",))
    cursor_after, n = advance_cursor(paged, cursor)
    if not n:
        # Nothing newer: publish nothing and leave the cursor unchanged.
        return decode_published(messages.limit(0), keep=("page",))
    out = os.path.join(topic_path, f"from={cursor[0]}-{cursor[1]}")
    messages.write.mode("overwrite").partitionBy("page").parquet(out)
    save_cursor(spark, store_path, job, replica, cursor_after)
    return decode_published(spark.read.parquet(out), keep=("page",))
