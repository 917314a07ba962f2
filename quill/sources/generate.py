"""Generated comment inputs for local development and load tests.

Both generators derive every value from the row id with MD5, so the output
does not depend on partitioning or on how many tasks produce it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _uniform(i: Column, salt: str, n: int) -> Column:
    """A deterministic integer in [0, n) from the row id and a salt."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(salt), F.lit(":"), i.cast("string"))), 1, 12), 16, 10)
    return F.pmod(h.cast("decimal(20,0)"), F.lit(n)).cast("long")


def seed_comments(spark: SparkSession, n: int = 10_000, now: dt.datetime | None = None,
                  seed: int = 0) -> DataFrame:
    """Source rows like the development seed: ids 1..n, users in
    0..100,000, text 'Sample comment #<i>', a time within the hour before
    ``now``, language 'en' and metadata {"source": "seed"}."""
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    i = F.col("id")
    micros = _uniform(i, f"t{seed}", 3_600_000_000)
    return spark.range(1, n + 1).select(
        i.alias("id"),
        _uniform(i, f"u{seed}", 100_001).alias("user_id"),
        F.concat(F.lit("Sample comment #"), i.cast("string")).alias("text"),
        F.timestamp_micros(F.lit(int(now.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)) - micros)
        .alias("created_at"),
        F.lit("en").alias("language"),
        F.lit('{"source": "seed"}').alias("metadata"))


def synthetic_events(ids: DataFrame, seed: int = 0, id_col: str = "id") -> DataFrame:
    """Raw comment events for load tests from a frame of ids (a
    ``spark.range`` or a ``rate`` stream's ``value``): users in
    1..1,000,000, text 'Synthetic comment number <i>', language 'en',
    metadata {"source": "load-test"} and the current time as ISO text."""
    i = F.col(id_col)
    return ids.select(
        i.cast("long").alias("comment_id"),
        (_uniform(i, f"s{seed}", 1_000_000) + 1).alias("user_id"),
        F.concat(F.lit("Synthetic comment number "), i.cast("string")).alias("text"),
        F.lit("en").alias("language"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("created_at"),
        F.lit('{"source": "load-test"}').alias("metadata"))


def synthetic_stream(spark: SparkSession, rows_per_second: int = 2000, seed: int = 0) -> DataFrame:
    """An unbounded stream of synthetic events at ``rows_per_second``."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    return synthetic_events(rate.withColumn("value", F.col("value") + 1), seed, "value")
