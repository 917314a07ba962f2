"""Scoring through a cache of per-text results."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.functions import hashing
from quill.operators.score import MODEL_VERSION, with_scores
from quill.sources.tables import path_exists

CACHE_COLUMNS = ("text_hash", "model_version", "sentiment", "toxicity", "embedding")


def score_with_cache(cleaned: DataFrame, cache_path: str,
                     model_version: str = MODEL_VERSION) -> DataFrame:
    """Scores cleaned comments, computing each distinct (text hash, model
    version) once.

    New hashes (an anti-join against the cache) are scored once each, from
    one representative text per hash, and appended to the cache table at
    ``cache_path``; the comments then join the cache back on
    ``(text_hash, model_version)``.  A rerun scores only hashes it has not
    seen.  Equal cleaned texts therefore always get equal results.  Two runs at
    once may both add a hash; one row of each counts.
    """
    spark = cleaned.sparkSession
    hashed = cleaned.withColumn("text_hash", hashing.text_hash("text")) \
        .withColumn("model_version", F.lit(model_version))
    distinct = hashed.select("text_hash", "text").dropDuplicates(["text_hash"])
    if path_exists(spark, cache_path, with_data=True):
        cached = spark.read.parquet(cache_path).filter(F.col("model_version") == model_version)
        distinct = distinct.join(cached.select("text_hash"), "text_hash", "left_anti")
    fresh = with_scores(distinct, "text").select(
        "text_hash", F.lit(model_version).alias("model_version"), "sentiment", "toxicity", "embedding")
    fresh.write.mode("append").parquet(cache_path)
    cache = spark.read.parquet(cache_path).filter(F.col("model_version") == model_version).dropDuplicates(["text_hash"])
    return hashed.select("comment_id", "text_hash", "model_version").join(
        cache, ["text_hash", "model_version"]).select(
        "comment_id", "text_hash", "sentiment", "toxicity", "embedding", "model_version")
