"""Model scoring of comments, and language detection."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.functions import hashing
from quill.operators import cache, language
from quill.operators.clean import cleaned_source_comments
from quill.session import ensure_checkpoint_dir
from quill.sources.tables import read_table


def _kept(spark: SparkSession, root: str) -> DataFrame:
    return cleaned_source_comments(read_table(spark, root, "comments"))


def score_with_cache(spark: SparkSession, root: str, cache_path: str | None = None) -> DataFrame:
    """Scores comments through a per-text result cache, which later runs reuse.
    It lies in the shared checkpoint folder unless ``cache_path`` is given."""
    path = cache_path or os.path.join(ensure_checkpoint_dir(spark), "quill", "score-cache")
    return cache.score_with_cache(_kept(spark, root), path)


def detect_language(spark: SparkSession, root: str) -> DataFrame:
    """Fills unknown comment languages from stop-word hits."""
    return language.fill_languages(read_table(spark, root, "comments"),
                                   read_table(spark, root, "language_profiles"))


def language_detection_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the stop-word detector on documents of known language."""
    return language.detection_accuracy(read_table(spark, root, "documents"),
                                       read_table(spark, root, "language_profiles"))


def language_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per given language, agreement of the stop-word detector with the
    language the source supplied."""
    return language.language_mismatch(read_table(spark, root, "comments"),
                                      read_table(spark, root, "language_profiles"))
