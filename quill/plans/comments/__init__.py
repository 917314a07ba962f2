"""Reports over the comments source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quill.operators import reports, sketches
from quill.sources.tables import read_table


def _comments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "comments")


def sentiment_by_language_route(spark: SparkSession, root: str) -> DataFrame:
    """How many comments each (language, task size) has, and how positive and
    toxic they are."""
    return reports.language_route_scores(_comments(spark, root))


def cube_scores_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Score totals by language and task size, with subtotals and a grand total."""
    return reports.language_route_cube(_comments(spark, root))


def daily_language_volume(spark: SparkSession, root: str) -> DataFrame:
    """Daily comments, distinct authors and blank comments per language."""
    return reports.daily_language_volume(_comments(spark, root))


def user_toxicity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-author moderation profile."""
    return reports.user_toxicity_summary(_comments(spark, root))


def top_toxic_users(spark: SparkSession, root: str) -> DataFrame:
    """The twenty authors with the most toxic comments."""
    return reports.top_toxic_users(_comments(spark, root), 20)


def most_active_users(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most active authors and their share of all comments."""
    return reports.most_active_users(_comments(spark, root), 20)


def heavy_hitter_users(spark: SparkSession, root: str) -> DataFrame:
    """Authors holding more than 1% of all comments, found in bounded memory."""
    return sketches.heavy_hitters(_comments(spark, root), "user_id", share=0.01, error=0.0005) \
        .select("user_id", "comments_est")


def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily distinct authors."""
    return reports.approx_distinct_users(_comments(spark, root))


def duplicate_text_groups(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned texts posted three or more times."""
    return reports.duplicate_text_groups(_comments(spark, root), 3)


def lexicon_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each lexicon word per language."""
    return reports.lexicon_word_counts(_comments(spark, root))
