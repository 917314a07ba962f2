"""Aggregate reports over cleaned, scored comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quill.functions import scores as S, text as T
from quill.operators.clean import cleaned_source_comments


def with_hits(cleaned: DataFrame) -> DataFrame:
    """Adds capped lexicon hit counts: positive (at most 3) and toxic (at most 2)."""
    toks = T.tokens("text")
    return cleaned.withColumn(
        "positive_hits", F.least(F.lit(S.POSITIVE_SATURATION), S.lexicon_hits(toks, S.POSITIVE_WORDS))
    ).withColumn(
        "toxic_hits", F.least(F.lit(S.TOXIC_SATURATION), S.lexicon_hits(toks, S.TOXIC_WORDS))
    )


def _score_totals(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("comments"),
        F.sum(F.col("positive_hits").cast("long")).alias("positive_hits"),
        F.sum(F.col("toxic_hits").cast("long")).alias("toxic_hits"),
    ).withColumn(
        "mean_sentiment", F.col("positive_hits") / (F.lit(float(S.POSITIVE_SATURATION)) * F.col("comments"))
    ).withColumn(
        "mean_toxicity", F.col("toxic_hits") / (F.lit(float(S.TOXIC_SATURATION)) * F.col("comments"))
    )


def language_route_scores(comments: DataFrame) -> DataFrame:
    """Per (language, task_type): comments, hit sums and mean scores."""
    hits = with_hits(cleaned_source_comments(comments))
    return _score_totals(hits.groupBy("language", "task_type"))


def language_route_cube(comments: DataFrame) -> DataFrame:
    """Like ``language_route_scores`` with subtotals per language, per task
    type and a grand total (the rolled-up column is null)."""
    hits = with_hits(cleaned_source_comments(comments))
    return _score_totals(hits.cube("language", "task_type"))


def daily_language_volume(comments: DataFrame) -> DataFrame:
    """Per UTC day and language (trimmed, lower-cased, 'und' when null or
    empty): comments, distinct users and comments whose cleaned text is empty."""
    cleaned = T.clean_text("text")
    rows = comments.select(
        F.to_date("created_at").alias("day"),
        T.report_language_trimmed("language").alias("language"),
        "user_id",
        (cleaned.isNull() | (F.length(cleaned) == 0)).alias("blank"),
    )
    return rows.groupBy("day", "language").agg(
        F.count(F.lit(1)).alias("comments"),
        F.countDistinct("user_id").alias("users"),
        F.count_if("blank").alias("blank"),
    )


def user_toxicity_summary(comments: DataFrame) -> DataFrame:
    """Per author: all comments, scored (non-blank) ones, toxic ones
    (toxicity >= 0.5), mean toxicity over scored ones, first and last time.
    One pass over the table; no join."""
    cleaned = T.clean_text(F.coalesce(F.col("text"), F.lit("")))
    rows = comments.select("user_id", "created_at", cleaned.alias("text"))
    rows = rows.withColumn("kept", F.length("text") > 0)
    tox = F.when(F.col("kept"), S.toxicity_score(T.tokens("text")))
    rows = rows.withColumn("toxicity", tox)
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if("kept").alias("scored"),
        F.count_if(F.col("toxicity") >= 0.5).alias("toxic"),
        F.avg("toxicity").alias("mean_toxicity"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def _ranked(top: DataFrame, order) -> DataFrame:
    """Adds a 1-based rank to an already limited (small) frame."""
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_toxic_users(comments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` authors with the most toxic comments (ties: smaller id)."""
    summary = user_toxicity_summary(comments).filter(F.col("toxic") >= 1)
    order = [F.col("toxic").desc(), F.col("user_id").asc()]
    top = summary.orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "user_id", "toxic", "comments")


def most_active_users(comments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` authors with the most comments and their share of all."""
    total = comments.select(F.count(F.lit(1))).scalar()
    counts = comments.groupBy("user_id").agg(F.count(F.lit(1)).alias("comments"))
    order = [F.col("comments").desc(), F.col("user_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return _ranked(top, order).select(
        "rank", "user_id", "comments", (F.col("comments") / total).alias("share"))


def approx_distinct_users(comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate of distinct authors."""
    return comments.groupBy(F.to_date("created_at").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).alias("users_est"))


def duplicate_text_groups(comments: DataFrame, min_copies: int = 3) -> DataFrame:
    """Cleaned texts posted at least ``min_copies`` times: copies, distinct
    authors, first and last time.  Empty cleaned texts are ignored."""
    rows = comments.select(T.clean_text("text").alias("text"), "user_id", "created_at") \
        .filter(F.col("text").isNotNull() & (F.length("text") > 0))
    return rows.groupBy("text").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("user_id").alias("users"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    ).filter(F.col("copies") >= min_copies)


def lexicon_word_counts(comments: DataFrame) -> DataFrame:
    """Per (language, lexicon word): comments whose distinct tokens hold it."""
    lexicon = F.array(*[F.lit(w) for w in S.POSITIVE_WORDS + S.TOXIC_WORDS])
    cleaned = cleaned_source_comments(comments)
    words = cleaned.select(
        "language", F.explode(F.array_intersect(T.tokens("text"), lexicon)).alias("word"))
    positive = F.array(*[F.lit(w) for w in S.POSITIVE_WORDS])
    return words.groupBy("language", "word").agg(F.count(F.lit(1)).alias("comments")).select(
        "language", "word",
        F.when(F.array_contains(positive, F.col("word")), F.lit("positive"))
         .otherwise(F.lit("toxic")).alias("lexicon"),
        "comments",
    )
