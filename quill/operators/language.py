"""Stop-word language detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.functions import text as T
from quill.operators.joins import broadcast_if_small

UNKNOWN = "und"


def detect_languages(docs: DataFrame, profiles: DataFrame, id_col: str = "comment_id",
                     text_col: str = "text") -> DataFrame:
    """Best stop-word language per document: ``(id, detected_language)``.

    Tokens are the distinct pieces of the cleaned text; for each language of
    ``profiles`` (language, word) the hits are its distinct words among them.
    Most hits wins, ties go to the smaller code, no hit gives 'und'.  Every
    document gets a row.  Tokens meet the word list in a join, so the lists
    are never gathered on the driver; the list is broadcast only when small.
    """
    words = broadcast_if_small(profiles.select("language", "word").distinct())
    toks = docs.select(F.col(id_col).alias("_id"),
                       F.explode(T.tokens(T.clean_text(F.col(text_col)))).alias("word"))
    hits = toks.join(words, "word").groupBy("_id", "language").agg(F.count(F.lit(1)).alias("hits"))
    best = hits.groupBy("_id").agg(
        F.min(F.struct((-F.col("hits")).alias("neg_hits"), F.col("language"))).alias("best"))
    return docs.select(F.col(id_col).alias("_id")).join(best, "_id", "left").select(
        F.col("_id").alias(id_col),
        F.coalesce(F.col("best.language"), F.lit(UNKNOWN)).alias("detected_language"))


def fill_languages(comments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Keeps a given language (lower-cased; null or '' count as unknown) and
    fills unknown ones by detection.  Only unknown rows are tokenized."""
    given = T.stream_language(T.event_language("language"))
    rows = comments.select(F.col("id").alias("comment_id"), "text", given.alias("given"))
    unknown = rows.filter(F.col("given") == UNKNOWN)
    detected = detect_languages(unknown, profiles)
    known = rows.filter(F.col("given") != UNKNOWN).select(
        "comment_id", F.col("given").alias("language"), F.lit(False).alias("detected"))
    filled = detected.select(
        "comment_id", F.col("detected_language").alias("language"),
        (F.col("detected_language") != UNKNOWN).alias("detected"))
    return known.unionByName(filled)


def detection_accuracy(documents: DataFrame, profiles: DataFrame) -> DataFrame:
    """Accuracy of the detector per true language of ``documents``."""
    detected = detect_languages(documents.select("doc_id", "text"), profiles, id_col="doc_id")
    rows = documents.select("doc_id", "lang").join(detected, "doc_id")
    return rows.groupBy("lang").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("detected_language") == F.col("lang")).alias("correct"),
        F.count_if(F.col("detected_language") == UNKNOWN).alias("undetected"),
    ).withColumn("accuracy", F.col("correct") / F.col("documents"))


def language_mismatch(comments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per given language (as the cleaner sets it): comments, and how often
    stop-word detection agrees with it, disagrees, or finds nothing.  A
    region such as 'en-us' is compared by its base code."""
    given = T.stream_language(T.event_language("language"))
    rows = comments.select(F.col("id").alias("comment_id"), "text", given.alias("language"))
    detected = detect_languages(rows, profiles)
    base = F.split(F.col("language"), "-").getItem(0)
    d = F.col("detected_language")
    joined = rows.select("comment_id", "language").join(detected, "comment_id")
    return joined.groupBy("language").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(d == UNKNOWN).alias("undetected"),
        F.count_if((d != UNKNOWN) & (d == base)).alias("agree"),
        F.count_if((d != UNKNOWN) & (d != base)).alias("disagree"),
    ).withColumn("agreement", F.try_divide(
        F.col("agree").cast("double"),
        F.when((F.col("agree") + F.col("disagree")) > 0, F.col("agree") + F.col("disagree"))))
