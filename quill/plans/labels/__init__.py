"""Label quality, evaluation of the lexicon scores, and trained classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quill.operators import labels as L
from quill.operators import learn
from quill.operators.clean import cleaned_source_comments
from quill.session import scratch_path
from quill.sources.tables import read_table


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "review_labels")


def _ids(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "comments").select(F.col("id").alias("comment_id"))


def label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Reviewer agreement on toxicity per comment with two or more reviewers."""
    return L.toxicity_agreement(_labels(spark, root), 2)


def _examples(spark: SparkSession, root: str, truth: DataFrame) -> DataFrame:
    kept = cleaned_source_comments(read_table(spark, root, "comments")).select("comment_id", "text")
    comments = read_table(spark, root, "comments").select(F.col("id").alias("comment_id"))
    # Labeled comments whose cleaned text is empty still get a row, with empty text.
    texts = comments.join(kept, "comment_id", "left").select(
        "comment_id", F.coalesce("text", F.lit("")).alias("text"))
    return truth.join(texts, "comment_id")


def train_toxicity_classifier(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity classifier trained on reviewer majorities; held-out comments
    with their predicted probability.  The model and its held-out AUC are
    saved under a new model version in the shared checkpoint folder."""
    examples = _examples(spark, root, L.toxicity_truth(_labels(spark, root)))
    return learn.train_toxicity(examples, scratch_path(spark, "models"))


def train_sentiment_classifier(spark: SparkSession, root: str) -> DataFrame:
    """A three-way sentiment classifier trained on reviewer labels; held-out
    comments with the predicted class and class probabilities."""
    examples = _examples(spark, root, L.sentiment_truth(_labels(spark, root)))
    return learn.train_sentiment(examples, scratch_path(spark, "models"))


def reviewer_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often each reviewer's toxicity vote matches the other reviewers'
    majority, for reviewer quality control."""
    return L.reviewer_agreement(_labels(spark, root))
