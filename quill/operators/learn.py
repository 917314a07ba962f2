"""Classifiers trained on reviewer labels, on Spark ML."""

from __future__ import annotations

import json
import math
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.functions import scores as S, text as T


ROWS_PER_PARTITION = 100_000


def materialized(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """The examples persisted for fitting, in about one partition per
    ``rows_per_partition`` rows.  Optimizers pass over the data many times
    and pay a fixed cost per partition on every pass, so a small labeled
    set trains in few partitions and a large one still spreads out."""
    rows = df.count()
    parts = max(1, math.ceil(rows / rows_per_partition))
    return df.repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)


def held_out(comment_id) -> F.Column:
    """The evaluation split: the lower-case MD5 of the decimal comment_id
    starts with '0' or '1' (about one in eight comments, stable across runs)."""
    return F.substring(F.md5(F.col(comment_id).cast("string")), 1, 1).isin("0", "1")


def text_features(df: DataFrame) -> DataFrame:
    """Features computed from the cleaned text only: lexicon hit counts."""
    toks = T.tokens("text")
    return df.withColumn("toxic_hits", S.lexicon_hits(toks, S.TOXIC_WORDS).cast("double")) \
        .withColumn("positive_hits", S.lexicon_hits(toks, S.POSITIVE_WORDS).cast("double"))


def text_pipeline(label_col: str, num_features: int = 1 << 16, reg: float = 0.05,
                  family: str = "auto") -> Pipeline:
    """Tokens of the cleaned text hashed to term frequencies, IDF-weighted,
    plus lexicon hit counts, into a logistic regression."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=T.WHITESPACE, toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="tfidf"),
        VectorAssembler(inputCols=["tfidf", "toxic_hits", "positive_hits"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label_col, regParam=reg,
                           elasticNetParam=0.0, maxIter=100, family=family),
    ])


def save_model(model: PipelineModel, metrics: dict, path: str) -> None:
    """Saves a trained model with its held-out quality beside it."""
    model.write().overwrite().save(os.path.join(path, "model"))
    spark = model.stages[-1].summary.predictions.sparkSession if model.stages[-1].hasSummary else None
    if spark is not None:
        spark.createDataFrame([(json.dumps(metrics),)], "metrics string") \
            .write.mode("overwrite").json(os.path.join(path, "metrics"))


def auc(scored: DataFrame, score_col: str, label_col: str = "label") -> float | None:
    """Area under the ROC curve, or None when a class is missing."""
    classes = scored.select(label_col).distinct().count()
    if classes < 2:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col,
                                       metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn(label_col, F.col(label_col).cast("double")))


def train_toxicity(examples: DataFrame, model_path: str | None = None,
                   model_version: str = "toxicity-lr-1") -> DataFrame:
    """Trains on labeled comments outside the held-out split and scores the
    held-out ones: (comment_id, label, probability).  With ``model_path`` the
    model is saved under ``model_version`` together with its held-out AUC."""
    # Fitting makes many passes over the examples; keep them materialized
    # for the fit instead of recomputing labels, cleaning and joins each pass.
    data = materialized(text_features(examples).withColumn("label_d", F.col("label").cast("double")))
    try:
        train = data.filter(~held_out("comment_id"))
        test = data.filter(held_out("comment_id"))
        model = text_pipeline("label_d").fit(train)
        scored = model.transform(test).select(
            "comment_id", F.col("label").cast("int").alias("label"),
            vector_to_array("probability")[1].alias("probability"))
        if model_path:
            save_model(model, {"model_version": model_version, "heldout_auc": auc(scored, "probability")},
                       os.path.join(model_path, model_version))
    finally:
        data.unpersist()
    return scored


SENTIMENT_CLASSES = ("negative", "neutral", "positive")


def train_sentiment(examples: DataFrame, model_path: str | None = None,
                    model_version: str = "sentiment-lr-1") -> DataFrame:
    """Three-way sentiment: multinomial logistic regression on the same text
    features; held-out rows get the predicted class and class probabilities."""
    index = F.create_map(*[x for i, c in enumerate(SENTIMENT_CLASSES) for x in (F.lit(c), F.lit(float(i)))])
    data = materialized(text_features(examples).withColumn("label_d", index[F.col("label")]))
    try:
        train = data.filter(~held_out("comment_id"))
        test = data.filter(held_out("comment_id"))
        model = text_pipeline("label_d", family="multinomial").fit(train)
        names = F.array(*[F.lit(c) for c in SENTIMENT_CLASSES])
        out = model.transform(test).withColumn("p", vector_to_array("probability"))
        scored = out.select(
            "comment_id", "label",
            names[F.col("prediction").cast("int")].alias("prediction"),
            *[F.col("p")[i].alias(f"p_{c}") for i, c in enumerate(SENTIMENT_CLASSES)])
        if model_path:
            acc = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
            save_model(model, {"model_version": model_version, "heldout_accuracy": acc},
                       os.path.join(model_path, model_version))
    finally:
        data.unpersist()
    return scored
