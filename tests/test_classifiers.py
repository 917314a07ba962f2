"""Trained classifiers judged on held-out comments."""

from quill.operators import learn
from quill.plans import labels


def test_sentiment_classifier_predicts_three_classes(spark, sf001):
    scored = labels.train_sentiment_classifier(spark, sf001).toPandas()
    assert set(scored["prediction"]) <= {"negative", "neutral", "positive"}
    total = scored[["p_negative", "p_neutral", "p_positive"]].sum(axis=1)
    assert ((total - 1).abs() < 1e-6).all()
