"""Human review labels: votes, agreement and evaluation of model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.operators.ordered import running_totals


def votes(labels: DataFrame, field: str) -> DataFrame:
    """One vote per (comment_id, reviewer_id): the ``field`` value of the
    reviewer's latest label with a non-null value (ties to the greater
    label_id).  Doubled submissions (same label_id) count once."""
    rows = labels.dropDuplicates(["label_id"]).filter(F.col(field).isNotNull())
    return rows.groupBy("comment_id", "reviewer_id").agg(
        F.max_by(field, F.struct("labeled_at", "label_id")).alias("vote"))


def toxicity_agreement(labels: DataFrame, min_reviewers: int = 2) -> DataFrame:
    """Per comment with at least ``min_reviewers`` voters: reviewers, toxic
    votes, agreement share and the majority (null on a tie)."""
    v = votes(labels, "toxic")
    per = v.groupBy("comment_id").agg(
        F.count(F.lit(1)).alias("reviewers"),
        F.count_if(F.col("vote") == 1).alias("toxic_votes"))
    other = F.col("reviewers") - F.col("toxic_votes")
    return per.filter(F.col("reviewers") >= min_reviewers).select(
        "comment_id", "reviewers", "toxic_votes",
        (F.greatest("toxic_votes", other) / F.col("reviewers")).alias("agreement"),
        F.when(F.col("toxic_votes") > other, F.lit(1)).when(F.col("toxic_votes") < other, F.lit(0))
         .cast("int").alias("majority"))


def toxicity_truth(labels: DataFrame) -> DataFrame:
    """(comment_id, label): the majority toxicity vote, ties left out."""
    return toxicity_agreement(labels, 1).filter(F.col("majority").isNotNull()) \
        .select("comment_id", F.col("majority").alias("label"))


def sentiment_truth(labels: DataFrame) -> DataFrame:
    """(comment_id, label): the most frequent sentiment vote, ties left out."""
    counts = votes(labels, "sentiment").groupBy("comment_id", "vote").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("comment_id").agg(
        F.max("n").alias("top"), F.max_by("vote", "n").alias("label"))
    ties = counts.join(best, "comment_id").filter(F.col("n") == F.col("top")) \
        .groupBy("comment_id").agg(F.count(F.lit(1)).alias("k"))
    return best.join(ties, "comment_id").filter(F.col("k") == 1).select("comment_id", "label")


def confusion(rows: DataFrame, truth: str = "truth", predicted: str = "predicted") -> DataFrame:
    """labeled, tp, fp, fn, tn, precision and recall of boolean columns."""
    t, p = F.col(truth), F.col(predicted)
    m = rows.agg(
        F.count(F.lit(1)).alias("labeled"),
        F.count_if(t & p).alias("tp"), F.count_if(~t & p).alias("fp"),
        F.count_if(t & ~p).alias("fn"), F.count_if(~t & ~p).alias("tn"))
    return m.withColumn("precision", F.try_divide(F.col("tp").cast("double"),
                                                  F.when((F.col("tp") + F.col("fp")) > 0, F.col("tp") + F.col("fp")))) \
        .withColumn("recall", F.try_divide(F.col("tp").cast("double"),
                                           F.when((F.col("tp") + F.col("fn")) > 0, F.col("tp") + F.col("fn"))))


def evaluate(truth: DataFrame, comment_ids: DataFrame, scores: DataFrame, positive_label,
             score_col: str, predict) -> DataFrame:
    """Confusion of a score against reviewer truth.  Labels on ids missing
    from the comments are left out; comments without a score predict
    negative."""
    rows = truth.join(comment_ids, "comment_id", "left_semi") \
        .join(scores.select("comment_id", score_col), "comment_id", "left")
    rows = rows.select((F.col("label") == F.lit(positive_label)).alias("truth"),
                       F.coalesce(predict(F.col(score_col)), F.lit(False)).alias("predicted"))
    return confusion(rows)


def reviewer_agreement(labels: DataFrame) -> DataFrame:
    """Per reviewer: toxicity votes, votes on comments where the other
    reviewers have a majority (ties and lone votes left out), and how often
    the reviewer's vote matches that majority."""
    v = votes(labels, "toxic")
    totals = v.groupBy("comment_id").agg(F.count(F.lit(1)).alias("_n"),
                                         F.sum(F.col("vote").cast("long")).alias("_yes"))
    rows = v.join(totals, "comment_id")
    others = F.col("_n") - 1
    others_yes = F.col("_yes") - F.col("vote")
    majority = F.when(others_yes * 2 > others, F.lit(1)).when(others_yes * 2 < others, F.lit(0))
    rows = rows.withColumn("_maj", majority)
    return rows.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count("_maj").alias("compared"),
        F.count_if(F.col("vote") == F.col("_maj")).alias("agreed"),
    ).withColumn("agreement", F.try_divide(F.col("agreed").cast("double"),
                                           F.when(F.col("compared") > 0, F.col("compared"))))


def best_thresholds(scores: DataFrame, truth: DataFrame) -> DataFrame:
    """Per model version, the toxicity threshold with the greatest F1 against
    the reviewers' majority (ties to the greater threshold), with its counts.

    Sorted from the most toxic score down, running totals give the counts at
    every score that occurs, so all thresholds cost one pass."""
    rows = scores.join(truth, "comment_id")
    at = rows.groupBy("model_version", "toxicity").agg(
        F.count("*").alias("above"), F.sum("label").cast("long").alias("tp"))
    totals = at.groupBy("model_version").agg(F.sum("above").alias("labeled"), F.sum("tp").alias("toxic")).where("toxic > 0")
    swept = running_totals(at, "model_version", "toxicity", ["above", "tp"]).join(totals, "model_version")
    f1 = 2 * F.col("tp") / (F.col("above") + F.col("toxic"))
    best = swept.withColumn("f1", f1).groupBy("model_version", "labeled", "toxic").agg(
        F.max_by(F.struct("toxicity", "above", "tp", "f1"), F.struct("f1", "toxicity")).alias("b"))
    return best.select("model_version", "labeled", F.col("b.toxicity").alias("threshold"), "b.tp",
                       (F.col("b.above") - F.col("b.tp")).alias("fp"), (F.col("toxic") - F.col("b.tp")).alias("fn"), "b.f1")
