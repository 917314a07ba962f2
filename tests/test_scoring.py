import os

import numpy as np
import pandas as pd
import pytest
from quill.functions import text as T
from quill.plans import scoring


def is_embedding(vector):
    """64 wide and of unit length, or all zero."""
    length = np.linalg.norm(vector)
    return len(vector) == 64 and (length == 0 or abs(length - 1) < 1e-4)


@pytest.mark.parametrize("text,clean", [
    ("  A  B\tC ", "a b c"), ("a\\ssb", "a\\ssb"), ("a b", "a b"), ("\t\n", ""),
    ("x\u0085y\u001cz", "x y z"), ("zero​width", "zero​width")])
def test_clean_text(spark, text, clean):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(T.clean_text("t")).first()[0] == clean


@pytest.mark.parametrize("text,compat", [("  A  B\tC ", "a  b\tc"), ("a\\ssb", "a b"), ("a b", "a b")])
def test_clean_text_compat(spark, text, compat):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(T.clean_text_compat("t")).first()[0] == compat


def test_routing_bounds(spark):
    lens = [31, 32, 279, 280]
    df = spark.createDataFrame([("a" * n,) for n in lens] + [("😀" * 31,)], "t string")
    assert [r[0] for r in df.select(T.task_type("t")).collect()] == [
        "light", "standard", "standard", "heavy", "light"]


def _comments(root):
    return pd.read_parquet(os.path.join(root, "comments.parquet"))


def test_score_with_cache_reuses_results(spark, sf001, tmp_path):
    path = str(tmp_path / "cache")
    first = scoring.score_with_cache(spark, sf001, path).toPandas()
    size1 = spark.read.parquet(path).count()
    second = scoring.score_with_cache(spark, sf001, path).toPandas()
    assert spark.read.parquet(path).count() == size1
    assert size1 == first["text_hash"].nunique()
    merged = first.merge(second, on="comment_id")
    assert len(merged) == len(first) == len(second)
    assert (merged["text_hash_x"] == merged["text_hash_y"]).all()
    by_hash = first.groupby("text_hash")["toxicity"].nunique()
    assert (by_hash == 1).all()
