"""Property tests: generated inputs, one Spark job per property."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from quill.functions import text as T
from quill.operators import messages as M

# Text drawn from letters, digits, punctuation and many kinds of white space.
ALPHABET = st.sampled_from(list("aZé ΣσΟ!.,#\\s") + ["\t", "\n", " ", "\u0085", "\u001c", " ",
                                                    "​", "😀", "İ"])
TEXTS = st.lists(st.text(ALPHABET, max_size=40), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(TEXTS)
def test_cleaning_is_idempotent_and_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", T.clean_text("t").alias("c"), T.clean_text(T.clean_text("t")).alias("cc")).collect()
    for r in rows:
        assert r.c == r.cc
        assert r.c == " ".join(r.t.split()).lower()


# Payloads made up for the test, including deliberately broken JSON.
@SETTINGS
@given(st.lists(st.one_of(
    st.none(), st.just(b""), st.just(b"{bad"), st.just(b"[1]"), st.just(b"null"),
    st.builds(lambda i, t: ('{"comment_id": %s, "text": %s, "created_at": "2026-02-01T00:00:00Z"}'
                            % (i, t)).encode(),
              st.sampled_from(["1", "\"1\"", "1.5", "null"]), st.sampled_from(["\"x\"", "5", "null"]))),
    min_size=1, max_size=30))
def test_valid_and_dead_cover_every_message(spark, values):
    rows = [(v, i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "value binary, offset long").withColumn(
        "headers", F.lit(None).cast("array<struct<key:string,value:binary>>"))
    valid, dead = M.split_dead_letters(df)
    got = sorted([r.offset for r in valid.collect()] + [r.offset for r in dead.collect()])
    assert got == list(range(len(values)))
