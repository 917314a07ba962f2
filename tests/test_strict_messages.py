"""Payloads are read strictly, and text keeps the digits that were sent."""

import pytest
from pyspark.sql import functions as F

from quill.functions import events
from quill.operators import messages as M

# Made-up payloads.
REST = '"user_id": 2, "created_at": "2026-02-01T00:00:00.123456789Z"}'
GOOD = '{"comment_id": 1, "text": "a", ' + REST
PAYLOADS = {
    GOOD: None,
    " " + GOOD + "\n": None,
    GOOD + " trailing": "malformed",
    GOOD + '{"a": 1}': "malformed",
    GOOD + ", {}": "malformed",
    GOOD + "] }": "malformed",
    GOOD + "} ]": "malformed",
    '{"comment_id": 1, "comment_id": 1, "text": "a", ' + REST: "malformed",
    "[" + GOOD + "]": "malformed",
    '{"comment_id": 1, ' + REST: "missing_field",
    GOOD.replace("00:00:00", "00:61:00"): "bad_timestamp",
    "": "empty_payload",
}


def _messages(spark, payloads):
    rows = spark.createDataFrame([(p,) for p in payloads], "text string")
    headers = F.array().cast("array<struct<key:string,value:binary>>")
    return rows.select("text", F.encode("text", "UTF-8").alias("value"), headers.alias("headers"))


def test_reasons(spark):
    got = {r.text: r.reason for r in M.with_validation(_messages(spark, PAYLOADS)).select("text", "reason").collect()}
    assert got == PAYLOADS


@pytest.mark.parametrize("digits", ["1.50", "1e5", "-0.10", "7"])
def test_number_text_keeps_its_digits(spark, digits):
    rows = _messages(spark, [GOOD.replace('"a"', digits)])
    assert M.decode_events(M.valid_messages(rows)).first().text == digits
    assert M.decode_compat(rows).first().text == digits


def test_compat_gives_nulls_for_text_after_the_object(spark):
    assert M.decode_compat(_messages(spark, [GOOD + " trailing"])).first().comment_id is None


def test_long_fractions_are_cut_to_microseconds(spark):
    rows = spark.createDataFrame([("2026-02-01T00:00:00.123456789+01:00",), ("2026-02-30T00:00:00Z",), ("2026",)], "t string")
    got = [r[0] for r in rows.select(F.unix_micros(events.parse_instant("t"))).collect()]
    assert got == [1769900400123456, None, None]
