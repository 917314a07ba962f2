"""Small laws of detection and event formatting."""

import datetime as dt

from quill.operators import language
from quill.operators.clean import to_comment_events


def _profiles(spark):
    return spark.createDataFrame([("en", "the"), ("en", "and"), ("fr", "le"), ("fr", "et"), ("es", "el"),
                                  ("es", "la"), ("fr", "la")], "language string, word string")


def test_detection_ignores_case_and_repeats(spark):
    docs = spark.createDataFrame([
        (1, "The cat and the dog"), (2, "THE CAT AND THE DOG"), (3, "the the the and and"),
        (4, "le et la"), (5, "la"), (6, "nothing here"), (7, None)], "comment_id long, text string")
    got = {r.comment_id: r.detected_language for r in language.detect_languages(docs, _profiles(spark)).collect()}
    assert got[1] == got[2] == got[3] == "en"
    assert got[4] == "fr"
    assert got[5] == "es"          # one hit each for es and fr: the smaller code wins
    assert got[6] == got[7] == "und"


def test_event_formatting(spark):
    rows = [(1, 7, None, dt.datetime(2026, 2, 1, 12, 0, 0), None, None),
            (2, 7, "x", dt.datetime(2026, 2, 1, 12, 0, 0, 5), "", "null"),
            (3, 7, "y", dt.datetime(2026, 2, 1, 12, 0, 0, 123456), "EN", '{"a": 1}')]
    df = spark.createDataFrame(rows, "id long, user_id long, text string, created_at timestamp, "
                                     "language string, metadata string")
    got = {r.comment_id: r for r in to_comment_events(df).collect()}
    assert got[1].created_at == "2026-02-01T12:00:00" and got[1].text == "" and got[1].language == "und"
    assert got[1].metadata == "{}" and got[2].metadata == "{}" and got[3].metadata == '{"a": 1}'
    assert got[2].created_at == "2026-02-01T12:00:00.000005" and got[2].language == "und"
    assert got[3].created_at == "2026-02-01T12:00:00.123456" and got[3].language == "EN"


def test_trace_ids_lift_or_derive(spark):
    import hashlib

    from quill.operators.messages import trace_ids

    hdr = [("trace_id", b"abc123")]
    rows = [(b"1", b"{}", hdr), (b"1", b"{}", None), (b"1", b"{}", [("trace_id", b"")]), (None, None, None)]
    df = spark.createDataFrame(rows, "key binary, value binary, headers array<struct<key:string,value:binary>>")
    got = [(r.trace_id, r.derived) for r in trace_ids(df).collect()]
    assert got[0] == ("abc123", False)
    assert got[1] == got[2] == (hashlib.md5(b"1{}").hexdigest(), True)
    assert got[3] == (hashlib.md5(b"").hexdigest(), True)
