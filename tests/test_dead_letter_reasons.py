"""Each dead-letter reason on hand-built messages."""

import pytest

from quill.operators import messages as M

GOOD = '{"comment_id": 1, "user_id": 2, "text": "hi", "created_at": "2026-02-01T00:00:00Z"}'

# Payloads and headers made up for the test, several deliberately broken.
CASES = [
    (None, None, "empty_payload"),
    ("", None, "empty_payload"),
    (GOOD, "7", "unknown_version"),
    ("{bad", None, "malformed"),
    ("null", None, "malformed"),
    ("[1, 2, 3]", None, "malformed"),
    (GOOD.replace('"comment_id": 1', '"comment_id": "12"'), None, "malformed"),
    (GOOD.replace('"comment_id": 1', '"comment_id": 1.5'), None, "malformed"),
    (GOOD.replace('"user_id": 2', '"user_id": "x"'), None, "malformed"),
    (GOOD.replace('"comment_id": 1, ', ''), None, "missing_field"),
    (GOOD.replace('"text": "hi", ', ''), None, "missing_field"),
    (GOOD.replace('"text": "hi"', '"text": null'), None, "missing_field"),
    (GOOD.replace('2026-02-01T00:00:00Z', 'nope'), None, "bad_timestamp"),
    (GOOD.replace('2026-02-01T00:00:00Z', '2026-02-30T00:00:00'), None, "bad_timestamp"),
    (GOOD, None, None),
    (GOOD, "2", None),
    (GOOD.replace('"text": "hi"', '"text": 123'), None, None),
    (GOOD.replace('"text": "hi"', '"text": "   "'), "1", None),
    (GOOD.replace('}', ', "extra": {"a": 1}}'), None, None),
    (GOOD.replace('2026-02-01T00:00:00Z', '2026-02-01T00:00:00.5+02:00'), None, None),
    (GOOD.replace('"user_id": 2', '"user_id": null'), None, None),
]


@pytest.fixture(scope="module")
def reasons(spark):
    rows = []
    for i, (value, version, _) in enumerate(CASES):
        headers = [("schema_version", version.encode())] if version else None
        rows.append((i, value.encode() if value is not None else None, headers))
    df = spark.createDataFrame(rows, "offset long, value binary, headers array<struct<key:string,value:binary>>")
    return {r.offset: r.reason for r in M.with_validation(df).select("offset", "reason").collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reason(reasons, i):
    assert reasons[i] == CASES[i][2], CASES[i]


def test_number_text_reads_as_digits(spark):
    df = spark.createDataFrame([(GOOD.replace('"text": "hi"', '"text": 123').encode(), None)],
                               "value binary, headers array<struct<key:string,value:binary>>")
    assert M.decode_events(M.valid_messages(df)).first().text == "123"
