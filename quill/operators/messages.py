"""Raw comment messages: validation, dead letters, decoding and encoding.

Messages are Kafka-shaped rows (key, value, topic, partition, offset,
timestamp, timestampType, headers).  Payloads are parsed once into a VARIANT,
so field types can be checked exactly (a JSON integer versus a string of
digits or a fraction) without a schema per version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quill.functions import events

KNOWN_VERSIONS = ("1", "2")
DEFAULT_VERSION = "1"

# Dead-letter reasons, in the order they are tested.
EMPTY_PAYLOAD = "empty_payload"
UNKNOWN_VERSION = "unknown_version"
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"

# The schema the first cleaner decoded with, fields in wire order.
COMPAT_SCHEMA = StructType([
    StructField("comment_id", LongType()),
    StructField("user_id", LongType()),
    StructField("text", StringType()),
    StructField("language", StringType()),
    StructField("created_at", StringType()),
])


def header(headers, name: str) -> Column:
    """Value of the first header called ``name`` as UTF-8 text, or null."""
    h = F.col(headers) if isinstance(headers, str) else headers
    return F.get(F.filter(h, lambda x: x["key"] == F.lit(name)), 0)["value"].cast("string")


def schema_version(headers="headers") -> Column:
    """The first ``schema_version`` header as text, '1' when absent."""
    return F.coalesce(header(headers, "schema_version"), F.lit(DEFAULT_VERSION))


def _field(payload: Column, name: str) -> Column:
    return F.try_variant_get(payload, f"$.{name}", "variant")


def _absent(field: Column) -> Column:
    return field.isNull() | F.is_variant_null(field)


def _is_integer(field: Column) -> Column:
    return F.schema_of_variant(field) == F.lit("BIGINT")


def _bad_id(field: Column) -> Column:
    """Present, not null, and not a JSON integer."""
    return ~_absent(field) & ~_is_integer(field)


def _as_string(field: Column) -> Column:
    """A string field, or a number as text."""
    return F.try_variant_get(field, "$", "string")


def _as_written(name: str, text: Column) -> Column:
    """``text``, read from field ``name`` of the message, with a fractional
    number in the digits of the message (parsing turns 1.50 into 1.5)."""
    numbers = F.regexp_extract_all(F.col("value").cast("string"), F.lit(rf'"{name}"\s*:\s*(-?\d[\d.eE+-]*)'), F.lit(1))
    equal = F.filter(numbers, lambda n: n.try_cast("double") == text.try_cast("double"))
    return F.when(text.rlike(r"^-?\d+[.eE]"), F.coalesce(F.get(equal, 0), text)).otherwise(text)


def _single_value(text: Column) -> Column:
    """Whether the text is one JSON value with nothing after it.  Parsers stop
    behind the first value, so the text is read as the only element of an array
    and as a field of an object: what could end one is an error in the other."""
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(in_array & in_object, F.lit(False))


def _reason(payload: Column) -> Column:
    cid, uid, txt, cat = (_field(payload, n) for n in ("comment_id", "user_id", "text", "created_at"))
    created = F.when(F.schema_of_variant(cat) == "STRING", _as_string(cat))
    return (
        F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit(EMPTY_PAYLOAD))
        .when(~F.col("schema_version").isin(*KNOWN_VERSIONS), F.lit(UNKNOWN_VERSION))
        .when(payload.isNull() | _bad_id(cid) | _bad_id(uid), F.lit(MALFORMED))
        .when(_absent(cid) | _absent(txt) | _absent(cat), F.lit(MISSING_FIELD))
        .when(events.parse_instant(created).isNull(), F.lit(BAD_TIMESTAMP))
    )


def with_validation(messages: DataFrame) -> DataFrame:
    """Adds ``schema_version``, the parsed ``payload`` and ``reason``: null for
    a valid message, else the first reason that applies.

    A payload must be one JSON object with nothing after it.  An object that
    repeats a field is malformed, as it doesn't say which value holds."""
    text = F.col("value").cast("string")
    payload = F.when(text.rlike(r"^\s*\{") & _single_value(text), F.try_parse_json(text))
    # Bound in a lambda, the payload is parsed once for all the checks on it,
    # also where a filter on the reason repeats this expression.
    checked = F.get(F.transform(F.array(payload), lambda p: F.named_struct(
        F.lit("payload"), p, F.lit("reason"), _reason(p))), 0)
    return (messages.withColumn("schema_version", schema_version("headers"))
            .withColumn("_checked", checked)
            .withColumns({"payload": F.col("_checked.payload"), "reason": F.col("_checked.reason")})
            .drop("_checked"))


def dead_letters(messages: DataFrame) -> DataFrame:
    """Messages that cannot be processed, with the first reason that applies."""
    return with_validation(messages).filter(F.col("reason").isNotNull()).drop("payload")


def valid_messages(messages: DataFrame) -> DataFrame:
    """Messages that pass validation, with ``schema_version`` and ``payload``."""
    return with_validation(messages).filter(F.col("reason").isNull())


def split_dead_letters(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, dead): together every input row exactly once."""
    v = with_validation(messages)
    return v.filter(F.col("reason").isNull()), v.filter(F.col("reason").isNotNull()).drop("payload")


def decode_events(valid: DataFrame, newest: bool = False, keep=(), keep_metadata: bool = False) -> DataFrame:
    """Typed event columns from validated messages: comment_id, user_id,
    text (a number reads as its digits), language, created_at (text as
    sent).  With ``newest`` the version-2 fields parent_id and platform are
    added; version-1 rows get nulls.  With ``keep_metadata`` the free-form
    metadata object is kept as JSON text (it is dropped by default)."""
    p = F.col("payload")
    cols = [
        F.try_variant_get(p, "$.comment_id", "bigint").alias("comment_id"),
        F.try_variant_get(p, "$.user_id", "bigint").alias("user_id"),
        _as_written("text", _as_string(_field(p, "text"))).alias("text"),
        _as_written("language", _as_string(_field(p, "language"))).alias("language"),
        _as_string(_field(p, "created_at")).alias("created_at"),
    ]
    if keep_metadata:
        cols.append(F.to_json(_field(p, "metadata")).alias("metadata"))
    if newest:
        v2 = F.col("schema_version") == "2"
        pid = _field(p, "parent_id")
        cols += [
            F.when(v2 & _is_integer(pid), F.try_variant_get(pid, "$", "bigint")).alias("parent_id"),
            F.when(v2, _as_written("platform", _as_string(_field(p, "platform")))).alias("platform"),
        ]
    return valid.select(*keep, *cols)


def decode_compat(messages: DataFrame, keep=()) -> DataFrame:
    """Decodes every message with the first cleaner's fixed schema and no
    validation: a field that does not fit its type is null, unparseable
    payloads give all nulls."""
    text = F.col("value").cast("string")
    parsed = F.when(_single_value(text), F.from_json(text, COMPAT_SCHEMA))
    strings = [f.name for f in COMPAT_SCHEMA if f.dataType == StringType()]
    return messages.select(*keep, "value", parsed.alias("c")).select(*keep, *[
        (_as_written(f, F.col("c")[f]) if f in strings else F.col("c")[f]).alias(f) for f in COMPAT_SCHEMA.names])


def trace_ids(messages: DataFrame) -> DataFrame:
    """Adds ``trace_id`` and ``derived``: the first non-empty ``trace_id``
    header, else the lower-case hex MD5 of key bytes followed by value bytes
    (a null taken as empty)."""
    given = header("headers", "trace_id")
    empty = F.lit(bytearray())
    derived_id = F.md5(F.concat(F.coalesce(F.col("key"), empty), F.coalesce(F.col("value"), empty)))
    has = given.isNotNull() & (F.length(given) > 0)
    return messages.withColumn("trace_id", F.when(has, given).otherwise(derived_id)) \
        .withColumn("derived", ~has)


def trace_header(trace_id="trace_id") -> Column:
    """Message headers carrying one ``trace_id`` header (null id, no header)."""
    t = F.col(trace_id) if isinstance(trace_id, str) else trace_id
    return F.when(t.isNotNull(), F.array(F.struct(
        F.lit("trace_id").alias("key"), t.cast("binary").alias("value")))
    ).cast("array<struct<key:string,value:binary>>")


def traced_headers() -> Column:
    """The message's headers with ``trace_id`` as their one trace header."""
    others = F.filter(F.coalesce("headers", F.array().cast("array<struct<key:string,value:binary>>")),
                      lambda h: ~h["key"].eqNullSafe(F.lit("trace_id")))
    return F.concat(others, trace_header())


def encode_messages(df: DataFrame, key: str = "comment_id", fields=None,
                    timestamps=(), trace_id: str | None = None) -> DataFrame:
    """Keyed messages: ``key`` is the decimal text of the key column and
    ``value`` the row as JSON (null fields left out).  Timestamp columns in
    ``timestamps`` are written as full-precision ISO text.  With
    ``trace_id`` the column is written as the message's trace header."""
    fields = list(fields or df.columns)
    cols = [events.iso_instant(c).alias(c) if c in timestamps else F.col(c) for c in fields]
    out = [F.col(key).cast("string").cast("binary").alias("key"),
           F.to_json(F.struct(*cols)).cast("binary").alias("value")]
    if trace_id:
        out.append(trace_header(trace_id).alias("headers"))
    return df.select(*out)
