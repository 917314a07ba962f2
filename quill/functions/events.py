"""Raw comment events: time formatting, metadata defaults and JSON encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_timestamp(ts) -> Column:
    """Zone-less ISO text 'YYYY-MM-DDTHH:MM:SS', followed by '.ffffff' unless
    the microseconds are zero (the form Python's isoformat gives).  Formatted
    explicitly because to_json cuts timestamps to milliseconds."""
    t = _col(ts)
    micros = F.pmod(F.unix_micros(t), F.lit(1_000_000))
    fraction = F.when(micros == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss"), fraction)


def iso_instant(ts) -> Column:
    """ISO text with an explicit UTC offset, for results on the wire."""
    return F.concat(iso_timestamp(ts), F.lit("+00:00"))


# ISO-8601 date-time with optional fraction and optional 'Z' or +HH:MM offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def parse_instant(text) -> Column:
    """ISO-8601 text with optional fraction and optional 'Z' or +HH:MM offset
    to a timestamp; no zone means UTC (the session zone).  Digits beyond
    microseconds are cut.  Unparseable text gives null."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATETIME), t.try_cast("timestamp"))


def metadata_object(metadata) -> Column:
    """Metadata as JSON object text: '{}' when null, 'null' or empty."""
    m = _col(metadata)
    return F.when(m.isNull() | (F.trim(m).isin("null", "{}", "")), F.lit("{}")).otherwise(m)


# Fields of a raw comment event, in wire order.
EVENT_FIELDS = ("comment_id", "user_id", "text", "language", "created_at", "metadata")


def event_json(comment_id, user_id, text, language, created_at, metadata) -> Column:
    """JSON text of a raw event, with ``metadata`` (object text) embedded as a
    JSON value rather than as a string.  Metadata that does not parse becomes
    an empty object."""
    meta = F.coalesce(F.try_parse_json(_col(metadata)), F.parse_json(F.lit("{}")))
    return F.to_json(F.struct(
        _col(comment_id).alias("comment_id"), _col(user_id).alias("user_id"),
        _col(text).alias("text"), _col(language).alias("language"),
        _col(created_at).alias("created_at"), meta.alias("metadata")))
