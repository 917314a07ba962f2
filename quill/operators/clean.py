"""From source rows to raw events, and from events to cleaned, routed comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quill.functions import events, text as T


def to_comment_events(comments: DataFrame) -> DataFrame:
    """Source rows as the extractor publishes them: ``id`` becomes
    ``comment_id``; null text becomes ''; null or empty language becomes
    'und'; ``created_at`` becomes zone-less ISO text; metadata becomes JSON
    object text ('{}' when null, 'null' or '{}')."""
    return comments.select(
        F.col("id").alias("comment_id"),
        "user_id",
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        T.event_language("language").alias("language"),
        events.iso_timestamp("created_at").alias("created_at"),
        events.metadata_object("metadata").alias("metadata"),
    )


def drop_blank_text(df: DataFrame, text: str = "text", compat: bool = False) -> DataFrame:
    """Drops rows whose text is null or empty once white space is removed.
    With ``compat`` only U+0020 counts as white space, so text made of tabs
    and newlines is kept, as the first cleaner did."""
    if compat:
        return df.filter(~T.is_blank_compat(text))
    return df.filter(F.length(T.clean_text(text)) > 0)


def clean_comments(df: DataFrame, compat: bool = False, keep=()) -> DataFrame:
    """Validated events to cleaned, routed comments.

    Default: white-space runs become one space, the text is trimmed and
    lower-cased, and rows whose cleaned text is empty are dropped.  With
    ``compat=True`` the cleaner behaves as first written: only U+0020 is
    trimmed, tab-only text is kept, and the literal two-character sequence
    backslash-s (repeated s) becomes a space.  Language: null as 'und',
    otherwise lower-cased.  ``task_type`` routes by cleaned length.
    Columns in ``keep`` are carried through.
    """
    if compat:
        kept = df.filter(~T.is_blank_compat("text"))
        cleaned = T.clean_text_compat("text")
    else:
        cleaned = T.clean_text("text")
        kept = df
    out = kept.select(
        "comment_id", "user_id",
        cleaned.alias("text"),
        T.stream_language("language").alias("language"),
        "created_at",
        *keep,
    )
    if not compat:
        out = out.filter(F.col("text").isNotNull() & (F.length("text") > 0))
    return out.withColumn("task_type", T.task_type("text"))


def cleaned_source_comments(comments: DataFrame, keep=()) -> DataFrame:
    """The source table as the extractor emits it, then cleaned and routed:
    the common input of the comment reports.  ``keep`` names source columns
    to carry along (``created_at`` is kept as a timestamp in
    ``created_ts``)."""
    cols = [c for c in keep if c not in ("created_at",)]
    ev = comments.select(
        F.col("id").alias("comment_id"), "user_id",
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        T.event_language("language").alias("language"),
        F.col("created_at").alias("created_ts"),
        F.lit(None).cast("string").alias("created_at"),
        *cols,
    )
    return clean_comments(ev, keep=["created_ts", *cols])
