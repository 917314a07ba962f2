"""Text and language normalization, tokens and size routing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() sees it: Java's Unicode-aware
# \s plus the information separators U+001C-U+001F.
WHITESPACE = r"(?U)[\s\x1c-\x1f]+"

# Length bounds of the size routes, in code points of the cleaned text.
LIGHT_BELOW = 32
HEAVY_FROM = 280


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text) -> Column:
    """Collapse each white-space run to one space, strip leading and trailing
    spaces, then lower-case.  Null stays null; cleaning twice changes nothing."""
    return F.lower(F.trim(F.regexp_replace(_col(text), WHITESPACE, " ")))


def clean_text_compat(text) -> Column:
    """The cleaner as first written: strip U+0020 only, lower-case, then replace
    each backslash followed by one or more letters 's' with a space.  Other
    white space is kept."""
    return F.regexp_replace(F.lower(F.trim(_col(text))), r"\\s+", " ")


def is_blank_compat(text) -> Column:
    """True when text is null or empty once U+0020 spaces are stripped."""
    t = _col(text)
    return t.isNull() | (F.length(F.trim(t)) == 0)


def stream_language(language) -> Column:
    """Language as the cleaner sets it: null becomes 'und', anything else is
    lower-cased (not trimmed; an empty value stays empty)."""
    return F.coalesce(F.lower(_col(language)), F.lit("und"))


def event_language(language) -> Column:
    """Language as the extractor emits it: null or empty becomes 'und', any
    other value is passed through."""
    lang = _col(language)
    return F.when(lang.isNull() | (lang == ""), F.lit("und")).otherwise(lang)


def tokens(text) -> Column:
    """Distinct non-empty pieces of the lower-cased text split on Unicode
    white space.  Punctuation stays attached, so 'great!' is its own token."""
    return F.array_distinct(F.array_remove(F.split(F.lower(_col(text)), WHITESPACE), ""))


def task_type(text, light_below: int = LIGHT_BELOW, heavy_from: int = HEAVY_FROM) -> Column:
    """Size route from the length of the (cleaned) text in code points."""
    n = F.length(_col(text))
    return (F.when(n < light_below, F.lit("light"))
            .when(n < heavy_from, F.lit("standard"))
            .otherwise(F.lit("heavy")))


def report_language_trimmed(language) -> Column:
    """Language trimmed of white space at both ends and lower-cased, 'und'
    when null or empty (regions such as 'en-us' stay distinct)."""
    lang = F.lower(F.regexp_replace(_col(language), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", ""))
    return F.when(lang.isNull() | (lang == ""), F.lit("und")).otherwise(lang)
