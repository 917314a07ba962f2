"""Deterministic hashes that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_bucket(value) -> Column:
    """A number in [0, 1): the first 8 hex digits of the lower-case MD5 of the
    value's decimal text, read as an unsigned integer, divided by 2^32."""
    v = F.col(value) if isinstance(value, str) else value
    head = F.substring(F.md5(v.cast("string")), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(4294967296.0)


def text_hash(text) -> Column:
    """Lower-case hexadecimal SHA-256 of the text's UTF-8 bytes."""
    t = F.col(text) if isinstance(text, str) else text
    return F.sha2(t, 256)
