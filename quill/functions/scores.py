"""Lexicon scores for sentiment and toxicity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Positive lexicon for sentiment, and its saturation: 3 distinct hits score 1.
POSITIVE_WORDS = ("good", "great", "love", "excellent", "happy")
POSITIVE_SATURATION = 3
# Toxic lexicon for toxicity, and its saturation: 2 distinct hits score 1.
TOXIC_WORDS = ("hate", "stupid", "idiot", "worst")
TOXIC_SATURATION = 2


def lexicon_hits(token_array: Column, words=POSITIVE_WORDS) -> Column:
    """Number of distinct lexicon words among the (distinct) tokens."""
    lexicon = F.array(*[F.lit(w) for w in words])
    return F.size(F.array_intersect(token_array, lexicon))


def saturated(hits: Column, saturation: int) -> Column:
    """min(1, hits / saturation) as a double."""
    return F.least(F.lit(1.0), hits.cast("double") / F.lit(float(saturation)))


def sentiment_score(token_array: Column, words=POSITIVE_WORDS,
                    saturation: int = POSITIVE_SATURATION) -> Column:
    return saturated(lexicon_hits(token_array, words), saturation)


def toxicity_score(token_array: Column, words=TOXIC_WORDS,
                   saturation: int = TOXIC_SATURATION) -> Column:
    return saturated(lexicon_hits(token_array, words), saturation)
