"""Removing passages that repeat, by runs of consecutive sentences.

Every run of consecutive sentences with enough words is hashed and compared
over the whole corpus.  Each occurrence but the first takes its sentences out
of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from quill.llm.batches import slices
from quill.llm.columns import without
from quill.llm.tables import stored

LONG_SENTENCE = 50  # words that make one sentence a passage; shorter ones recur in ordinary prose
# A piece ends after a sentence mark with white space, or after a line break,
# so the pieces put together again are the text.
PIECE_END = r"(?<=[.!?]\s)|(?<=\n)"
MARK = re.compile(r"[.!?]\s|\n", re.ASCII)
DIGEST = 16  # bytes


def pieces(text: Column) -> Column:
    return F.split(text, PIECE_END)


def sentences(text: str) -> tuple[list[int], list[int], bytes]:
    """Places of the pieces with a word, their numbers of words, and digests
    that do not depend on case and white space."""
    places, counts, digests, start = [], [], [], 0
    for at, end in enumerate([*(m.end() for m in MARK.finditer(text)), len(text)]):
        words = text[start:end].lower().split()
        start = end
        if words:
            places.append(at)
            counts.append(len(words))
            digests.append(xxh3_128_digest(" ".join(words).encode()))
    return places, counts, b"".join(digests)


def spans(counts: list[int], least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run.  From each sentence a run takes in the next
    one, and more until it has ``least_words`` words; a long sentence is also
    one by itself.  Runs that grow backward are added where they differ, so
    that short last sentences of a passage are in one, too."""
    size, total = len(counts), np.r_[0, np.cumsum(counts, dtype=np.int64)]
    starts = np.arange(size)
    ends = np.maximum(starts + 2, np.searchsorted(total, total[:-1] + least_words))
    back_ends = starts + 1
    back = np.minimum(back_ends - 2, np.searchsorted(total, total[1:] - least_words, "right") - 1)
    new = (back >= 0) & (ends[back] != back_ends)
    long = np.flatnonzero(np.asarray(counts) >= LONG_SENTENCE)
    fits = ends <= size
    return np.r_[starts[fits], back[new], long], np.r_[ends[fits], back_ends[new], long + 1]


def runs(docs: DataFrame, least_words: int) -> DataFrame:
    """One row per run in the texts of ``id``, ``mark`` and ``text``: a 128-bit
    hash in ``a`` and ``b``, the places of its ``first`` and ``last`` sentence,
    and whether the same text had it ``before``."""
    schema = T.StructType([docs.schema["id"], docs.schema["mark"]] + [
        T.StructField(name, kind) for name, kind in (("a", T.LongType()), ("b", T.LongType()), ("first", T.IntegerType()),
                                                     ("last", T.IntegerType()), ("before", T.BooleanType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            rows, hashes, places, before = [], [], [], []
            for row, text in enumerate(part["text"].to_pylist()):
                at, counts, digests = sentences(text or "")
                if not at:
                    continue
                starts, ends = spans(counts, least_words)
                order = np.argsort(starts, kind="stable")
                starts, ends = starts[order], ends[order]
                met = set()
                for i, j in zip((starts * DIGEST).tolist(), (ends * DIGEST).tolist()):
                    digest = xxh3_128_digest(digests[i:j])
                    hashes.append(digest)
                    before.append(digest in met)
                    met.add(digest)
                at = np.array(at, np.int32)
                places.append(np.stack([at[starts], at[ends - 1]]))
                rows.append(np.full(len(starts), row))
            if not hashes:
                continue
            owner = part.select(["id", "mark"]).take(pa.array(np.concatenate(rows)))
            halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            first, last = np.concatenate(places, axis=1)
            yield pa.RecordBatch.from_arrays(
                [*owner.columns, pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(first), pa.array(last),
                 pa.array(before)], schema.names)

    return docs.select("id", "mark", "text").mapInArrow(run, schema)


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           least_words: int = 12) -> DataFrame:
    """Replaces ``text`` by what is left without repeated runs of whole
    sentences, and adds ``n_sentences`` and ``n_removed``.

    The first occurrence, by smallest id and then position, stays, so a
    document also loses what repeats only within it.  Runs are compared
    without case and with white space collapsed, and need ``least_words`` words
    together, or ``LONG_SENTENCE`` in a single sentence.  Null texts stay null
    with counts of 0.  Rows that share an id count as one document and keep
    what they have in common; rows with a null id only lose what repeats within
    them.  Existing columns named like the counts are replaced.
    """
    mark = F.hash(text).alias("mark")
    found = runs(docs.select(F.col(doc_id).alias("id"), mark, F.col(text).alias("text")), least_words)
    # Written first, so that the join can split a run that very many documents have.
    repeated = stored(found.where("id is not null and not before").groupBy("a", "b").agg(
        F.min("id").alias("owner"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-runs")
    covered = (found.join(repeated, ["a", "b"], "left").where("before or id > owner")
               .groupBy("id", "mark").agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("gone")))
    rest = [c for c in docs.columns if c not in ("n_sentences", "n_removed")]
    joined = docs.select(F.struct(*rest).alias("row"), F.col(doc_id).alias("own_id"), mark.alias("own_mark")).join(
        covered, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_mark") == F.col("mark")), "left")
    split = pieces(F.col("row")[text])
    left = F.when(F.col("gone").isNull(), F.col("row")[text]).otherwise(F.array_join(without(split, F.col("gone")), ""))
    return joined.select(*[(left if c == text else F.col("row")[c]).alias(c) for c in rest],
                         F.coalesce(F.size(split), F.lit(0)).alias("n_sentences"),
                         F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))
