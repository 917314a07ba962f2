"""Removing every byte that an earlier copy of 100 bytes covers.

Texts are parsed as in prefix-free parsing.  A rolling hash over short strings
triggers phrase ends: each window of 100 bytes belongs to the phrase whose
trigger is the smallest hash inside it, so equal windows belong to equal places
of equal phrases wherever they stand.  Suffix order is only needed as far as
the first 100 bytes, and comes from the dictionary and the parse:

- A phrase with its look-ahead is a dictionary entry.  All but the first
  occurrence of an entry are repeats as a whole, whatever their length.
- Only first occurrences whose trigger string, with half of the rest of a window
  on its left or right, also stands in another entry can share part of their
  windows.  Their dictionary suffixes are grouped by the hash of their first 100
  bytes.

So highly repetitive text costs a row per phrase, and unique text ends after
the first step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quill.llm.batches import slices
from quill.llm.tables import stored

TRIGGER = 32  # bytes of a trigger string
PART = 1 << 20  # bytes worked on at once
PLACE_BITS = np.uint64(21)  # enough for a place in a part

_random = np.random.default_rng(20260201)
BYTE_VALUES = _random.integers(0, 1 << 63, (2, 256), np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _short(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(32)).astype(np.uint32).view(np.int32)


class SubstringHashes:
    """Hashes of any substrings of ``data``, by prefix sums."""

    up = _powers(BASE, PART + 1)
    down = _powers(INVERSE, PART + 1)

    def __init__(self, data: np.ndarray, table: int):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[table][data] * self.up[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stops] - self.sums[starts]) * self.down[starts])

    def all_of(self, size: int) -> np.ndarray:
        return _mixed((self.sums[size:] - self.sums[:-size]) * self.down[:len(self.sums) - size])


def find_phrases(data: np.ndarray, window: int, usable: np.ndarray):
    """Start, number of windows, trigger hash and entry hash of each phrase,
    then the hashes of the trigger with half a window's rest on the left and on
    the right, -1 where no window of the phrase holds so much.  ``usable`` says
    where a window may start."""
    triggers = SubstringHashes(data, 0)
    places = np.arange(len(data) - TRIGGER + 1, dtype=np.uint64)
    least = (triggers.all_of(TRIGGER) >> PLACE_BITS << PLACE_BITS) | places
    wanted, reach = window - TRIGGER + 1, 1
    while 2 * reach <= wanted:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < wanted:
        least = np.minimum(least[:reach - wanted], least[wanted - reach:])
    at = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    at = np.where(usable, at, -1)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    count = np.diff(np.r_[first, len(at)])
    real = at[first] >= 0
    first, count = first[real], count[real]
    anchor = at[first]
    half = (window - TRIGGER) // 2
    sides = []
    for begin, held in ((anchor - half, first <= anchor - half), (anchor, first + count - 1 >= anchor - half)):
        begin = np.where(held, begin, first)
        sides.append(np.where(held, _short(triggers.of(begin, begin + TRIGGER + half)) & 0x7FFFFFFF, -1).astype(np.int32))
    return (first, count, triggers.of(anchor, anchor + TRIGGER),
            SubstringHashes(data, 1).of(first, first + count + window - 1), *sides)


def _parts(batch: pa.RecordBatch, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of up to ``PART``, where a window may start, the row of each byte
    and each row's offset.  A longer text comes in parts that overlap."""
    base = 0
    for rows in slices(batch, "text", PART):
        texts = [(t or "").encode() for t in rows["text"].to_pylist()]
        sizes = np.array([len(t) for t in texts])
        joined = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum(sizes)
        for begin in range(0, max(1, len(joined) - window + 1), PART - window + 1):
            data = joined[begin:begin + PART]
            if len(data) < window:
                continue
            starts = np.arange(begin, begin + len(data) - window + 1)
            row = np.searchsorted(ends, starts, "right")
            yield data, starts + window <= ends[row], row + base, starts - (ends - sizes)[row]
        base += rows.num_rows


def _phrase_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch, [("doc_id", "ascending"), ("row_key", "ascending")],
                                               null_placement="at_start"))
            for data, usable, row, place in _parts(batch, window):
                first, count, trigger, entry, left, right = find_phrases(data, window, usable)
                # Occurrences after the first in this part are repeats already.
                # They get keys of their own, so copies don't meet in one task.
                again = np.ones(len(first), bool)
                again[np.unique(trigger ^ _mixed(entry), return_index=True)[1]] = False
                trigger = np.where(again, _mixed(trigger + np.arange(len(first), dtype=np.uint64)), trigger)
                owner = pa.array(row[first])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(owner), batch["row_key"].take(owner), pa.array(place[first]),
                     pa.array(count.astype(np.int32)), pa.array(_short(trigger)), pa.array(entry.view(np.int64)),
                     pa.array(left), pa.array(right), pa.array(again)],
                    ["doc_id", "row_key", "start", "count", "trigger", "entry", "left", "right", "again"])
    return run


def _suffix_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch["text"].to_pylist()):
                data, found = np.frombuffer(text.encode(), np.uint8), batch["phrases"][i].values
                begin, count = (found.field(j).to_numpy(zero_copy_only=False).astype(np.int64) for j in (0, 1))
                places = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
                for low in range(0, len(data), PART - window + 1):
                    some = places[(places >= low) & (places < low + PART - window + 1)]
                    if not len(some):
                        continue
                    part = data[low:low + PART]
                    hashes = [SubstringHashes(part, t).of(some - low, some - low + window).view(np.int64) for t in (0, 1)]
                    owner = pa.array(np.full(len(some), i))
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(owner), batch["row_key"].take(owner), pa.array(some), *map(pa.array, hashes)],
                        ["doc_id", "row_key", "start", "a", "b"])
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text"):
            kept, removed, runs = [], [], []
            for text, spans in zip(rows["text"].to_pylist(), rows["spans"].to_pylist()):
                data, pieces, at, gone, count = (text or "").encode(), [], 0, 0, 0
                stop = -1
                for begin, end in sorted((s["start"], s["stop"]) for s in spans or ()):
                    if begin > stop:
                        pieces.append(data[at:begin])
                        count += 1
                        gone += end - begin
                        at = stop = end
                    elif end > stop:
                        gone += end - stop
                        at = stop = end
                kept.append(b"".join([*pieces, data[at:]]))
                removed.append(gone)
                runs.append(count)
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                ["doc_id", "kept", "n_removed", "n_spans"])


def _elsewhere(side: str):
    """Whether another entry has the same trigger and the same bytes on that side."""
    same = Window.partitionBy("trigger", side)
    return (F.col(side) >= 0) & (F.min("entry").over(same) != F.max("entry").over(same))


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 100) -> DataFrame:
    """Per document ``doc_id``, ``kept`` (the remaining bytes), ``n_removed``
    and ``n_spans`` (maximal removed runs).

    A byte goes if any string of ``window`` bytes over it also starts earlier:
    in a document with a smaller id, or further up in the same one.  Matches
    never cross documents.  Null texts are empty.  Null ids come first; rows
    that share an id are ordered by a hash of their text, and wholly equal rows
    count as one document and stay alike.  Other columns are ignored.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("row_key"), F.col(text).alias("text"))
    phrases = keyed.mapInArrow(_phrase_rows(window), f"doc_id {kind}, row_key long, start long, count int, "
                                                     "trigger int, entry long, left int, right int, again boolean")
    order = Window.partitionBy("trigger", "entry").orderBy("doc_id", "row_key", "start")
    first = F.first(F.struct("row_key", "start")).over(order)
    # One exchange by trigger serves all the windows below.
    marks = (phrases.repartition("trigger").withColumn("repeat", F.col("again") | (first != F.struct("row_key", "start")))
             .withColumn("shared", _elsewhere("left") | _elsewhere("right"))
             .where("repeat or shared").select("doc_id", "row_key", "start", "count", "repeat"))
    marks = stored(marks, "phrase-marks")
    unsure = marks.where("not repeat").groupBy("row_key").agg(F.collect_set(F.struct("start", "count")).alias("phrases"))
    suffixes = keyed.join(unsure, "row_key").select("doc_id", "row_key", "text", "phrases").mapInArrow(
        _suffix_rows(window), f"doc_id {kind}, row_key long, start long, a long, b long")
    same = Window.partitionBy("a", "b").orderBy("doc_id", "row_key", "start")
    later = suffixes.withColumn("first", F.first(F.struct("row_key", "start")).over(same)).where(
        "first != struct(row_key, start)")
    spans = (marks.where("repeat").select("row_key", "start", (F.col("start") + F.col("count") + window - 1).alias("stop"))
             .unionByName(later.select("row_key", "start", (F.col("start") + window).alias("stop")))
             .groupBy("row_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans")))
    return keyed.join(spans, "row_key", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, f"doc_id {kind}, kept binary, n_removed long, n_spans long").withColumnRenamed("doc_id", doc_id)
