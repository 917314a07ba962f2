"""Finding benchmark items inside training texts.

An inverted index of the test items holds BM25 impacts, with the largest impact
of each term in each block of items.  Every passage of every text is a query.
Block-max WAND finds all items whose score reaches a share of the score that
the item gets against itself; most passages end at the sums of block maxima.  A hit counts once the item's question and answer are
also found in the words around the passage.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quill.llm.batches import slices

WORD = re.compile(r"\w+")
K1, B = 1.2, 0.75
BLOCK = 8  # items that share an upper bound
PASSAGE = 64  # words, or the longest item
SHINGLE = 5
INDEX_WORDS = 2_000_000  # words of items that one index holds; more items take further indexes
LEAKS = "array<struct<item: string, score: double, question: double, answer: double>>"


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if size else set()


Item = tuple[str, list[str], list[str]]


def split_words(items: list[tuple[str, str, str]]) -> list[Item]:
    """Items as words, without those that are too short to tell a leak."""
    split = [(item, words_of(question), words_of(answer)) for item, question, answer in items]
    return [x for x in split if len(x[1]) + len(x[2]) >= SHINGLE]


@dataclass
class TermStatistics:
    """What BM25 has to know about all items, however many indexes hold them."""

    items: int = 0
    words: int = 0
    found: Counter = field(default_factory=Counter)  # items that hold a term

    def add(self, items: list[Item]) -> TermStatistics:
        for _, question, answer in items:
            self.items += 1
            self.words += len(question) + len(answer)
            self.found.update({*question, *answer})
        return self


class ItemIndex:
    """BM25 index over (id, question, answer) items.  Impacts are divided by
    the item's score against itself, so that one threshold fits all items.
    ``known`` has the statistics if these are not all items."""

    def __init__(self, items: list[tuple[str, str, str]], known: TermStatistics | None = None):
        self.items = split_words(items)
        known = known or TermStatistics().add(self.items)
        self.items.sort(key=lambda x: (len(x[1]) + len(x[2]), x))  # alike in length, so in impacts
        counts = [Counter(question + answer) for _, question, answer in self.items]
        lengths = [sum(c.values()) for c in counts]
        self.longest = max(lengths, default=0)
        mean = known.words / max(1, known.items)
        held = {term for c in counts for term in c}
        rarity = {term: math.log(1 + (known.items - n + 0.5) / (n + 0.5)) for term in held for n in [known.found[term]]}
        postings = defaultdict(list)
        for number, (c, length) in enumerate(zip(counts, lengths)):
            impact = {t: rarity[t] * n * (K1 + 1) / (n + K1 * (1 - B + B * length / mean)) for t, n in c.items()}
            own = sum(impact.values())
            for term, value in impact.items():
                postings[term].append((number, value / own))
        self.terms = {term: i + 1 for i, term in enumerate(postings)}  # 0: not in any item
        self.postings = [[], *postings.values()]
        self.most = [max((v for _, v in p), default=0.0) for p in self.postings]
        self.block_most = []
        for posting in self.postings:
            blocks: dict[int, float] = defaultdict(float)
            for number, value in posting:
                blocks[number // BLOCK] = max(blocks[number // BLOCK], value)
            self.block_most.append(blocks)
        self.block_ids = [np.array(list(b), np.int64) for b in self.block_most]
        self.block_values = [np.array(list(b.values())) for b in self.block_most]

    def can_reach(self, terms: list[int], least: float) -> bool:
        """Whether the block maxima of the terms add up to ``least`` in any block."""
        if not terms:
            return False
        return np.bincount(np.concatenate([self.block_ids[t] for t in terms]),
                           np.concatenate([self.block_values[t] for t in terms])).max() >= least

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """All items that score at least ``least``, by block-max WAND."""
        end = len(self.items)
        cursors = [[self.postings[t][0][0], 0, t] for t in terms]  # next item, its place, term
        hits = []

        def advance(cursor, item):
            posting = self.postings[cursor[2]]
            place = bisect_left(posting, (item,), cursor[1])
            cursor[:2] = (posting[place][0] if place < len(posting) else end), place

        while True:
            cursors.sort()
            bound, pivot = 0.0, None
            for i, (item, _, term) in enumerate(cursors):
                if item == end:
                    break
                bound += self.most[term]
                if bound >= least:
                    pivot = item
                    break
            if pivot is None:
                return hits
            upto = i + 1
            while upto < len(cursors) and cursors[upto][0] == pivot:
                upto += 1
            for cursor in cursors[:upto]:
                if cursor[0] < pivot:
                    advance(cursor, pivot)
            here = cursors[:upto]
            block = pivot // BLOCK
            if sum(self.block_most[c[2]].get(block, 0.0) for c in here) >= least:
                score = sum(self.postings[c[2]][c[1]][1] for c in here if c[0] == pivot)
                if score >= least:
                    hits.append((pivot, score))
                after = pivot + 1
            else:  # no item of this block can reach the threshold before another term joins
                after = max(pivot + 1, min([(block + 1) * BLOCK] + [c[0] for c in cursors[upto:]]))
            for cursor in here:
                if cursor[0] < after:
                    advance(cursor, after)

    def leaks(self, text: str | None, least: float, overlap: float) -> list[dict]:
        """Verified items of one text, each with its best passage."""
        words = words_of(text)
        get = self.terms.get
        terms = [get(w, 0) for w in words]
        size = max(PASSAGE, self.longest)
        step = size // 2
        found: dict[int, dict] = {}
        for begin in range(0, max(1, len(words) - step), step):
            stop = min(begin + size, len(words))
            query = list(set(terms[begin:stop]) - {0})
            if not self.can_reach(query, least):
                continue
            near = words[max(0, begin - size):stop + size]
            for number, score in self.search(query, least):
                if number in found and found[number]["score"] >= score:
                    continue
                item, question, answer = self.items[number]
                shares = []
                for part in (question, answer):
                    wanted = _shingles(part, SHINGLE)
                    there = _shingles(near, min(SHINGLE, len(part)))
                    shares.append(len(wanted & there) / len(wanted) if wanted else 1.0)
                if min(shares) >= overlap:
                    found[number] = {"item": item, "score": float(score), "question": shares[0], "answer": shares[1]}
        return [found[number] for number in sorted(found)]


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", output: str = "leaks",
               least_score: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """Adds the benchmark items that each whole text contains, with the score
    and the shares of the question's and the answer's five-word shingles found.

    ``items`` has ``item_id``, ``question`` and ``answer``; nulls are empty and
    an empty part counts as found.  Items under five words can't tell a leak
    and are skipped.  The items come here in groups of bounded size, one index
    each, and the texts pass the indexes one after the other without a shuffle.
    An existing column named ``output`` is replaced.
    """
    docs = docs.drop(output)
    schema = T.StructType([*docs.schema, T.StructField(output, T._parse_datatype_string(LEAKS))])
    kind = pa.list_(pa.struct([("item", pa.string()), ("score", pa.float64()), ("question", pa.float64()),
                               ("answer", pa.float64())]))
    sized = items.select(F.col("item_id").cast("string"), "question", "answer")
    length = F.size(F.split(F.concat_ws(" ", "question", "answer"), r"\s+"))
    groups = 1 + (sized.agg(F.sum(length)).first()[0] or 0) // INDEX_WORDS
    found = docs.withColumn(output, F.lit(None).cast(LEAKS))

    def items_of(group: int) -> list[tuple[str, str, str]]:
        mine = sized.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(groups)) == group)
        return sorted(tuple(v or "" for v in row) for row in mine.collect())

    known = TermStatistics()
    for group in range(groups):
        known.add(split_words(items_of(group)))
    for group in range(groups):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(items_of(group), known))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, text):
                    leaks = [(old or []) + index.value.leaks(t, least_score, overlap)
                             for t, old in zip(part[text].to_pylist(), part[output].to_pylist())]
                    yield part.set_column(part.schema.get_field_index(output), output, pa.array(leaks, kind))

        found = found.mapInArrow(run, schema)
    return found


def split_items(benchmark: DataFrame) -> DataFrame:
    """Items given as one text: the last sentence is the answer, what stands
    before it the question."""
    parts = F.split(F.trim("text"), r"(?<=[.!?])\s+")
    return benchmark.select("item_id", F.array_join(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), " ").alias("question"),
                            F.element_at(parts, -1).alias("answer"))
