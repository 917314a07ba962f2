"""Byte-level BPE encoding and decoding of whole texts.

Each match of the split pattern is merged on its own.  Its pairs wait in a
rank queue: one bucket of positions per merge rank, with the non-empty buckets
marked in a two-level bitmap.  Finding the next merge is two find-first-set
steps whatever the length of the match, so a megabyte without a space costs as
much per byte as prose.  Results equal those of the tiktoken library.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import islice
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quill.llm.batches import list_array, slices

# Splits like the pattern published with the rank files; possessive, so faster.
SPLIT_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

GROUP = 8  # a bitmap word marks 2 ** GROUP ranks
IN_GROUP = (1 << GROUP) - 1
BIT = [1 << i for i in range(1 << GROUP)]
CACHED_WORDS = 1_200_000  # encoded words a worker remembers, about 200 MB
CACHED_CHARS = 40  # longer words are rare and not remembered
MATCHES_AT_ONCE = 100_000
LONG_TEXT = 1 << 20
DECODED_AT_ONCE = 500  # texts


class BytePairEncoder:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file's content."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self.sizes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        self.sizes[list(self.ranks.values())] = [len(token) for token in self.ranks]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.pool = np.frombuffer(b"".join(sorted(self.ranks, key=self.ranks.get)), np.uint8)
        self.pattern = regex.compile(pattern)
        self.marks = [0] * ((len(self.sizes) >> GROUP) + 1)  # bitmap of non-empty buckets, empty between calls
        self.known: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> bytes:
        """Token ids of one match of the split pattern, as packed 32-bit numbers."""
        rank_of, marks = self.ranks.get, self.marks
        whole = rank_of(piece)
        if whole is not None:
            return pack("i", whole)
        size = len(piece)
        after = [*range(1, size + 1), size]  # start of the next part
        before = [*range(-1, size)]
        waiting = [None] * (size + 1)  # rank of the pair that starts here
        buckets: dict[int, list[int]] = {}  # positions by rank
        groups = 0  # bitmap of non-zero words in marks
        live = 0  # pairs that can still be merged
        pairs = zip(range(size - 1), range(2, size + 1))  # start and end of each new pair
        while True:
            for i, end in pairs:
                if waiting[i] is not None:
                    live -= 1
                rank = waiting[i] = rank_of(piece[i:end])
                if rank is None:
                    continue
                live += 1
                if rank in buckets:
                    heappush(buckets[rank], i)
                else:
                    buckets[rank] = [i]
                    group = rank >> GROUP
                    marks[group] |= BIT[rank & IN_GROUP]
                    groups |= BIT[group]
            if not live:
                for rank in buckets:  # only stale entries are left
                    marks[rank >> GROUP] = 0
                break
            group = (groups & -groups).bit_length() - 1
            word = marks[group]
            lowest = word & -word
            rank = group << GROUP | (lowest.bit_length() - 1)
            bucket = buckets[rank]
            i = heappop(bucket)
            if not bucket:
                del buckets[rank]
                marks[group] = word ^ lowest
                if word == lowest:
                    groups ^= 1 << group
            if waiting[i] != rank:  # a neighbour was merged meanwhile
                pairs = ()
                continue
            gone = after[i]
            end = after[i] = after[gone]
            before[end] = i
            live -= 1 if waiting[gone] is None else 2
            waiting[i] = waiting[gone] = None
            left = before[i]
            if end == size:
                pairs = ((left, end),) if i else ()
            else:
                pairs = ((left, end), (i, after[end])) if i else ((i, after[end]),)
        ids, i = array("i"), 0
        while i < size:
            ids.append(self.ranks[piece[i:after[i]]])
            i = after[i]
        return ids.tobytes()

    def word(self, text: str) -> bytes:
        ids = self.merge(text.encode())
        if len(text) <= CACHED_CHARS:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[text] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        known, word = self.known.get, self.word
        if len(text) <= LONG_TEXT:
            return np.frombuffer(b"".join([known(m) or word(m) for m in self.pattern.findall(text)]), np.int32)
        matches = (m.group() for m in self.pattern.finditer(text))
        parts = []
        while some := list(islice(matches, MATCHES_AT_ONCE)):
            parts.append(b"".join([known(m) or word(m) for m in some]))
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that the ids stand for, and where each id's bytes end."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes, dtype=np.int64)
        total = int(ends[-1]) if len(ends) else 0
        return self.pool[np.arange(total) + np.repeat(self.starts[ids] - (ends - sizes), sizes)], ends


@lru_cache(maxsize=2)
def encoder(rank_file: bytes) -> BytePairEncoder:
    """One encoder per worker and rank file; it keeps the words it has met."""
    return BytePairEncoder(rank_file)


def _with_field(docs: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in docs.schema if f.name != name] + [T.StructField(name, kind)])


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Adds the token ids of each whole text, without special tokens.

    A null or empty text gives an empty list.  An existing column named ``ids``
    is replaced; all others are kept.  The rank file is read here and sent to
    the tasks, so it need not exist on their machines.
    """
    ranks = _shared(docs, tokenizer_file)
    kept = [c for c in docs.columns if c != ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(ranks.value)
        for batch in batches:
            for part in slices(batch, text):
                lists = list_array([bpe.encode(t or "") for t in part[text].to_pylist()], pa.int32())
                yield pa.RecordBatch.from_arrays([part[c] for c in kept] + [lists], [*kept, ids])

    return docs.mapInArrow(run, _with_field(docs, ids, T.ArrayType(T.IntegerType(), False)))


def decode(tokens: DataFrame, tokenizer_file: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Turns lists of token ids back into the bytes they stand for, in place of
    the ids; null gives empty bytes.  An existing column named ``decoded`` is
    replaced."""
    ranks = _shared(tokens, tokenizer_file)
    rest = tokens.drop(decoded)
    kept = [c for c in rest.columns if c != ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_AT_ONCE):
                part = batch.slice(start, DECODED_AT_ONCE)
                bounds = np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(part[ids]), 0).to_numpy())]
                data, ends = bpe.decode(part[ids].flatten().to_numpy())
                offsets = np.r_[0, ends][bounds].astype(np.int32)
                texts = pa.BinaryArray.from_buffers(pa.binary(), part.num_rows,
                                                    [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([part[c] for c in kept] + [texts], [*kept, decoded])

    schema = T.StructType([f for f in rest.schema if f.name != ids] + [T.StructField(decoded, T.BinaryType())])
    return rest.mapInArrow(run, schema)


def _shared(frame: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, "rb") as file:
        return frame.sparkSession.sparkContext.broadcast(file.read())
