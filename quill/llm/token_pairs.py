"""Which tokens of two tokenizers end together in the same text, and how often.

Two tokens that end together share their last bytes, so one is a suffix of the
other.  The distinct pairs therefore never outnumber the bytes of both
vocabularies, however large the corpus is.  That bounds all that is broadcast
or sent to the driver here: a minimal perfect hash of the pairs and dense
vectors with one number per pair.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quill.llm.batches import packed, slices
from quill.llm.perfect_hash import PerfectHash
from quill.llm.tables import stored

# Both kinds of tokenizer start a new token at a single space before a visible character.
CUT = re.compile(r"(?<=[^ ]) (?=\S)")
SLICE_BYTES = 1 << 20
ALIGNED_BYTES = 1 << 18  # of packed ids at once
REMEMBERED = 500_000  # words a worker remembers, about 150 MB
REMEMBERED_CHARS = 40  # longer ones are rare and not remembered
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one letter: visible Latin-1
    characters stand for themselves, all other bytes follow from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """The bytes of each id of a tokenizer, and how ids are packed."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.kind = np.min_scalar_type(len(tokens) - 1)

    def pack(self, ids: list[list[int]], texts: list[bytes]) -> list[bytes | None]:
        """Each list as bytes; None where the ids do not spell their text."""
        numbers = np.fromiter(chain.from_iterable(ids), self.kind)
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64))
        spelled = b"".join(map(self.tokens.__getitem__, chain.from_iterable(ids)))
        spelled_ends = np.r_[0, np.cumsum(self.sizes[numbers])][ends].tolist()
        data, ends = numbers.tobytes(), (ends * self.kind.itemsize).tolist()
        return [data[i:j] if spelled[k:m] == text else None
                for i, j, k, m, text in zip([0, *ends], ends, [0, *spelled_ends], spelled_ends, texts)]


class TwoTokenizers:
    """A byte-level tokenizer (A) and a piece tokenizer (B) side by side.
    Keeps the words that it has met."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.a = Tokenizer.from_str(byte_level.decode())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        letters, entries = byte_of_letter(), self.a.get_vocab()
        a_tokens = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            a_tokens[i] = bytes([letters[c] for c in entry])
        self.sides = Vocabulary(a_tokens), Vocabulary([self._piece_bytes(i) for i in range(self.b.get_piece_size())])
        self.known: dict[str, tuple[bytes | None, bytes | None]] = {}

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def learn(self, words: set[str]) -> dict[str, tuple[bytes | None, bytes | None]]:
        """Packed ids of both tokenizers for a space and each word; None where
        one of them changes the bytes."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(words)
        spaced = [" " + w for w in new]
        texts = [w.encode() for w in spaced]
        a = [x.ids for x in self.a.encode_batch_fast(spaced, add_special_tokens=False)]
        b = self.b.encode(new, num_threads=1)
        found = dict(zip(new, zip(self.sides[0].pack(a, texts), self.sides[1].pack(b, texts))))
        long = {w: found.pop(w) for w in new if len(w) > REMEMBERED_CHARS}
        self.known.update(found)
        return self.known | long if long else self.known

    def encode(self, texts: list[str | None]) -> Iterator[tuple[bytes, bytes]]:
        """Packed ids of a space and each whole text in both tokenizers; none
        for a null or empty text, or if a tokenizer changes the bytes."""
        split = [words_of(text or "") for text in texts]
        known = self.learn(set().union(*split))
        for words in split:
            a, b = zip(*map(known.__getitem__, words)) if words else ((), ())
            yield (b"", b"") if None in a or None in b else (b"".join(a), b"".join(b))


def words_of(text: str) -> list[str]:
    return CUT.split(text) if text else []


@lru_cache(maxsize=1)
def tokenizers(byte_level: bytes, pieces: bytes) -> TwoTokenizers:
    """One pair of tokenizers per worker."""
    return TwoTokenizers(byte_level, pieces)


@dataclass
class Links:
    """Where the tokens of a batch of texts end together.  ``a`` and ``b`` are
    positions in the flat ids, ``pairs`` the two ids in one number, and the
    links of text ``i`` lie between ``bounds[i]`` and ``bounds[i + 1]``."""

    a: np.ndarray
    b: np.ndarray
    pairs: np.ndarray
    bounds: np.ndarray


Sides = tuple[Vocabulary, Vocabulary]


def unpacked(batch: pa.RecordBatch, sides: Sides) -> list[tuple[np.ndarray, np.ndarray]]:
    return [packed(batch[name], side.kind) for name, side in zip(("a_ids", "b_ids"), sides)]


def find_links(batch: pa.RecordBatch, sides: Sides) -> Links:
    (a_ids, a_bounds), (b_ids, _) = unpacked(batch, sides)
    # Both sides spell the same bytes, so ends can be counted through all texts.
    a_ends, b_ends = np.cumsum(sides[0].sizes[a_ids]), np.cumsum(sides[1].sizes[b_ids])
    at = np.searchsorted(b_ends, a_ends)
    a = np.flatnonzero(b_ends[at] == a_ends) if len(at) else at
    b = at[a]
    return Links(a, b, a_ids[a].astype(np.int64) << 32 | b_ids[b], np.searchsorted(a, a_bounds))


def group_texts(batch: pa.RecordBatch, links: Links, sides: Sides, names: list[np.ndarray]) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``.  ``names`` holds, per
    tokenizer, the ids as text within a group and then as its last."""
    (a_ids, a_bounds), (b_ids, b_bounds) = unpacked(batch, sides)
    parts = np.empty(len(a_ids) + len(b_ids), object)
    for ids, last, others, table in ((a_ids, links.a, np.r_[0, links.b + 1], names[0]),
                                     (b_ids, links.b, links.a + 1, names[1])):
        ends = np.zeros(len(ids), np.int64)
        ends[last] = 1
        group = np.cumsum(ends) - ends
        parts[np.arange(len(ids)) + others[group]] = table[ids + ends * (len(table) // 2)]
    bounds = a_bounds + b_bounds
    return ["".join(parts[start:end])[:-1] for start, end in zip(bounds[:-1], bounds[1:])]


def encode_twice(docs: DataFrame, byte_level_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """The packed ids of a space and the text in both tokenizers, ``a_ids`` and
    ``b_ids``, in place of the text."""
    shared = _shared_files(docs, byte_level_file, piece_file)
    kept = [c for c in docs.columns if c not in (text, "a_ids", "b_ids")]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(c, T.BinaryType()) for c in ("a_ids", "b_ids")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(*shared.value)
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                ids = [pa.array(side, pa.binary()) for side in zip(*both.encode(part[text].to_pylist()))]
                yield pa.RecordBatch.from_arrays([part[c] for c in kept] + ids, [*kept, "a_ids", "b_ids"])

    return docs.mapInArrow(run, schema)


def pair_index(tokens: DataFrame, sides: Sides) -> PerfectHash:
    """A minimal perfect hash of the pairs of ids that end together anywhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.int64)
        for batch in batches:
            for part in slices(batch, "a_ids", ALIGNED_BYTES):
                seen = np.union1d(seen, find_links(part, sides).pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen)], ["pair"])

    found = tokens.select("a_ids", "b_ids").mapInArrow(run, "pair long").distinct().toArrow()
    return PerfectHash(np.sort(found["pair"].to_numpy()))


def count_links(tokens: DataFrame, sides: Sides, index: PerfectHash) -> np.ndarray:
    """How many links hold each pair, by its place in the index.  Each task
    fills one dense vector, and the vectors are added up as a tree."""
    shared = tokens.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value.keys), np.int64)
        for batch in batches:
            for part in slices(batch, "a_ids", ALIGNED_BYTES):
                places = shared.value.places(find_links(part, sides).pairs)
                counts += np.bincount(places, minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()])], ["counts"])

    vectors = tokens.select("a_ids", "b_ids").mapInArrow(run, "counts binary").rdd
    return vectors.map(lambda row: np.frombuffer(row.counts, np.int64)).treeReduce(np.add)


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """How the tokens of a byte-level (A) and a piece tokenizer (B) correspond.

    The text is replaced by: ``n_a`` and ``n_b`` tokens; ``groups``, the ids
    between places where tokens of both end, as ``a1,a2|b1;a3|b2,b3``, and
    ``n_groups``; ``n_links``, pairs of tokens that end together; ``n_best``,
    links whose pair of ids is the most frequent one of its B id in all texts,
    ties included; ``count_sum``, how often the pairs of all its links occur.

    Texts that are null or empty, or that one of the tokenizers would change,
    have no tokens: zeros and empty ``groups``.  Repeated rows all count.  Other
    columns are kept unless they have one of these names.  The files are read
    here and sent to the tasks.
    """
    docs = docs.drop(*COUNTS, "groups")
    tokens = stored(encode_twice(docs, byte_level_file, piece_file, text), "token-ids")
    with open(byte_level_file, "rb") as a, open(piece_file, "rb") as b:
        both = TwoTokenizers(a.read(), b.read())
    index = pair_index(tokens, both.sides)
    counts = count_links(tokens, both.sides, index) if len(index.keys) else np.empty(0, np.int64)
    most = np.zeros(len(both.sides[1].tokens), np.int64)
    np.maximum.at(most, index.keys & 0xFFFFFFFF, counts)
    shared = tokens.sparkSession.sparkContext.broadcast((index, counts, most, both.sides))
    kept = [c for c in tokens.columns if c not in ("a_ids", "b_ids")]
    schema = T.StructType([tokens.schema[c] for c in kept] + [T.StructField(c, T.LongType()) for c in COUNTS]
                          + [T.StructField("groups", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, counts, most, sides = shared.value
        names = [np.array([f"{i}{end}" for end in ends for i in range(len(side.tokens))], object)
                 for side, ends in zip(sides, (",|", ",;"))]
        for batch in batches:
            for part in slices(batch, "a_ids", ALIGNED_BYTES):
                links = find_links(part, sides)
                count = counts[index.places(links.pairs)]
                best = count == most[links.pairs & 0xFFFFFFFF]
                n_links = np.diff(links.bounds)
                sums = [np.diff(np.r_[0, np.cumsum(x)][links.bounds]) for x in (best, count)]
                lengths = [np.diff(bounds) for _, bounds in unpacked(part, sides)]
                columns = [*lengths, n_links, n_links, *sums]
                yield pa.RecordBatch.from_arrays(
                    [part[c] for c in kept] + [pa.array(x).cast(pa.int64()) for x in columns]
                    + [pa.array(group_texts(part, links, sides, names), pa.string())], [*kept, *COUNTS, "groups"])

    return tokens.mapInArrow(run, schema)


def _shared_files(frame: DataFrame, *files: str):
    contents = []
    for name in files:
        with open(name, "rb") as file:
            contents.append(file.read())
    return frame.sparkSession.sparkContext.broadcast(tuple(contents))
