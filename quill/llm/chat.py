"""Formatting conversations as training text with a loss mask.

A turn becomes ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a
newline.  Control strings inside a text are escaped, so the format can be read
back exactly: a backslash goes between ``<`` and ``|``, after any that are
there already.

Whole batches are assembled at once: segment lengths give offsets, offsets give
scatter indices, and all bytes are copied into one preallocated buffer that
becomes the Arrow column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quill.llm.batches import slices

START, END = "<|im_start|>", "<|im_end|>\n"
TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END), re.DOTALL)
SPANS = "array<struct<start: int, stop: int>>"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\1\\|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(pa.array([role.replace("\\", "\\\\").replace("\n", "\\n")]))[0].as_py()


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _copy(target: np.ndarray, at: np.ndarray, source: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> None:
    """Copies ``sizes[i]`` bytes from ``begin[i]`` to ``at[i]``, for all i."""
    within = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    target[np.repeat(at, sizes) + within] = source[np.repeat(begin, sizes) + within]


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The data of a string array, and its offsets."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8), bounds


def assemble(turns: pa.RecordBatch, conv_id: str, turn: str, role: str, text: str,
             learned: str) -> pa.RecordBatch:
    """One row for each run of turns with the same conversation id."""
    rows = turns.num_rows
    roles = pc.fill_null(turns[role].cast(pa.string()), "").dictionary_encode()
    names = roles.dictionary.to_pylist()
    headers, header_bounds = _bytes_of(pa.array([f"{START}{_escape_role(name)}\n" for name in names], pa.string()))
    codes = roles.indices.to_numpy()
    contents, content_bounds = _bytes_of(escape(pc.fill_null(turns[text].cast(pa.string()), "")))
    footer = np.frombuffer(END.encode(), np.uint8)

    header_sizes = np.diff(header_bounds)[codes]
    content_sizes = np.diff(content_bounds)
    ends = np.cumsum(header_sizes + content_sizes + len(footer))
    begins = np.r_[0, ends[:-1]]
    content_at = begins + header_sizes
    out = np.empty(int(ends[-1]), np.uint8)
    _copy(out, begins, headers, header_bounds[:-1][codes], header_sizes)
    _copy(out, content_at, contents, content_bounds[:-1], content_sizes)
    out[(ends - len(footer))[:, None] + np.arange(len(footer))] = footer

    ids = turns[conv_id]
    same = pc.fill_null(pc.equal(ids[1:], ids[:-1]), False).to_numpy(zero_copy_only=False)
    same |= (pc.is_null(ids[1:]).to_numpy(zero_copy_only=False) & pc.is_null(ids[:-1]).to_numpy(zero_copy_only=False))
    first = np.flatnonzero(np.r_[True, ~same])
    bounds = np.r_[begins[first], ends[-1]]
    formatted = pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out))

    wanted = np.flatnonzero(np.array([name == learned for name in names], bool)[codes])
    part = np.searchsorted(first, wanted, "right") - 1
    spans = pa.StructArray.from_arrays(
        [pa.array((content_at[wanted] - bounds[part]).astype(np.int32)),
         pa.array((content_at[wanted] + content_sizes[wanted] - bounds[part]).astype(np.int32))], ["start", "stop"])
    span_bounds = np.searchsorted(part, np.arange(len(first) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [ids.take(first), turns[turn].take(first), pa.array(np.diff(np.r_[first, rows]), pa.int64()), formatted,
         pa.ListArray.from_arrays(pa.array(span_bounds), spans)],
        [conv_id, "first_turn", "n_turns", "formatted", "loss"])


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", learned: str = "assistant") -> DataFrame:
    """Formats each conversation, its rows ordered by turn.

    Returns ``conv_id``, ``part``, ``first_turn``, ``n_turns``, ``formatted``
    and ``loss``, the byte ranges of ``formatted`` that hold texts of the role
    to learn.  Nearly every conversation is one row.  A long one may be cut
    between turns into several, so that no task holds all of it; their
    ``formatted`` values in the order of (``first_turn``, ``part``) are the
    conversation.  Null roles and texts are empty; rows with a null id form one
    conversation; equal turns are ordered by role and text; other columns are
    ignored.
    """
    ordered = [conv_id, turn, role, text]
    rows = turns.select(*ordered)
    kinds = {f.name: f.dataType for f in rows.schema}
    schema = T.StructType([T.StructField(conv_id, kinds[conv_id]), T.StructField("first_turn", kinds[turn]),
                           T.StructField("n_turns", T.LongType()), T.StructField("formatted", T.StringType()),
                           T.StructField("loss", T._parse_datatype_string(SPANS)),
                           T.StructField("part", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = 0
        for batch in batches:
            for some in slices(batch, text):
                out = assemble(some, conv_id, turn, role, text, learned)
                yield out.append_column("part", pa.array(range(part, part + out.num_rows), pa.int64()))
                part += out.num_rows

    return rows.repartitionByRange(conv_id, turn).sortWithinPartitions(*ordered).mapInArrow(run, schema)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that a formatted part holds."""
    return [(_unescape_role(role), unescape(text)) for role, text in TURN.findall(formatted)]


def read_loss_text(formatted: str, loss: list[dict]) -> str:
    """All text under the loss mask of a part, unescaped."""
    data = formatted.encode()
    return "".join(unescape(data[span["start"]:span["stop"]].decode()) for span in loss)
