"""Digests of formatted conversations, read back from the formatted text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from quill.llm.chat import format_conversations, read_loss_text, read_turns

COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Takes parts in order; keeps running digests, never a whole conversation."""
    none = object()
    current, turns, loss, counts = none, None, None, [0, 0, 0]

    def row():
        return [current, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]]

    for batch in batches:
        done = []
        for part in batch.to_pylist():
            if current is none or part["conv_id"] != current:
                if current is not none:
                    done.append(row())
                current, turns, loss, counts = part["conv_id"], hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            for role, text in read_turns(part["formatted"]):
                turns.update(f"{role}\n{text}\n".encode())
                counts[0] += 1
            learned = read_loss_text(part["formatted"], part["loss"])
            loss.update(learned.encode())
            counts[1] += len(learned)
            counts[2] += len(part["formatted"])
        yield _table(done)
    if current is not none:
        yield _table([row()])


def _table(rows: list[list]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], COLUMNS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and, from the formatted text alone, gives per
    conversation its turns, the text under the loss mask and the length, so
    that a template change that loses or leaks text shows."""
    parts = format_conversations(turns)
    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "first_turn", "part")
    return ordered.mapInArrow(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")
