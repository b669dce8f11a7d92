"""Conversations as training text, assembled column by column.

A task takes many conversations at once: the lengths of all segments (markers,
roles, texts) give their offsets by a cumulative sum, and one scatter copies
every byte into a single preallocated Arrow buffer.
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

#: A turn is TURN role SAYS text DONE. No text holds any of them once escaped.
TURN, SAYS, DONE = "<|turn|>", "<|says|>", "<|done|>"
TRAINED_ROLE = "assistant"


def escape(text: pa.Array) -> pa.Array:
    """A backslash more in every ``<|``, so that no text can hold a marker."""
    return pc.replace_substring_regex(text, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn, read back from a formatted conversation."""
    turns = (turn.removeprefix(TURN).split(SAYS) for turn in formatted.split(DONE)[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]


def _gather(parts: list[pa.Array]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The bytes of all ``parts`` one after another, and the bounds of their strings."""
    data, bounds, base = [], [], 0
    for part in parts:
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        raw = np.frombuffer(part.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        data.append(raw)
        bounds.append(offsets - offsets[0] + base)
        base += len(raw)
    return np.concatenate(data), bounds


def assemble(roles: pa.Array, texts: pa.Array, turns: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Formatted conversations from their flattened turns; ``turns`` counts those of each.

    Returns the strings and, per turn, where its text starts and ends in its
    conversation, in characters.
    """
    n = len(texts)
    marks = pa.array([TURN, SAYS, DONE], pa.large_string())
    columns = [marks, escape(roles), escape(texts)]
    source, bounds = _gather(columns)
    mark, role, text = bounds
    segments = np.empty((n, 5, 2), np.int64)
    for place, (low, high) in enumerate(
        [(mark[0], mark[1]), (role[:-1], role[1:]), (mark[1], mark[2]), (text[:-1], text[1:]), (mark[2], mark[3])]
    ):
        segments[:, place, 0], segments[:, place, 1] = low, high
    lengths = (segments[:, :, 1] - segments[:, :, 0]).ravel()
    ends = np.cumsum(lengths)
    size = int(ends[-1]) if n else 0
    index = np.arange(size) + np.repeat(segments[:, :, 0].ravel() - (ends - lengths), lengths)
    out = np.empty(size, np.uint8)
    np.take(source, index, out=out)
    last_turn = np.concatenate([[0], np.cumsum(turns)])
    turn_ends = np.concatenate([[0], ends[4::5]])
    offsets = turn_ends[last_turn].astype(np.int64)
    strings = pa.LargeStringArray.from_buffers(len(turns), pa.py_buffer(offsets), pa.py_buffer(out))
    characters = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    begins = np.repeat(characters[offsets[:-1]], turns)
    text_end = ends[3::5]
    return strings, characters[text_end - lengths[3::5]] - begins, characters[text_end] - begins


def _format(batches: Iterator[pa.RecordBatch], key: str, trained: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        said = batch.column("turns")
        turns = np.diff(said.offsets.to_numpy()).astype(np.int64)
        flat = said.flatten()
        roles, texts = (pc.fill_null(flat.field(f).cast(pa.large_string()), "") for f in ("role", "text"))
        strings, start, end = assemble(roles, texts, turns)
        learned = pc.equal(roles, trained).to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(turns)), turns)[learned]
        spans = pa.StructArray.from_arrays([pa.array(start[learned]), pa.array(end[learned])], ["start", "end"])
        offsets = np.searchsorted(owner, np.arange(len(turns) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(key), strings.cast(pa.string()), pa.array(turns), pa.ListArray.from_arrays(pa.array(offsets), spans)],
            [key, "formatted", "n_turns", "loss_spans"],
        )


def format_conversations(
    rows: DataFrame, *, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", trained: str = TRAINED_ROLE
) -> DataFrame:
    """One training text per conversation: key, formatted, n_turns, loss_spans.

    Turns follow ``turn``; rows that share a number follow role and text, and
    repeated rows stay repeated turns. ``loss_spans`` cover the text of every
    turn of the ``trained`` role, in characters of ``formatted``, end exclusive.
    A null role or text is empty; rows without a key form one conversation. No
    rows give none.
    """
    said = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    grouped = rows.groupBy(F.col(key).alias(key)).agg(F.array_sort(F.collect_list(said)).alias("turns"))
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType(
        [
            T.StructField(key, rows.schema[key].dataType),
            T.StructField("formatted", T.StringType()),
            T.StructField("n_turns", T.LongType()),
            T.StructField("loss_spans", T.ArrayType(span)),
        ]
    )
    return grouped.mapInArrow(lambda batches: _format(batches, key, trained), schema)
