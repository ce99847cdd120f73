"""Numpy views of Arrow text columns, shared by the text operators.

Texts are handled as UTF-8 bytes in slices of a few megabytes, so that the
working arrays of a task stay small whatever the batch size is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sellthrough.sinks import store

SLICE_BYTES = 2_000_000
# For work whose arrays or objects take many times the text's size.
SMALL_SLICE_BYTES = 500_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINISHER = np.uint64(0xBF58476D1CE4E5B9)
# One random 64-bit value per byte value.
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
# Whitespace of ASCII: tab to carriage return, and the space.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new table below the shared folder, and read back."""
    return store.stage(df, store.fresh_folder(df.sparkSession, name))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but ``doc_id`` and ``text`` renamed by their place, so that no added name clashes.

    ``toDF(*docs.columns)`` brings the names back.
    """
    return docs.toDF(*[c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the ``len + 1`` row offsets; null is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    at = at.astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, cut so that a slice holds about ``most`` text bytes or one row."""
    for batch in batches:
        _, at = text_bytes(batch.column(column))
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit value per pair of values; order matters."""
    h = left * _MULTIPLIER
    h ^= right
    h ^= h >> np.uint64(29)
    h *= _FINISHER
    h ^= h >> np.uint64(32)
    return h


def window_hashes(x: np.ndarray, widths: tuple[int, ...]) -> dict[int, np.ndarray]:
    """For each width, a hash of the bytes ``x[i:i + width]`` at every ``i`` where they fit.

    Hashes of windows of 1, 2, 4, ... bytes are built by joining neighbours;
    any other width joins two overlapping windows.
    """
    found, h, size = {}, _BYTE_CODES[x], 1
    for width in sorted(widths):
        while size * 2 <= width and len(h) > size:
            h = mix(h[:-size], h[size:])
            size *= 2
        if len(x) < width:
            found[width] = np.zeros(0, np.uint64)
        elif width == size:
            found[width] = h
        else:
            found[width] = mix(h[:len(x) - width + 1], h[width - size:])
    return found


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        base = 0x2545F4914F6CDD1D if kind == "up" else pow(0x2545F4914F6CDD1D, -1, 2**64)
        steps = np.full(max(n, 2 * len(_powers[kind])), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def words(x: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each word: a run without ASCII white space inside one row."""
    inside = np.empty(len(x) + 2, np.int8)
    inside[0] = inside[-1] = 0
    np.logical_not(_IS_SPACE[x], out=inside[1:-1].view(bool))
    edge = np.diff(inside)
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(x))]
    cut = np.unique(cut[(inside[cut] == 1) & (inside[cut + 1] == 1)])
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if len(cut):
        starts, ends = np.sort(np.append(starts, cut)), np.sort(np.append(ends, cut))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def span_hashes(x: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``x[start:end]``, from one running polynomial sum."""
    total = np.zeros(len(x) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[x] * _power("up", len(x)), out=total[1:])
    h = (total[ends] - total[starts]) * _power("down", len(x) + 1)[starts]
    return mix(h, (ends - starts).astype(np.uint64))
