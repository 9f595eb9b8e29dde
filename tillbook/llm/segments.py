"""Words and lines of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

An Arrow string column is one byte buffer plus offsets, so cutting it into words, hashing the
words and finding repeats need no Python object per word. A word is a longest run of bytes
outside a separator table; all bytes of non-ASCII characters have the high bit set, so a table
over bytes can express any class that treats non-ASCII characters alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructType

ASCII_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NEWLINE = np.arange(256) == 0x0A
# Everything below 0x80 but the ASCII letters and digits.
NOT_ALPHANUMERIC = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)

CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def chunks(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts in ``column`` hold about ``max_bytes``.

    A single longer text stays whole, in a batch of its own.
    """
    for batch in batches:
        sizes = np.diff(_offsets(batch.column(column)))
        first = total = 0
        for row, size in enumerate(sizes.tolist()):
            if total and total + size > max_bytes:
                yield batch.slice(first, row - first)
                first, total = row, 0
            total += size
        if first < batch.num_rows:
            yield batch.slice(first)


def wider(schema: StructType, columns: str) -> StructType:
    """The schema with more columns, given as DDL."""
    return StructType([*schema.fields, *StructType.fromDDL(columns).fields])


def _offsets(texts: pa.Array) -> np.ndarray:
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, dtype=np.int64)
    whole = np.frombuffer(texts.buffers()[1], dtype=width)
    return whole[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the offsets of each text; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = _offsets(texts)
    content = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(content, dtype=np.uint8) if content else np.zeros(0, dtype=np.uint8)
    data = data[offsets[0]:offsets[-1]]
    return (LOWER[data] if lower else data), offsets - offsets[0]


@dataclass
class Segments:
    """Runs of non-separator bytes: where each starts and ends, and in which text it lies."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    counts: np.ndarray  # segments per text


def segments(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Segments:
    inside = ~separators[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    starts[heads] = inside[heads]
    tails = offsets[1:][offsets[1:] > 0] - 1
    ends[tails] = inside[tails]
    start = np.flatnonzero(starts)
    bounds = np.searchsorted(start, offsets)
    counts = np.diff(bounds)
    return Segments(start, np.flatnonzero(ends) + 1, np.repeat(np.arange(len(counts)), counts), counts)


def count_within(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flagged bytes each text has."""
    running = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return running[offsets[1:]] - running[offsets[:-1]]


def segment_hashes(data: np.ndarray, parts: Segments) -> np.ndarray:
    """A 64-bit hash of each segment's bytes.

    One running sum of byte value times a power serves every segment; multiplying by the
    inverse power makes the hash independent of where the segment lies.
    """
    size = len(data)
    powers = np.multiply.accumulate(np.full(size, _BASE, dtype=np.uint64))
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[data] * powers, dtype=np.uint64)])
    inverse = np.multiply.accumulate(np.full(size + 1, _BASE_INVERSE, dtype=np.uint64))
    return mixed((running[parts.end] - running[parts.start]) * inverse[parts.start])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that equal ones stay equal and close ones part."""
    values = (values ^ (values >> np.uint64(32))) * _SPREAD
    return values ^ (values >> np.uint64(29))
