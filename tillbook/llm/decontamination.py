"""Benchmark decontamination: verbatim passages found by suffix arrays over the documents.

Each task sorts the word suffixes of its documents into a suffix array, shard by shard, and
looks up every suffix of the benchmark items in it by binary search. A shard leaves out
suffixes that can match nothing: those that run into a word no item has before they are as long
as the shortest window. The documents never leave their task; only the benchmark travels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.segments import (
    NOT_ALPHANUMERIC,
    chunks,
    segment_hashes,
    segments,
    text_bytes,
)

WINDOW_WORDS = 13
# The benchmark is sent to every task. A larger one has to be searched in parts.
MOST_BENCHMARK_BYTES = 256 << 20


@dataclass(frozen=True)
class Windows:
    """All windows of the items, as rows of word numbers in one sorted table.

    ``words`` holds the sorted hashes of all item words; a word's number is its place there
    plus one. ``rows`` are the distinct windows, shorter ones padded with 0, ``lengths`` their
    words. Window i occurs in items ``owners[first[i]:first[i + 1]]``.
    """

    words: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    first: np.ndarray
    items: list[str]


def _as_key(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like them."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS, id_col: str = "item_id",
                      text_col: str = "text") -> Windows:
    """Cut the items into windows of ``window`` words; a shorter item is one window.

    Items without words have none; a null id counts as the text ``null``.
    """
    texts = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("null")).alias("item"),
                             F.coalesce(text_col, F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MOST_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes; search it in parts of {MOST_BENCHMARK_BYTES}")
    pairs = sorted((r["item"], r["text"]) for r in texts.distinct().collect())
    data, offsets = text_bytes(pa.array([t for _, t in pairs], pa.string()), lower=True)
    parts = segments(data, offsets, NOT_ALPHANUMERIC)
    words, numbers = np.unique(segment_hashes(data, parts), return_inverse=True)
    items = sorted({i for i, _ in pairs})
    place = {item: i for i, item in enumerate(items)}
    rows, lengths, owners, at = [], [], [], 0
    for (item, _), count in zip(pairs, parts.counts.tolist()):
        own = numbers[at:at + count] + 1
        at += count
        for first in range(max(count - window, 0) + 1 if count else 0):
            row = own[first:first + window]
            rows.append(np.pad(row, (0, window - len(row))))
            lengths.append(len(row))
            owners.append(place[item])
    if not rows:
        return Windows(words, np.zeros((0, window), np.uint32), *(np.zeros(0, np.int64),) * 2,
                       np.zeros(1, np.int64), items)
    # One entry for each distinct window, with the items that have it.
    keys, which = np.unique(_as_key(np.array(rows, dtype=np.uint32)), return_inverse=True)
    pairs_of = np.unique(np.stack([which, np.array(owners)], axis=1), axis=0)
    some = np.zeros(len(keys), dtype=np.int64)
    some[which] = np.arange(len(which))
    return Windows(words, np.array(rows, dtype=np.uint32)[some], np.array(lengths)[some], pairs_of[:, 1],
                   np.searchsorted(pairs_of[:, 0], np.arange(len(keys) + 1)), items)


@dataclass(frozen=True)
class Matches:
    """Where windows occur: text, first word in it, window."""

    text: np.ndarray
    word: np.ndarray
    window: np.ndarray


def find_windows(texts: pa.Array, windows: Windows) -> tuple[np.ndarray, Matches]:
    """Words per text, and every occurrence of every window in the texts."""
    data, offsets = text_bytes(texts, lower=True)
    parts = segments(data, offsets, NOT_ALPHANUMERIC)
    nothing = Matches(*(np.zeros(0, np.int64),) * 3)
    if not len(windows.rows) or not len(parts.start):
        return parts.counts, nothing
    hashes = segment_hashes(data, parts)
    # A small table over the hashes' low bits rules out most words before the search.
    short = np.zeros(1 << 20, dtype=bool)
    low = np.uint64(len(short) - 1)
    short[windows.words & low] = True
    numbers = np.zeros(len(hashes) + windows.rows.shape[1], dtype=np.uint32)
    maybe = np.flatnonzero(short[hashes & low])
    place = np.minimum(np.searchsorted(windows.words, hashes[maybe]), len(windows.words) - 1)
    same = windows.words[place] == hashes[maybe]
    numbers[maybe[same]] = place[same] + 1
    # How many words that some item has follow from each position on, within the text.
    count = len(hashes)
    ends = np.cumsum(parts.counts)[parts.text]
    breaks = np.flatnonzero(numbers[:count] == 0)
    stops = np.append(breaks, count)[np.searchsorted(breaks, np.arange(count))]
    run = np.minimum(stops, ends) - np.arange(count)
    openers = np.zeros(len(windows.words) + 1, dtype=bool)
    openers[windows.rows[:, 0]] = True
    suffixes = np.flatnonzero((run >= windows.lengths.min()) & openers[numbers[:count]])
    if not len(suffixes):
        return parts.counts, nothing
    width = windows.rows.shape[1]
    rows = numbers[suffixes[:, None] + np.arange(width)]
    rows[np.arange(width) >= run[suffixes][:, None]] = 0
    keys = _as_key(rows)
    order = np.argsort(keys, kind="stable")
    array = keys[order]
    above = windows.rows.copy()
    above[np.arange(width) >= windows.lengths[:, None]] = np.iinfo(np.uint32).max
    first = np.searchsorted(array, _as_key(windows.rows), "left")
    last = np.searchsorted(array, _as_key(above), "right")
    many = last - first
    window = np.repeat(np.arange(len(many)), many)
    within = np.arange(len(window)) - np.repeat(np.cumsum(many) - many, many)
    found = suffixes[order[first[window] + within]]
    text = parts.text[found]
    return parts.counts, Matches(text, found - (np.cumsum(parts.counts) - parts.counts)[text], window)


SCAN_SCHEMA = ("n_words long, n_hit long, n_longest long, n_items long, items array<string>, "
               "spans array<struct<first: long, end: long>>")


def scan(docs: DataFrame, windows: Windows, id_col: str = "doc_id", text_col: str = "text",
         ) -> DataFrame:
    """One row per document: its id, words, hit words and the items found in it.

    A word is hit if it lies inside an occurrence of a window. ``spans`` are the longest
    verbatim stretches (first word, end exclusive), ``n_longest`` the words of the longest.
    Null and empty texts have no words; repeated rows each get their row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(windows)
    chosen = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *_document_columns(batch.column("text"), shared.value)],
                [id_col, "n_words", "n_hit", "n_longest", "n_items", "items", "spans"])

    return chosen.mapInArrow(run, f"`{id_col}` {chosen.schema[id_col].dataType.simpleString()}, {SCAN_SCHEMA}")


def _document_columns(texts: pa.Array, windows: Windows) -> list[pa.Array]:
    n_words, found = find_windows(texts, windows)
    n_hit, n_longest = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    items: list[list[str]] = [[] for _ in range(len(texts))]
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    order = np.lexsort((found.word, found.text))
    text, word, window = found.text[order], found.word[order], found.window[order]
    bounds = np.flatnonzero(np.diff(text, prepend=-1, append=len(texts)))
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        at = int(text[low])
        # Occurrences that overlap or touch make one stretch.
        reach = np.maximum.accumulate(word[low:high] + windows.lengths[window[low:high]])
        cut = np.flatnonzero(word[low + 1:high] > reach[:-1]) + 1
        first = word[low:high][np.append(0, cut)]
        end = reach[np.append(cut - 1, high - low - 1)]
        n_hit[at], n_longest[at] = (end - first).sum(), (end - first).max()
        spans[at] = [{"first": a, "end": b} for a, b in zip(first.tolist(), end.tolist())]
        owners = {o for w in np.unique(window[low:high]).tolist()
                  for o in windows.owners[windows.first[w]:windows.first[w + 1]].tolist()}
        items[at] = sorted(windows.items[o] for o in owners)
    return [pa.array(n_words, pa.int64()), pa.array(n_hit), pa.array(n_longest),
            pa.array([len(x) for x in items], pa.int64()), pa.array(items, pa.list_(pa.string())),
            pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))]


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether a document has to go: at least a twentieth of its words are benchmark text."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, windows: Windows, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that ``contaminated`` speaks against; all columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text_col):
            n_words, n_hit = _document_columns(batch.column(text_col), shared.value)[:2]
            n_words, n_hit = n_words.to_numpy(), n_hit.to_numpy()
            yield batch.filter(pa.array((n_hit == 0) | (20 * n_hit < n_words)))

    return docs.mapInArrow(clean, docs.schema)
