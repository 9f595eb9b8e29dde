"""Near-duplicate documents by SimHash: fingerprints, pigeonhole blocks, Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.components import connected_components
from tillbook.session import materialize

HASH_SEED = 42
# (number of blocks, longest group compared at once). Fingerprints of longer groups go on to
# the next, finer split; the last compares groups of any length.
SPLITS = ((5, 20_000), (8, None))
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text of fewer words
    than a shingle has one shingle, all of its words. A bit is set if it is set in over half
    the shingles' hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [words]
    else:
        shingles = zip(*(words[i:] for i in range(shingle_words)))
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), HASH_SEED) for s in shingles], dtype=np.uint64)
    votes = np.zeros(64, dtype=np.int64)
    for first in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[first:first + _HASHES_AT_ONCE]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row (id, fp) per document; fp is the fingerprint as a signed long."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, dtype=np.uint64).view(np.int64))], ["id", "fp"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(rows, f"id {chosen.schema['id'].dataType.simpleString()}, fp long")


def close_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``fps`` has distinct ``fp`` values. They are cut into blocks; two fingerprints that differ
    in at most ``max_bits`` bits agree on all but that many blocks, so they meet in a group for
    one choice of agreeing blocks. Each group is verified by Hamming distance and returns a
    spanning forest, not all of its pairs. Groups longer than a split allows are cut again
    by more bits, so no pair is lost and no huge group is compared pair by pair.
    """
    links = None
    for blocks, longest in SPLITS:
        masks = agreeing_masks(max(blocks, max_bits + 1), max_bits)
        keyed = fps.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks]))
                           .alias("choice", "key"))
        found = materialize(keyed.repartition("choice", "key").sortWithinPartitions("choice", "key", "fp")
                            .mapInArrow(_group_links(max_bits, longest), "a long, b long"))
        here = found.where("b is not null")
        links = here if links is None else links.unionByName(here)
        fps = found.where("b is null").select(F.col("a").alias("fp")).distinct()
        if longest is None or fps.isEmpty():
            break
    return links


def agreeing_masks(blocks: int, max_bits: int) -> list[int]:
    """Bit masks, as signed longs, of every choice of all but ``max_bits`` of the blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    masks = [sum(choice) for choice in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _group_links(max_bits: int, longest: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # the last group so far; more of it may follow
        held_key = None
        for batch in batches:
            if not batch.num_rows:
                continue
            fp, choice, key = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            starts = np.flatnonzero(np.concatenate([[True], (choice[1:] != choice[:-1]) | (key[1:] != key[:-1])]))
            out = []
            if held and held_key == (choice[0], key[0]):
                held.append(fp[:starts[1] if len(starts) > 1 else len(fp)])
                if len(starts) == 1:
                    continue
                out.append(_linked(np.concatenate(held), max_bits, longest))
                fp, starts = fp[starts[1]:], starts[1:] - starts[1]
            elif held:
                out.append(_linked(np.concatenate(held), max_bits, longest))
            held, held_key = [fp[starts[-1]:]], (choice[-1], key[-1])
            lengths = np.diff(starts)
            pairs = starts[:-1][lengths == 2]
            near = np.bitwise_count((fp[pairs] ^ fp[pairs + 1]).view(np.uint64)) <= max_bits
            out.append((fp[pairs][near], fp[pairs + 1][near]))
            out += [_linked(fp[s:s + n], max_bits, longest)
                    for s, n in zip(starts[:-1][lengths > 2].tolist(), lengths[lengths > 2].tolist())]
            yield _edges(out)
        if held:
            yield _edges([_linked(np.concatenate(held), max_bits, longest)])

    return run


def _edges(parts: list[tuple[np.ndarray, np.ndarray | None]]) -> pa.RecordBatch:
    a = [pa.array(x, pa.int64()) for x, _ in parts]
    b = [pa.nulls(len(x), pa.int64()) if y is None else pa.array(y, pa.int64()) for x, y in parts]
    return pa.RecordBatch.from_arrays([pa.concat_arrays(a), pa.concat_arrays(b)], ["a", "b"])


def _linked(fps: np.ndarray, max_bits: int, longest: int | None) -> tuple[np.ndarray, np.ndarray | None]:
    """A spanning forest of the close pairs, or the fingerprints alone if there are too many."""
    if longest is not None and len(fps) > longest:
        return fps, None
    a, b = [], []
    left = fps
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = np.bitwise_count((left ^ reached.pop()).view(np.uint64)) <= max_bits
            if near.any():
                fresh, left = left[near], left[~near]
                a.append(np.full(len(fresh), root))
                b.append(fresh)
                reached += list(fresh)
    if not a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(a), np.concatenate(b)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, fp, component_id) per document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id that a document reaches over such links, itself
    included. Texts without words (null, empty, blank) share fingerprint 0 and are linked
    like any other. Repeated rows each get their row. A null id never becomes a component id;
    a group of nothing else has a null one.
    """
    marked = materialize(fingerprints(docs, shingle_words, id_col, text_col))
    first = materialize(marked.groupBy("fp").agg(F.min("id").alias("first_id")))
    nodes = connected_components(close_links(first.select("fp"), max_bits))
    joined = first.join(nodes, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_fp = joined.join(smallest, "component").select("fp", "component_id")
    return marked.join(by_fp, "fp").select("id", "fp", "component_id")
