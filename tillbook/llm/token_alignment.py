"""Where the tokens of two tokenizers end together, and how often each pair does in a corpus.

A text is cut at every byte where a token of both tokenizers ends; the two tokens that end
there are linked. Two linked tokens end in the same bytes, so one is an ending of the other:
the vocabularies alone bound the distinct pairs, however large the corpus. Each pair gets its
place in one dense vector of counts by a minimal perfect hash. The first pass over the texts
fills a vector per partition and adds them up in a tree; the second aligns the texts again and
looks the counts up.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.segments import chunks, mixed
from tillbook.llm.text_pieces import DIGITS, ENDINGS, LETTERS, SYMBOLS, byte_characters, require_byte_level
from tillbook.llm.vectors import tree_sum

# Slots for each key that a level of the perfect hash has to place.
SLOTS_PER_KEY = 2
# How the first tokenizer cuts a text into the words it encodes one by one.
FIRST_WORDS = rf"{ENDINGS}| ?{LETTERS}+| ?{DIGITS}+| ?{SYMBOLS}+|\s+(?!\S)|\s+"


class PerfectHash:
    """Numbers a fixed set of 64-bit keys from 0 on without gaps.

    Each level hashes the keys that are left into slots; a key alone in its slot takes the next
    number, the others go on to the next level. Looked-up keys are compared with the stored
    ones, so a foreign key gets -1 and never another's number.
    """

    def __init__(self, keys: np.ndarray) -> None:
        left = np.unique(keys.astype(np.uint64))
        self.keys = np.zeros(len(left), dtype=np.uint64)
        self.levels: list[np.ndarray] = []
        placed = 0
        while len(left):
            slots = self._slots(left, len(self.levels), SLOTS_PER_KEY * len(left))
            alone = np.bincount(slots, minlength=SLOTS_PER_KEY * len(left)) == 1
            numbers = np.where(alone, np.cumsum(alone) - 1 + placed, -1).astype(np.int32)
            settled = alone[slots]
            self.keys[numbers[slots[settled]]] = left[settled]
            self.levels.append(numbers)
            placed += int(settled.sum())
            left = left[~settled]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(mixed(keys + np.uint64(level + 1))) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for keys outside the set."""
        keys = keys.astype(np.uint64)
        found = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, numbers in enumerate(self.levels):
            found[open_] = numbers[self._slots(keys[open_], level, len(numbers))]
            open_ = open_[found[open_] < 0]
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)


@dataclass
class Alignment:
    """The token ids of one text and the places of the tokens that end together."""

    first: np.ndarray
    second: np.ndarray
    first_at: np.ndarray
    second_at: np.ndarray

    def pairs(self) -> np.ndarray:
        return pair_keys(self.first[self.first_at], self.second[self.second_at])


NOTHING = Alignment(*[np.zeros(0, dtype=np.int64)] * 4)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64)


class Aligner:
    """A byte-level BPE tokenizer beside a sentencepiece model."""

    def __init__(self, first_json: str, second_model: bytes) -> None:
        require_byte_level(json.loads(first_json))
        self.first = Tokenizer.from_str(first_json)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second_model)
        byte_of = {char: byte for byte, char in enumerate(byte_characters())}
        vocabulary = self.first.get_vocab(with_added_tokens=False)
        self.first_bytes = np.full(max(vocabulary.values(), default=-1) + 1, b"", dtype=object)
        for token, number in vocabulary.items():
            self.first_bytes[number] = bytes(byte_of[c] for c in token)
        self.second_bytes = np.array([self._piece_bytes(i) for i in range(self.second.get_piece_size())], dtype=object)
        self.first_sizes, self.second_sizes = (
            np.array([len(b) for b in table], dtype=np.int64) for table in (self.first_bytes, self.second_bytes))
        # The same merges in a faster library.
        self.fast_first = tiktoken.Encoding("first", pat_str=FIRST_WORDS, special_tokens={},
                                            mergeable_ranks={text: i for i, text in enumerate(self.first_bytes.tolist())})

    def _piece_bytes(self, number: int) -> bytes:
        if self.second.is_control(number) or self.second.is_unknown(number):
            return b""
        piece = self.second.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(number) else piece.replace("▁", " ").encode()

    def possible_pairs(self) -> np.ndarray:
        """Keys of all pairs of tokens of which one is an ending of the other."""
        pairs = set()
        for swap, (table, others) in enumerate(((self.first_bytes, self.second_bytes), (self.second_bytes, self.first_bytes))):
            by_bytes = defaultdict(list)
            for number, text in enumerate(others):
                by_bytes[text].append(number)
            for number, text in enumerate(table):
                for start in range(len(text)):
                    for other in by_bytes.get(text[start:], ()):
                        pairs.add((other, number) if swap else (number, other))
        first, second = np.array(sorted(pairs), dtype=np.uint64).reshape(-1, 2).T
        return pair_keys(first, second)

    def _first_ids(self, text: str) -> np.ndarray:
        try:
            return self.fast_first.encode_to_numpy(text).astype(np.int32)
        except ValueError:  # a run of white space too long for its regular expression
            return np.array(self.first.encode(text, add_special_tokens=False).ids, dtype=np.int32)

    def align(self, text: str | None) -> Alignment:
        """A text without tokens, or that a tokenizer doesn't give back byte by byte, aligns to nothing."""
        if not text:
            return NOTHING
        whole = " " + text  # the second model adds the blank itself
        first = self._first_ids(whole)  # every byte has a token of its own, so that none is lost
        second = np.array(self.second.encode(text), dtype=np.int32)
        if b"".join(self.second_bytes[second].tolist()) != whole.encode():
            return NOTHING
        first_ends, second_ends = np.cumsum(self.first_sizes[first]), np.cumsum(self.second_sizes[second])
        at = np.searchsorted(second_ends, first_ends)
        together = second_ends[at] == first_ends
        return Alignment(first, second, np.flatnonzero(together), at[together])


@lru_cache(maxsize=1)
def _aligner(first_json: str, second_model: bytes) -> Aligner:
    return Aligner(first_json, second_model)


@lru_cache(maxsize=1)
def _names(size: int) -> dict[str, np.ndarray]:
    """Each id as text with the sign behind it."""
    return {sign: np.array([f"{i}{sign}" for i in range(size)], dtype=object) for sign in ",|;"}


def groups_text(found: Alignment, size: int) -> str:
    """The groups between common ends: ids of the first tokenizer, ``|``, those of the second."""
    if not len(found.first_at):
        return ""
    names = _names(size)
    parts = np.empty(len(found.first) + len(found.second), dtype=object)
    first_cuts, second_cuts = (np.concatenate([[0], at + 1]) for at in (found.first_at, found.second_at))
    first_places = np.arange(len(found.first)) + np.repeat(second_cuts[:-1], np.diff(first_cuts))
    second_places = np.arange(len(found.second)) + np.repeat(first_cuts[1:], np.diff(second_cuts))
    parts[first_places], parts[second_places] = names[","][found.first], names[","][found.second]
    parts[first_places[found.first_at]] = names["|"][found.first[found.first_at]]
    parts[second_places[found.second_at]] = names[";"][found.second[found.second_at]]
    return "".join(parts.tolist())[:-1]


def align_tokens(docs: DataFrame, first_json: str, second_model: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row (id, n_first, n_second, n_links, n_best, count_sum, groups) per document.

    The tokenizers are given by the contents of their files. Both read a text with a blank
    before it and take the names of special tokens for ordinary text. ``n_links`` counts the
    places where tokens end together, which are also the groups; ``count_sum`` adds up how
    often each link's pair is linked in all documents, and ``n_best`` counts the links whose
    pair is the commonest, or as common as any, of its second token.

    Null and empty texts, and texts that a tokenizer changes, have no tokens: zeros and an
    empty ``groups``. Repeated rows, and rows without an id, each get their row and each count.
    """
    context = docs.sparkSession.sparkContext
    files = first_json, second_model
    aligner = _aligner(*files)
    places = PerfectHash(aligner.possible_pairs())
    shared = context.broadcast((files, places))
    size = max(len(aligner.first_bytes), len(aligner.second_bytes))
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, places = shared.value
        aligner = _aligner(*files)
        totals = np.zeros(len(places.keys), dtype=np.int64)
        for batch in chunks(batches, "text"):
            pairs = [aligner.align(text).pairs() for text in batch.column("text").to_pylist()]
            np.add.at(totals, places.numbers(np.concatenate(pairs)), 1)
        yield pa.RecordBatch.from_arrays([pa.array([totals.tobytes()], pa.binary())], ["totals"])

    counts = tree_sum(chosen.select("text").mapInArrow(count, "totals binary"), len(places.keys))
    second = (places.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(len(aligner.second_bytes), dtype=np.int64)
    np.maximum.at(highest, second, counts)
    looked_up = context.broadcast((counts, counts == highest[second]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, places = shared.value
        aligner = _aligner(*files)
        counts, best = looked_up.value
        for batch in chunks(batches, "text"):
            aligned = [aligner.align(text) for text in batch.column("text").to_pylist()]
            lengths = [len(a.first_at) for a in aligned]
            numbers = places.numbers(np.concatenate([a.pairs() for a in aligned]))
            ends = np.cumsum([0, *lengths])
            n_best, sums = (np.diff(np.concatenate([[0], np.cumsum(values[numbers], dtype=np.int64)])[ends]) for values in (best, counts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(n, pa.int64()) for n in (
                    [len(a.first) for a in aligned], [len(a.second) for a in aligned], lengths, n_best, sums)],
                 pa.array([groups_text(a, size) for a in aligned], pa.string())],
                ["id", "n_first", "n_second", "n_links", "n_best", "count_sum", "groups"])

    return chosen.mapInArrow(rows, f"id {chosen.schema['id'].dataType.simpleString()}, n_first long, n_second long, "
                                   "n_links long, n_best long, count_sum long, groups string")
