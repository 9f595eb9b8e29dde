"""Exact token counts of every beginning of a text, for a byte-level BPE tokenizer.

Taking the last token off a BPE encoding leaves the encoding of the shorter text. So one token
per beginning, its last one, describes the encodings of them all: the count of a beginning is
one more than that of the beginning before its last token. The stored counts tell how many
tokens the first n characters take, or how much of a text fits a budget, without encoding
anything again.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import sub

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.segments import chunks
from tillbook.llm.text_pieces import (
    ENDINGS,
    PieceCutter,
    Remembered,
    byte_characters,
    newer_characters,
    require_byte_level,
)

WHITE_SPACE = regex.compile(r"\s*+")
# Pairs of tokens of which a Python worker remembers whether they stay apart.
REMEMBERED_NEIGHBOURS = 300_000
# Stands for the token before the first of a word.
NO_TOKEN = -1


class PrefixCounter:
    """Counts the tokens of all beginnings of texts."""

    def __init__(self, tokenizer_json: str, newer: str) -> None:
        spec = json.loads(tokenizer_json)
        require_byte_level(spec)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = tokenizer.model
        self.byte_chars = dict(enumerate(byte_characters()))
        self.token_text = {number: token for token, number in tokenizer.get_vocab(with_added_tokens=False).items()}
        self.tokens_ending = ahocorasick.Automaton()
        for number, token in self.token_text.items():
            self.tokens_ending.add_word(token, (number, len(token)))
        self.tokens_ending.make_automaton()
        self.added = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")
        self.cutter = PieceCutter(newer)
        # By the first token's number times ``size`` plus the second's.
        self.neighbours: dict[int, bool] = {}
        self.size = max(self.token_text, default=0) + 1
        self.pieces = Remembered(self._piece_steps)

    def steps(self, text: str) -> np.ndarray:
        """By how much each character of the text changes the token count up to it."""
        parts, start = [], 0
        for match in self.added.finditer(text):
            # An added token is ordinary text until its last character makes it one token.
            spelled = self._ordinary_steps(text[start:match.end() - 1])
            before = spelled[:match.start() - start].sum(dtype=np.int64)
            parts += [spelled, np.array([before + 1 - spelled.sum(dtype=np.int64)], dtype=np.int16)]
            start = match.end()
        return np.concatenate([*parts, self._ordinary_steps(text[start:])])

    def _ordinary_steps(self, text: str) -> np.ndarray:
        return np.frombuffer(self.pieces.joined(self.cutter.cut(text)), dtype=np.int16)

    def _piece_steps(self, piece: str) -> bytes:
        counts = self._piece_counts(piece)
        return array("h", map(sub, counts, [0, *counts])).tobytes()

    def _piece_counts(self, piece: str) -> list[int]:
        """Token counts after each character of white space and the run behind it."""
        if piece[0] == " " and not piece[1:2].isspace() or piece[0].isalpha():
            return self._word_counts(piece)
        cut = WHITE_SPACE.match(piece).end()
        if cut == 0 and piece[0] != "'":
            return self._word_counts(piece)
        space, run = piece[:cut], piece[cut:]
        counts = self._word_counts(space)
        if not run:
            return counts
        # The last blank belongs to the run; other white space there is a word of its own.
        blank = " " if space.endswith(" ") else ""
        before = counts[cut - 2] if cut > 1 else 0
        if cut and not blank:
            before += self._word_counts(space[-1])[-1]
        behind = self._word_counts(blank + run)[len(blank):]
        if not blank and regex.fullmatch(ENDINGS, run):
            behind[:-1] = range(1, len(run))  # while incomplete, an apostrophe and letters
        return counts + [before + n for n in behind]

    def _word_counts(self, word: str) -> list[int]:
        """Token counts after each character of a word that is encoded on its own."""
        data = word.encode()
        # The place before the first byte is -1, which in Python is also the last one.
        last, counts = [None] * len(data) + [NO_TOKEN], [0] * (len(data) + 1)
        neighbours, size = self.neighbours, self.size
        if len(neighbours) > REMEMBERED_NEIGHBOURS:
            neighbours.clear()
        for end, (token, length) in self.tokens_ending.iter(data.decode("latin-1").translate(self.byte_chars)):
            if last[end] is None:
                start = end - length
                pair = last[start] * size + token
                if pair in neighbours:
                    fits = neighbours[pair]
                else:
                    fits = neighbours[pair] = self._stay_apart(last[start], token)
                if fits:
                    last[end], counts[end] = token, counts[start] + 1
        counts.pop()
        if len(data) == len(word):
            return counts
        # A character ends where the next byte does not continue it.
        return [n for n, following in zip(counts, data[1:] + b" ") if following & 0xC0 != 0x80]

    def _stay_apart(self, first: int, second: int) -> bool:
        """Whether two tokens stay as they are when their texts are encoded together.

        A negative first token stands for none, at the start of a word.
        """
        tokens = [t for t in (first, second) if t >= 0]
        return [t.id for t in self.model.tokenize("".join(self.token_text[t] for t in tokens))] == tokens


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str, newer: str) -> PrefixCounter:
    return PrefixCounter(tokenizer_json, newer)


def count_prefixes(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, n_bytes, n_tokens, token_steps) per document.

    ``tokenizer_json`` is the content of a tokenizer file, so that executors need no copy.
    ``token_steps`` holds, as 16-bit numbers, by how much each character (code point) changes
    the token count of the text up to it; ``tokens_up_to`` and ``characters_within`` read it.
    Texts are counted whole, whatever their length. A null text counts as empty: no tokens and
    no steps. Repeated rows and rows without an id each get their row.
    """
    newer = newer_characters(tokenizer_json)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_json, newer)
        for batch in chunks(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            steps = [counter.steps(t) for t in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                pa.array([int(s.sum(dtype=np.int64)) for s in steps], pa.int64()),
                pa.array([s.tobytes() for s in steps], pa.binary())], ["id", "n_bytes", "n_tokens", "token_steps"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(rows, f"id {chosen.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long, token_steps binary")


def _running_counts(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, dtype=np.int16), dtype=np.int64)


def tokens_up_to(steps: Column, characters: Column) -> Column:
    """How many tokens the first ``characters`` of a text take when they are encoded alone."""
    @F.pandas_udf("long")
    def count(steps: pd.Series, characters: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(s, dtype=np.int16)[:n].sum(dtype=np.int64)) for s, n in zip(steps, characters)])

    return count(steps, characters)


def characters_within(steps: Column, budget: int) -> Column:
    """The length of the longest beginning of a text that takes at most ``budget`` tokens."""
    @F.pandas_udf("long")
    def longest(steps: pd.Series) -> pd.Series:
        fitting = [np.flatnonzero(_running_counts(s) <= budget) for s in steps]
        return pd.Series([int(f[-1]) + 1 if len(f) else 0 for f in fitting], dtype="int64")

    return longest(steps)
