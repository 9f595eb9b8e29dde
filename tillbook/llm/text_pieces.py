"""Cuts texts where byte-level BPE tokenizers do, so that pieces can be encoded once and remembered."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cached_property

import regex
from tokenizers import Tokenizer

# Results remembered by a Python worker, and the longest piece of text whose result is. Up to
# twice as many are kept, by each worker of an executor.
REMEMBERED, REMEMBERED_LENGTH = 100_000, 64
# A power of two: places of one byte that tell which pieces came before.
SEEN_PLACES = 1 << 21

# A byte-level tokenizer encodes these one by one: endings after an apostrophe, and runs of
# letters, of digits and of other characters, each with one blank before it.
ENDINGS = "'(?:[stmd]|re|ve|ll)"
LETTERS, DIGITS, SYMBOLS = r"\p{L}", r"\p{N}", r"[^\s\p{L}\p{N}]"


def _pattern(letters: str, digits: str, symbols: str) -> str:
    return rf"\s*+(?:{letters}++|{digits}++)|(?:\s++(?<! ))?+{ENDINGS}|\s*+{symbols}++|\s++"


ASCII_PIECES = re.compile(_pattern("[A-Za-z]", "[0-9]", r"[^\sA-Za-z0-9]"), re.ASCII)
PIECES = regex.compile(_pattern(LETTERS, DIGITS, SYMBOLS))


class PieceCutter:
    """Cuts a text into runs of one kind, each with all white space before it.

    How white space is encoded depends on what follows it but never on what comes before, so
    the encoding of a text is that of its pieces.
    """

    def __init__(self, newer: str) -> None:
        """``newer`` comes from ``newer_characters``."""
        self.newer = set(newer)

    @cached_property
    def _newer_pieces(self) -> regex.Pattern:
        newer = f"[{regex.escape(''.join(self.newer))}]"
        return regex.compile("(?V1)" + _pattern(f"[{LETTERS}--{newer}]", f"[{DIGITS}--{newer}]", f"[{SYMBOLS}||{newer}]"))

    def cut(self, text: str) -> list[str]:
        if text.isascii():
            return ASCII_PIECES.findall(text)
        return (PIECES if self.newer.isdisjoint(text) else self._newer_pieces).findall(text)


def newer_characters(tokenizer_json: str) -> str:
    """Letters and digits that the tokenizer's older tables take for symbols."""
    cutter = Tokenizer.from_str(tokenizer_json).pre_tokenizer
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    found = []
    for kind in (LETTERS, DIGITS):
        known = "".join(regex.findall(f"{kind}+", everything))
        # A text of one kind is one word, unless the tokenizer knows some of it as another kind.
        found += [known[start:end] for _, (start, end) in cutter.pre_tokenize_str(known)[1::2]]
    return "".join(found)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the tokenizer's vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def require_byte_level(spec: dict) -> None:
    """Refuse tokenizers that cut or change texts in other ways."""
    cutting = spec["pre_tokenizer"] or {}
    if (cutting.get("type") != "ByteLevel" or cutting["add_prefix_space"] or not cutting.get("use_regex", True)
            or spec["normalizer"] or spec["model"].get("ignore_merges")
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])):
        raise ValueError("only byte-level BPE tokenizers that take texts as they are are supported")


class Remembered(dict):
    """Bytes that a function gives for a piece of text, computed once for most short pieces.

    A piece is remembered from the second time on, so that the many pieces that come only once
    take no room. When it is full, what was not asked for since the last time goes.
    """

    def __init__(self, function: Callable[[str], bytes]) -> None:
        super().__init__()
        self.function = function
        self.older: dict[str, bytes] = {}
        self.seen = bytearray(SEEN_PLACES)

    def __missing__(self, piece: str) -> bytes:
        result = self.older.get(piece)
        if result is None:
            result = self.function(piece)
            mark, place = divmod(hash(piece), SEEN_PLACES)
            mark = mark % 255 + 1
            if len(piece) > REMEMBERED_LENGTH or self.seen[place] != mark:
                self.seen[place] = mark
                return result
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[piece] = result
        return result

    def joined(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.__getitem__, pieces))
