"""Text rules: blanks, accent- and case-insensitive search, regex trimming.

Search folds both sides the same way: lower case, then every letter that decomposes under
NFD loses its combining marks (đ does not decompose, so it stays distinct from d). Marks
already stored decomposed are removed by a ``\\p{M}`` regex. All of it is built-in Spark
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _without_marks(value: str) -> str:
    """Drop combining marks; what then still decomposes (Korean syllables) is put together."""
    kept = (c for c in unicodedata.normalize("NFD", value) if not unicodedata.category(c).startswith("M"))
    return unicodedata.normalize("NFC", "".join(kept))


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """(source, target) strings for ``translate``: every letter of any script that is one
    other letter without its marks. Built from that rule rather than listed."""
    pairs = [(ch, _without_marks(ch)) for ch in map(chr, range(0xC0, sys.maxunicode + 1))
             if unicodedata.decomposition(ch)]
    changed = [(ch, base) for ch, base in pairs if len(base) == 1 and base != ch]
    return "".join(ch for ch, _ in changed), "".join(base for _, base in changed)


def fold_text_py(value: str) -> str:
    """Python twin of :func:`fold_text`, used for parameters known on the driver."""
    return _without_marks(value.lower())


def fold_text(col: Column | str) -> Column:
    """Lower case, accents removed (NFC or NFD input)."""
    c = F.col(col) if isinstance(col, str) else col
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(F.lower(c), src, dst), r"\p{M}+", "")


def like_pattern(search: str) -> str:
    """LIKE pattern for 'contains, ignoring case and accents'; % and _ keep their meaning."""
    folded = fold_text_py(search).replace("\\", "\\\\")
    return f"%{folded}%"


def matches_search(search: str | None, *cols: Column | str) -> Column:
    """True when ``search`` is blank or occurs in any of ``cols`` (NULL columns never match)."""
    if search is None or search == "":
        return F.lit(True)
    pattern = like_pattern(search)
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(fold_text(c).like(pattern), F.lit(False))
    return cond


def is_blank(col: Column | str) -> Column:
    """Missing for a text field: NULL or the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(""))


def is_blank_id(col: Column | str) -> Column:
    """Missing for an id or number: NULL or 0 (ids start at 1)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(0))


def empty_to_null(col: str) -> Column:
    """NULL for empty text; any other text stays, "0" included."""
    return F.nullif(F.col(col), F.lit(""))


def blank_to_null(col: Column | str) -> Column:
    """NULL for NULL, empty text or numeric zero; the value otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | (c.cast("string") == F.lit("")), F.lit(None)).when(
        c.cast("string").try_cast("double") == F.lit(0.0), F.lit(None)).otherwise(c)


def unicode_trim(col: Column | str) -> Column:
    """Trim any Unicode white space at both ends (``trim`` leaves tabs and NBSP)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
