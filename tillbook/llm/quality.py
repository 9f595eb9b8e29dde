"""Quality rules: text statistics and robust outlier detection per language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.segments import (
    ASCII_SPACE,
    NEWLINE,
    chunks,
    count_within,
    mixed,
    segment_hashes,
    segments,
    text_bytes,
    wider,
)
from tillbook.session import materialize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("x0", "x1", "x2", "x3", "x4")
# Share of a group whose spread is made smallest, steps towards it, and the squared distance
# beyond which a document is an outlier. Sound texts have long tails: one repeated line in a
# group without any is far from normal, but no junk. Ten standard deviations spare them.
CORE_SHARE = 0.5
CORE_STEPS = 4
MOST_DISTANCE = 100.0
# Weight, in documents, of the whole collection's spread within each group's.
PRIOR_DOCS = 200
# Smallest standard deviation of each feature, so that a constant one does not divide by zero.
LEAST_SPREAD = (0.5, 0.1, 0.05, 0.2, 0.2)

_SYMBOL_BYTE = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])


def text_statistics(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``STATISTICS`` of every whole text, beside the columns in ``keep``.

    n_words: runs of anything but ASCII white space; word_chars: code points in them;
    n_symbols: characters of ``SYMBOLS``; n_dup_lines: lines with a word that equal an earlier
    line; n_repeat_words: words inside five-word windows that the text has twice or more.
    Null and empty texts have zeros. Equal lines and windows are told by 64-bit hashes.
    """
    chosen = docs.select(*keep, F.col(text_col).alias("text_to_read"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text_to_read"):
            numbers = _statistics(batch.column("text_to_read"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), *(pa.array(n, pa.int64()) for n in numbers)], [*keep, *STATISTICS])

    schema = wider(docs.select(*keep).schema, ", ".join(f"{name} long" for name in STATISTICS))
    return chosen.mapInArrow(rows, schema)


def _statistics(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = text_bytes(texts)
    words = segments(data, offsets, ASCII_SPACE)
    in_word = ~ASCII_SPACE[data]
    opens_character = (data & 0xC0) != 0x80
    lines = segments(data, offsets, NEWLINE)
    filled = np.concatenate([[0], np.cumsum(in_word)])
    with_word = filled[lines.end] > filled[lines.start]
    line_keys = mixed(segment_hashes(data, lines)[with_word] + lines.text[with_word].astype(np.uint64))
    line_text = lines.text[with_word]
    first = np.unique(line_keys, return_index=True)[1]
    many = len(texts)
    repeated = np.bincount(line_text, minlength=many) - np.bincount(line_text[first], minlength=many)
    return [words.counts, count_within(in_word & opens_character, offsets), count_within(_SYMBOL_BYTE[data], offsets),
            repeated, _repeated_words(segment_hashes(data, words), words.text, many)]


def _repeated_words(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    windows = len(hashes) - REPEAT_WINDOW + 1
    if windows <= 0:
        return np.zeros(texts, dtype=np.int64)
    key = text[:windows].astype(np.uint64)
    for i in range(REPEAT_WINDOW):
        key = mixed(key + hashes[i:i + windows])
    start = np.flatnonzero(text[:windows] == text[REPEAT_WINDOW - 1:])
    _, which, times = np.unique(key[start], return_inverse=True, return_counts=True)
    twice = start[times[which] > 1]
    cover = np.zeros(len(hashes) + 1, dtype=np.int64)
    cover[twice] += 1
    cover[twice + REPEAT_WINDOW] -= 1
    return np.bincount(text[np.cumsum(cover[:-1]) > 0], minlength=texts)


def fails_basics() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def _features() -> list[Column]:
    words = F.greatest("n_words", F.lit(1))
    return [F.log1p("n_words"), F.log(F.greatest(F.col("word_chars") / words, F.lit(1.0))),
            F.log1p(10 * F.col("n_symbols") / words), F.log1p("n_dup_lines"),
            F.log1p(10 * F.col("n_repeat_words") / words)]


def judge(statistics: DataFrame, groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Add base_failed, distance and kept to the statistics; every row stays.

    Documents that pass the basic rules are compared with their language and source: each
    group's centre and spread are those of the half of its documents that lie closest
    together (minimum covariance determinant, by repeated concentration steps), and a squared
    Mahalanobis distance above ``MOST_DISTANCE`` rejects. Null languages and sources form
    groups of their own; in small groups the spread of the whole collection prevails.
    """
    scored = materialize(statistics.select(
        "*", fails_basics().alias("base_failed"), *[f.alias(n) for f, n in zip(_features(), FEATURES)],
        F.concat_ws("\x1f", *[F.coalesce(F.concat(F.lit("="), g), F.lit("")) for g in groups]).alias("group_key")))
    sound = scored.where("not base_failed").select("group_key", *FEATURES)
    models = _models(sound)
    for _ in range(CORE_STEPS):
        measured = sound.join(models, "group_key").withColumn("distance", _distance())
        # Stored, so that its measured size lets the join leave the documents where they are.
        radius = materialize(measured.groupBy("group_key").agg(
            F.percentile_approx("distance", F.lit(CORE_SHARE), F.lit(2000)).alias("radius")))
        models = _models(measured.join(radius, "group_key").where("distance <= radius").select("group_key", *FEATURES))
    judged = scored.join(models, "group_key", "left").withColumn(
        "distance", F.when(~F.col("base_failed"), _distance()))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MOST_DISTANCE)).drop(
        "group_key", "centre", "precision", *FEATURES)


def _distance() -> Column:
    """Squared Mahalanobis distance; ``precision`` is the inverse covariance, row by row."""
    apart = [F.col(x) - F.col("centre")[i] for i, x in enumerate(FEATURES)]
    many = len(FEATURES)
    total = F.lit(0.0)
    for i in range(many):
        for j in range(i, many):
            total = total + F.col("precision")[i * many + j] * apart[i] * apart[j] * (1 if i == j else 2)
    return total


def _models(rows: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each group, from sums that tasks add up first."""
    many = len(FEATURES)
    sums = [F.count("*").alias("n"), *[F.sum(x).alias(f"s_{x}") for x in FEATURES],
            *[F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"p_{i}_{j}") for i in range(many) for j in range(i, many)]]
    by_group = materialize(rows.groupBy("group_key").agg(*sums))
    overall = by_group.agg(*[F.sum(c).alias(c) for c in by_group.columns if c != "group_key"]).first().asDict()

    def moments(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        n = frame["n"].to_numpy(float)
        centre = frame[[f"s_{x}" for x in FEATURES]].to_numpy(float) / n[:, None]
        spread = np.empty((len(frame), many, many))
        for i in range(many):
            for j in range(i, many):
                spread[:, i, j] = spread[:, j, i] = frame[f"p_{i}_{j}"].to_numpy(float) / n - centre[:, i] * centre[:, j]
        return centre, spread

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prior_centre, prior = (m[0] for m in moments(pd.DataFrame([overall])))
        for frame in batches:
            n = frame["n"].to_numpy(float)[:, None, None]
            centre, spread = moments(frame)
            share = n / (n + PRIOR_DOCS)
            apart = centre - prior_centre
            spread = share * spread + (1 - share) * (prior + share * apart[:, :, None] * apart[:, None, :])
            centre = prior_centre + share[:, :, 0] * apart
            precision = np.linalg.inv(spread + np.diag(np.square(LEAST_SPREAD)))
            yield pd.DataFrame({"group_key": frame["group_key"], "centre": list(centre),
                                "precision": list(precision.reshape(len(frame), -1))})

    return materialize(by_group.mapInPandas(invert, "group_key string, centre array<double>, precision array<double>"))
