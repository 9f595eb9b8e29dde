"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.segments import chunks, wider

UNKNOWN = "und"
ORDERS = (1, 2, 3)
SLOTS = 1 << 16
# Labelled texts to learn from, per language and in all (languages beyond it are refused).
TEXTS_PER_LANGUAGE = 5_000
MOST_LANGUAGES = 1_000

_SPACE = 32
_MIX = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of the hashed n-grams (SLOTS x languages) and of the languages."""

    languages: list[str]
    grams: np.ndarray
    priors: np.ndarray


def gram_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts, the text that each belongs to, and letters per text.

    Characters are lower-cased; all but letters count as one space. N-grams of nothing but
    spaces and those that would reach into the next text are left out.
    """
    lowered = pc.utf8_lower(texts.fill_null(""))
    spaced = pc.replace_substring_regex(lowered, r"[^\pL]+", " ")
    padded = pc.binary_join_element_wise("", spaced, "", " ")
    sizes = np.asarray(pc.utf8_length(padded), dtype=np.int64)
    letters = sizes - np.asarray(pc.count_substring(padded, " "), dtype=np.int64)
    codes = np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    slots, owners = [], []
    for order in ORDERS:
        many = len(codes) - order + 1
        if many <= 0:
            continue
        value = np.full(many, order, dtype=np.uint32)
        for i in range(order):
            value = (value ^ codes[i:i + many]) * _MIX[i]
            value ^= value >> np.uint32(15)
        whole = owner[:many] == owner[order - 1:]
        whole &= (codes[:many] != _SPACE) | (codes[order - 1:] != _SPACE)
        slots.append((value[whole] & np.uint32(SLOTS - 1)).astype(np.int32))
        owners.append(owner[:many][whole])
    if not slots:
        return np.zeros(0, np.int32), np.zeros(0, np.int32), letters
    return np.concatenate(slots), np.concatenate(owners), letters


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from the labelled texts; rows with a null text or language are left out.

    At most about ``TEXTS_PER_LANGUAGE`` texts a language count, chosen by a hash of the text,
    so that reruns agree and copies of a text do not crowd out others. Each task adds up
    its texts' n-grams; only these sums (languages x SLOTS) are combined and collected.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang_col).count().orderBy(lang_col).limit(MOST_LANGUAGES + 1).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32), np.zeros(0, np.float32))
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages in {lang_col}")
    languages = sorted(sizes)
    number = F.create_map(*[x for i, lang in enumerate(languages) for x in (F.lit(lang), F.lit(i))])
    share = F.create_map(*[x for lang in languages
                           for x in (F.lit(lang), F.lit(min(1.0, TEXTS_PER_LANGUAGE / sizes[lang])))])
    sample = rows.where(_unit_hash(F.col(text_col)) < share[F.col(lang_col)])
    many = len(languages)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS * many, dtype=np.int64)
        for batch in chunks(batches, "text"):
            slots, owners, _ = gram_slots(batch.column("text"))
            lang = np.asarray(batch.column("lang"), dtype=np.int64)
            total += np.bincount(slots.astype(np.int64) * many + lang[owners], minlength=len(total))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], ["cell", "n"])

    counted = (sample.select(F.col(text_col).alias("text"), number[F.col(lang_col)].alias("lang"))
               .mapInArrow(add_up, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full(SLOTS * many, 0.1)
    counts[counted["cell"].to_numpy(np.int64)] += counted["n"].to_numpy(np.float64)
    counts = counts.reshape(SLOTS, many)
    prior = np.array([sizes[lang] for lang in languages], dtype=float)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32),
                         np.log(prior / prior.sum()).astype(np.float32))


def _unit_hash(value: Column) -> Column:
    """A number from 0 up to 1 that depends on the value alone."""
    return F.pmod(F.xxhash64(value), F.lit(1 << 30)) / float(1 << 30)


def score_texts(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest language's number for each text (-1: none) and its probability."""
    slots, owners, letters = gram_slots(texts)
    many = len(texts)
    if not model.languages or not many:
        return np.full(many, -1), np.zeros(many)
    totals = np.stack([np.bincount(owners, weights=model.grams[:, i][slots], minlength=many)
                       for i in range(len(model.languages))], axis=1) + model.priors
    best = totals.argmax(axis=1)
    odds = np.exp(totals - totals.max(axis=1, keepdims=True))
    known = letters > 0
    return np.where(known, best, -1), np.where(known, 1 / odds.sum(axis=1), 0.0)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add lang_pred and lang_score to the rows of ``docs``, whose other columns stay.

    A text that is null or has no letter gets ``und`` and 0; so does every text if the
    model has learned no language. Columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    chosen = docs.select(*[F.col(f"`{c}`") for c in kept])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], dtype=object)
        for batch in chunks(batches, text_col):
            best, score = score_texts(batch.column(text_col), shared.value)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(names[best], pa.string()), pa.array(score)],
                [*kept, "lang_pred", "lang_score"])

    return chosen.mapInArrow(add, wider(chosen.schema, "lang_pred string, lang_score double"))
