"""Toxicity: a weighted finite-state grammar over the clauses of a text.

Word transducers turn a clause into a string of classes (insult, threat, target, negation,
reported speech); patterns over that string say what kind of attack the clause is. Insults
are learned from labelled documents as word beginnings; so are the weights of the patterns.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.segments import chunks
from tillbook.session import materialize

# Closed word classes in English, German, French and Spanish; learning adds the insults.
CLASS_WORDS = {
    "H": "kill hurt destroy punch töten schlagen umbringen tuer frapper détruire matar golpear destruir",
    "T": "you your he she they du dich ihr euch er tu toi vous il elle ils tú te usted ustedes ellos",
    "N": "not never no isn't aren't don't nicht nie kein keine ne pas jamais nunca jamás ni",
    "R": "said says reported quoted claimed sagte sagt berichtete dit disait déclaré dijo dice declaró",
}
# Kinds of clause, strongest first; a clause counts for the first that fits its classes.
# I: insult, H: threat, T: target, N: negation, R: reported speech.
CLAUSE_KINDS = (
    ("reported", re.compile(r"R.*[IH]")),
    ("negated", re.compile(r"N[^IH]{0,1}[IH]")),
    ("threat", re.compile(r"T.*H|H.*T")),
    ("repeated", re.compile(r"I.*I")),
    ("aimed", re.compile(r"T.*I|I.*T")),
    ("insult", re.compile(r"I")),
)

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;:,\n]+")

TRAINING_TEXTS = 20_000
STEM_LENGTHS = (3, 12)
LEAST_TEXTS = 4
LEAST_LOG_ODDS = 3.0
MOST_STEMS = 5_000


@dataclass(frozen=True)
class Grammar:
    """Insulting word beginnings with their log odds, and the weights of the clause kinds."""

    stems: dict[str, float]
    weights: np.ndarray
    hint: str  # pattern that every text with an insult or a threat matches

    def clause_classes(self, clause: str) -> tuple[str, float]:
        """The classes of a clause's words in order, and the log odds of its worst insult."""
        classes, worst = [], 0.0
        for word in WORD.findall(clause):
            longest = min(len(word), STEM_LENGTHS[1])
            insult = max((self.stems.get(word[:n], 0.0) for n in range(STEM_LENGTHS[0], longest + 1)), default=0.0)
            if insult:
                classes.append("I")
                worst = max(worst, insult)
            elif word in _CLASS_OF:
                classes.append(_CLASS_OF[word])
        return "".join(classes), worst

    def features(self, text: str) -> np.ndarray:
        """Per clause kind the log of its number, the worst insult, and the share of bad clauses."""
        kinds, worst, clauses = Counter(), 0.0, 0
        for clause in CLAUSE_END.split(text.lower()):
            classes, insult = self.clause_classes(clause)
            clauses += 1
            worst = max(worst, insult)
            kinds[next((name for name, pattern in CLAUSE_KINDS if pattern.search(classes)), None)] += 1
        bad = clauses - kinds[None]
        return np.array([*(math.log1p(kinds[name]) for name, _ in CLAUSE_KINDS), worst, bad / clauses, 1.0])

    def rows(self, texts: pa.Array) -> np.ndarray:
        """The features of each text; one without insult or threat has none but the constant."""
        rows = np.zeros((len(texts), len(CLAUSE_KINDS) + 3))
        rows[:, -1] = 1.0
        hits = pc.match_substring_regex(texts, self.hint).fill_null(False).to_numpy(zero_copy_only=False)
        for row in np.flatnonzero(hits).tolist():
            rows[row] = self.features(texts[row].as_py())
        return rows

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.rows(texts) @ self.weights, -30, 30)))


_CLASS_OF = {word: name for name, words in CLASS_WORDS.items() for word in words.split()}


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> Grammar:
    """Learn a grammar from about ``TRAINING_TEXTS`` labelled documents.

    Labels are chosen by a hash of the id, so reruns agree; null labels are left out. Without
    toxic or without harmless examples the grammar knows only the threats, and scores low.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    share = TRAINING_TEXTS / max(known.count(), 1)
    chosen = known.where((F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)) < share)
    sample = materialize(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                         .join(F.broadcast(chosen), "id").where("text is not null").select("text", "label"))
    stems = _learn_insults(sample)
    words = sorted(stems) + CLASS_WORDS["H"].split()
    grammar = Grammar(stems, np.zeros(len(CLAUSE_KINDS) + 3), rf"(?i)(^|[^\pL])({'|'.join(words)})")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            rows = grammar.rows(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64())), batch.column("label")], ["x", "y"])

    rows = sample.select("text", F.col("label").cast("int").alias("label")).mapInArrow(
        features, "x array<double>, y int").groupBy("x", "y").count().toPandas()
    if rows["y"].nunique() < 2:
        weights = np.zeros(len(CLAUSE_KINDS) + 3)
        weights[-1] = -3.0
        return Grammar(stems, weights, grammar.hint)
    rows = rows.assign(key=rows["x"].map(tuple)).sort_values(["key", "y"])
    return Grammar(stems, _logistic(np.stack(rows["x"].tolist()), rows["y"].to_numpy(float), rows["count"].to_numpy(float)),
                   grammar.hint)


def _learn_insults(sample: DataFrame) -> dict[str, float]:
    """Word beginnings that toxic texts have far more often than others, with their log odds.

    Texts per word are counted first and added up for each beginning after that, so the
    second step works on the vocabulary alone.
    """
    totals = sample.agg(F.sum("label").alias("bad"), F.count("*").alias("all")).first()
    bad, good = totals["bad"] or 0, (totals["all"] or 0) - (totals["bad"] or 0)
    if not bad or not good:
        return {}
    words = sample.select("label", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))))
                          .alias("word")).groupBy("word").agg(F.sum("label").alias("bad"), F.count("*").alias("all"))
    lengths = F.sequence(F.lit(STEM_LENGTHS[0]), F.least(F.length("word"), F.lit(STEM_LENGTHS[1])))
    stems = words.where(F.length("word") >= STEM_LENGTHS[0]).select(
        "bad", "all", F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("stem"))
    odds = (F.log((F.col("bad") + 0.5) / bad) - F.log((F.col("all") - F.col("bad") + 0.5) / good)).alias("odds")
    found = (stems.groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("all").alias("all"))
             .where(F.col("bad") >= LEAST_TEXTS).select("stem", odds, "bad").where(F.col("odds") >= LEAST_LOG_ODDS)
             .orderBy(F.desc("bad"), "stem").limit(MOST_STEMS).collect())
    chosen: dict[str, float] = {}
    for row in sorted(found, key=lambda r: (len(r["stem"]), r["stem"])):
        if not any(row["stem"][:n] in chosen for n in range(STEM_LENGTHS[0], len(row["stem"]))):
            chosen[row["stem"]] = row["odds"]
    return chosen


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a small penalty on all but the constant."""
    penalty = np.full(x.shape[1], 0.1)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (p - y)) + penalty * weights
        bend = (x * (n * p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-6)
        step = np.linalg.solve(bend, slope)
        weights -= step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-9))
    return weights


def score(docs: DataFrame, grammar: Grammar, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, score) per document; null and empty texts get the score of a harmless one."""
    shared = docs.sparkSession.sparkContext.broadcast(grammar)
    chosen = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("text"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shared.value.score(batch.column("text")))], [id_col, "score"])

    return chosen.mapInArrow(rows, f"`{id_col}` {chosen.schema[id_col].dataType.simpleString()}, score double")
