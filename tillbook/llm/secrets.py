"""Secret scans: fixed patterns, and a character network over every other long token.

The patterns find assigned passwords and keys, access key ids and hexadecimal keys. Their
findings in all documents are the labelled examples for a small convolutional
network, which reads each candidate token with the text around it and adds what looks alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.segments import chunks, segments, text_bytes, wider
from tillbook.session import materialize

ASSIGNED = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_KEY = re.compile(r"[0-9a-f]+")
TOKEN = re.compile(r"[A-Za-z0-9+/_=.-]{16,}")
ASSIGNED_HINT = r"(?i)passw|secret|token|api_?key"
# Kinds in the order in which findings at the same place are listed.
KINDS = ("assign", "access", "hex", "learned")

# The network is fitted on at most so many findings and as many other tokens.
TRAINING_TOKENS = 6_000
BEFORE, LENGTH = 20, 64
# Views of a long token are so far apart, and the last one shows so much of what follows.
STEP, AFTER = 22, 12
LEAST_RECALL = 0.98

_TOKEN_BYTE = np.array([not TOKEN.match(chr(b) * 16) for b in range(256)])
_SHORTEST_RUN = 16


def pattern_findings(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of everything the patterns find, in code points, end exclusive."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    for run in TOKEN.finditer(text):
        for kind, pattern, least in (("access", ACCESS_KEY, 20), ("hex", HEX_KEY, 24)):
            found += [(m.start(), m.end(), kind) for m in pattern.finditer(text, run.start(), run.end())
                      if m.end() - m.start() >= least]
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))


def other_tokens(text: str, found: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Long tokens, and long parts of tokens, that no pattern covers."""
    out, spans, first = [], sorted((start, end) for start, end, _ in found), 0
    for token in TOKEN.finditer(text):
        at = token.start()
        while first < len(spans) and spans[first][1] <= at:
            first += 1
        for i in range(first, len(spans)):
            start, end = spans[i]
            if start >= token.end():
                break
            if start - at >= _SHORTEST_RUN:
                out.append((at, start))
            at = max(at, end)
        if token.end() - at >= _SHORTEST_RUN:
            out.append((at, token.end()))
    return out


def token_views(text: str, start: int, end: int) -> list[bytes]:
    """Overlapping views that show a whole token and the text on both sides of it."""
    last = max(start + 1, end + AFTER - (LENGTH - BEFORE) + STEP)
    return [token_view(text, at) for at in range(start, last, STEP)]


def token_view(text: str, start: int) -> bytes:
    """The characters from a place on and those before it, one byte each, 0 where there is no text."""
    view = text[max(0, start - BEFORE):start - BEFORE + LENGTH].encode("ascii", "replace")
    return view.rjust(min(LENGTH, len(view) + max(0, BEFORE - start)), b"\0").ljust(LENGTH, b"\0")


def worth_reading(texts: pa.Array) -> np.ndarray:
    """Which texts can have a finding or a candidate at all."""
    data, offsets = text_bytes(texts)
    runs = segments(data, offsets, _TOKEN_BYTE)
    long = np.bincount(runs.text[runs.end - runs.start >= _SHORTEST_RUN], minlength=len(texts)) > 0
    hint = pc.match_substring_regex(texts, ASSIGNED_HINT).fill_null(False).to_numpy(zero_copy_only=False)
    return long | hint


@dataclass
class TokenNetwork:
    """Character embedding, one convolution, the largest response of each filter, one output."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    scale: np.ndarray  # slope and offset that turn outputs into calibrated log odds
    threshold: float
    precision: float = float("nan")  # of the held-back examples at the threshold

    WIDTH = 5

    @classmethod
    def fresh(cls, seed: int = 7, channels: int = 8, filters: int = 24) -> TokenNetwork:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.5, (128, channels)), rng.normal(0, 0.2, (cls.WIDTH * channels, filters)),
                   np.zeros(filters), np.zeros(filters + 1), np.array([1.0, 0.0]), 1.0)

    def _forward(self, views: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        embedded = self.embedding[views]
        many, length, channels = embedded.shape
        windows = np.lib.stride_tricks.sliding_window_view(embedded, self.WIDTH, axis=1)
        windows = windows.transpose(0, 1, 3, 2).reshape(many, length - self.WIDTH + 1, self.WIDTH * channels)
        answers = windows @ self.filters + self.bias
        best = answers.argmax(axis=1)
        top = np.maximum(np.take_along_axis(answers, best[:, None], axis=1)[:, 0], 0)
        return windows, best, top, top @ self.out[:-1] + self.out[-1]

    def probability(self, views: np.ndarray) -> np.ndarray:
        scores = [self._forward(views[i:i + 512])[-1] for i in range(0, len(views), 512)]
        return _sigmoid(self.scale[0] * np.concatenate([*scores, np.zeros(0)]) + self.scale[1])

    def fit(self, views: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.01) -> None:
        """Adam on the logistic loss; both classes weigh the same."""
        rng = np.random.default_rng(11)
        weights = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
        tensors = [self.embedding, self.filters, self.bias, self.out]
        means, squares = [np.zeros_like(t) for t in tensors], [np.zeros_like(t) for t in tensors]
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 64)):
                step += 1
                for t, g, m, s in zip(tensors, self._gradients(views[rows], labels[rows], weights[rows]), means, squares):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    t -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)

    def _gradients(self, views: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        windows, best, top, score = self._forward(views)
        error = (_sigmoid(score) - labels) * weights / len(labels)
        to_top = error[:, None] * self.out[:-1] * (top > 0)
        rows = np.arange(len(views))[:, None]
        seen = windows[rows, best]  # views x filters x window
        to_window = to_top[:, :, None] * self.filters.T[None]
        to_embedding = np.zeros_like(self.embedding)
        letters = views[rows[:, :, None], best[:, :, None] + np.arange(self.WIDTH)]
        np.add.at(to_embedding, letters, to_window.reshape(*letters.shape, -1))
        return [to_embedding, np.einsum("nf,nfw->wf", to_top, seen), to_top.sum(axis=0),
                np.append(error @ top, error.sum())]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train_network(docs: DataFrame, text_col: str = "text") -> TokenNetwork | None:
    """Fit a network on the pattern findings of all documents.

    Of many examples, ``TRAINING_TOKENS`` are chosen by a hash, so reruns agree. A third of the tokens is
    held back to calibrate the scores and to set the threshold: the highest that keeps
    ``LEAST_RECALL`` of the held-back findings. None if there are under 20 findings or other
    tokens; a scan then adds nothing to the patterns.
    """
    texts = docs.select(F.col(text_col).alias("text"))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: tuple[set[bytes], set[bytes]] = (set(), set())
        for batch in chunks(batches, "text"):
            for text in batch.column("text").filter(pa.array(worth_reading(batch.column("text")))).to_pylist():
                found = pattern_findings(text)
                kept[1].update(_value_start(text, start, kind) for start, _, kind in found)
                kept[0].update(view for span in other_tokens(text, found) for view in token_views(text, *span))
            for views in kept:
                if len(views) > 2 * TRAINING_TOKENS:
                    views.intersection_update(sorted(views, key=_rank)[:TRAINING_TOKENS])
        rows = [(_rank(view), view, label) for label, views in enumerate(kept) for view in sorted(views, key=_rank)[:TRAINING_TOKENS]]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(
            (pa.binary(), pa.binary(), pa.int32()))], ["rank", "view", "label"])

    distinct = materialize(texts.mapInArrow(examples, "rank binary, view binary, label int").distinct())
    each = [distinct.where(F.col("label") == y).orderBy("rank").limit(TRAINING_TOKENS).toPandas() for y in (0, 1)]
    if min(map(len, each)) < 20:
        return None
    views = np.frombuffer(b"".join(bytes(v) for part in each for v in part["view"]), np.uint8).reshape(-1, LENGTH)
    labels = np.repeat([0.0, 1.0], [len(part) for part in each])
    held = np.arange(len(labels)) % 3 == 0
    network = TokenNetwork.fresh()
    network.fit(views[~held], labels[~held])
    _calibrate(network, views[held], labels[held])
    return network


def _rank(view: bytes) -> bytes:
    return blake2b(view, digest_size=16).digest()


def _value_start(text: str, start: int, kind: str) -> bytes:
    """A finding as a candidate looks: an assignment is seen from its value on."""
    return token_view(text, ASSIGNED.match(text, start).start(2) if kind == "assign" else start)


def _calibrate(network: TokenNetwork, views: np.ndarray, labels: np.ndarray) -> None:
    """Platt scaling by Newton steps, then the recall-constrained threshold."""
    score = np.concatenate([network._forward(views[i:i + 512])[-1] for i in range(0, len(views), 512)])
    inputs = np.stack([score, np.ones_like(score)], axis=1)
    target = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    for _ in range(20):
        p = _sigmoid(inputs @ network.scale)
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        network.scale = network.scale - np.linalg.solve(bend, inputs.T @ (p - target) + 1e-3 * (network.scale - [1, 0]))
    sure = network.probability(views)
    network.threshold = float(np.quantile(sure[labels == 1], 1 - LEAST_RECALL, method="lower"))
    network.precision = float(labels[sure >= network.threshold].mean())


FINDINGS = "findings array<struct<start: int, end: int, kind: string>>"


def findings(texts: pa.Array, network: TokenNetwork | None) -> list[list[tuple[int, int, str]]]:
    """All findings of each text, by start and then kind; patterns always win over the network."""
    out: list[list[tuple[int, int, str]]] = [[] for _ in range(len(texts))]
    asked, views, owners = [], [], []
    for row in np.flatnonzero(worth_reading(texts)).tolist():
        text = texts[row].as_py()
        out[row] = pattern_findings(text)
        for start, end in other_tokens(text, out[row]) if network else []:
            asked.append((row, start, end))
            for view in token_views(text, start, end):
                views.append(view)
                owners.append(len(asked) - 1)
    if asked:
        best = np.zeros(len(asked))
        np.maximum.at(best, owners, network.probability(np.frombuffer(b"".join(views), np.uint8).reshape(-1, LENGTH)))
        for (row, start, end), yes in zip(asked, best >= network.threshold):
            if yes:
                out[row].append((start, end, "learned"))
                out[row].sort(key=lambda f: (f[0], KINDS.index(f[2])))
    return out


def scan(docs: DataFrame, network: TokenNetwork | None, text_col: str = "text") -> DataFrame:
    """Add the column ``findings`` (start, end, kind) to ``docs``; the other columns stay.

    Offsets count code points; the end is exclusive. Null and empty texts have none. A
    column that is already named ``findings`` is replaced.
    """
    return _with_findings(docs, network, text_col, redact=False)


def redact(docs: DataFrame, network: TokenNetwork | None, text_col: str = "text") -> DataFrame:
    """Like ``scan``, with every finding in the text replaced by ``[secret]``."""
    return _with_findings(docs, network, text_col, redact=True)


def _with_findings(docs: DataFrame, network: TokenNetwork | None, text_col: str, redact: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(network)
    chosen = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "findings"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text_col):
            found = findings(batch.column(text_col), shared.value)
            columns = {name: batch.column(name) for name in batch.schema.names}
            if redact and any(found):
                texts = columns[text_col].to_pylist()
                columns[text_col] = pa.array([without(t, f) if f else t for t, f in zip(texts, found)], pa.string())
            rows = [[{"start": a, "end": b, "kind": k} for a, b, k in f] for f in found]
            columns["findings"] = pa.array(rows, pa.list_(pa.struct(
                [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])))
            yield pa.RecordBatch.from_pydict(columns)

    return chosen.mapInArrow(add, wider(chosen.schema, FINDINGS))


def without(text: str, found: list[tuple[int, int, str]]) -> str:
    """The text with each stretch of findings replaced by ``[secret]``."""
    out, at = [], 0
    for start, end, _ in found:
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
