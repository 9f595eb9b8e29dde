"""URL filters: rules for hosts and paths, looked up in a sorted array of digests."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.segments import wider

# Every executor gets a copy of the rule file. A larger list has to be applied in parts.
MOST_RULE_BYTES = 1 << 30
_A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(_part(url, 1), _A_TO_Z, _A_TO_Z.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def write_rules(spark: SparkSession, rules: dict[str, str]) -> str:
    """Ship rules to the executors; returns the name that ``judge_urls`` takes.

    ``rules`` maps host and path beginning, joined (``example.net/en/``), to a verdict. The file
    has the sorted 64-bit xxhash keys, where each rule's text ends, and the texts; executors
    map it into memory, so its size costs no heap.
    """
    keyed = sorted((xxhash.xxh64_intdigest(rule), rule, verdict) for rule, verdict in rules.items())
    texts = [f"{rule}\n{verdict}".encode() for _, rule, verdict in keyed]
    if sum(map(len, texts)) + 16 * len(texts) > MOST_RULE_BYTES:
        raise ValueError(f"the rules take more than {MOST_RULE_BYTES} bytes; apply them in parts")
    # Only lengths and label counts that some rule has need to be probed.
    shapes = sorted({(host.count(".") + 1, len(rule) - len(host)) for rule in rules for host in [rule.partition("/")[0]]})
    name = f"url-rules-{uuid.uuid4().hex}"
    with open(os.path.join(tempfile.mkdtemp(prefix="url-rules-"), name), "wb") as out:
        for part in (np.array([len(texts), len(shapes)], np.int64), np.array(shapes, np.int64).reshape(-1),
                     np.array([k for k, _, _ in keyed], np.uint64), np.cumsum([0, *map(len, texts)], dtype=np.int64)):
            out.write(part.tobytes())
        out.write(b"".join(texts))
    spark.sparkContext.addFile(out.name)
    return name


@dataclass(frozen=True)
class RuleFile:
    shapes: list[tuple[int, int]]
    digests: np.ndarray
    ends: np.ndarray
    texts: np.ndarray

    def text(self, place: int) -> tuple[str, str]:
        rule, _, verdict = bytes(self.texts[self.ends[place]:self.ends[place + 1]]).decode().rpartition("\n")
        return rule, verdict


@lru_cache(maxsize=8)
def open_rules(name: str) -> RuleFile:
    """Map a shipped rule file; nothing is read before it is probed."""
    content = np.memmap(SparkFiles.get(name), dtype=np.uint8, mode="r")
    many, shapes = content[:16].view(np.int64).tolist()
    at = 16 + 16 * shapes
    digests = content[at:at + 8 * many].view(np.uint64)
    ends = content[at + 8 * many:at + 16 * many + 8].view(np.int64)
    return RuleFile([tuple(s) for s in content[16:at].view(np.int64).reshape(-1, 2).tolist()],
                    digests, ends, content[at + 16 * many + 8:])


def match_rules(hosts: list[str], paths: list[str], rules: RuleFile) -> list[tuple[str, str] | None]:
    """The longest fitting rule and its verdict for each host and path.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    Candidates of all URLs are found by one binary search per round; equal digests are told
    apart by the stored texts. Of two equally long rules, that of the longer host wins.
    """
    urls, candidates = [], []
    for i, (host, path) in enumerate(zip(hosts, paths)):
        labels = host.split(".")
        for count, length in rules.shapes:
            if count <= len(labels) and length <= len(path):
                urls.append(i)
                candidates.append(".".join(labels[len(labels) - count:]) + path[:length])
    best: list[tuple[str, str] | None] = [None] * len(hosts)
    if not candidates:
        return best
    keys = np.fromiter(map(xxhash.xxh64_intdigest, candidates), np.uint64, len(candidates))
    place = np.searchsorted(rules.digests, keys)
    open_ = np.arange(len(keys))
    while len(open_):
        open_ = open_[place[open_] < len(rules.digests)]
        open_ = open_[rules.digests[place[open_]] == keys[open_]]
        for c in open_.tolist():
            rule, verdict = rules.text(place[c])
            held = best[urls[c]]
            if rule == candidates[c] and (held is None or _rank(rule) > _rank(held[0])):
                best[urls[c]] = (rule, verdict)
        place[open_] += 1
    return best


def _rank(rule: str) -> tuple[int, int]:
    return len(rule), len(rule.partition("/")[0])


def judge_urls(pages: DataFrame, rules: str, default: str = "allow", url_col: str = "url",
               id_col: str = "page_id") -> DataFrame:
    """One row (id, host, path, rule, verdict) per page; without a rule the default verdict.

    A null url and one without ``://`` have an empty host and path, which no rule fits.
    """
    parts = pages.select(F.col(id_col).alias(id_col), url_host(F.col(url_col)).alias("host"),
                         url_path(F.col(url_col)).alias("path"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = match_rules(batch.column("host").to_pylist(), batch.column("path").to_pylist(), open_rules(rules))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f and f[0] for f in found], pa.string()),
                 pa.array([f[1] if f else default for f in found], pa.string())],
                [id_col, "host", "path", "rule", "verdict"])

    return parts.mapInArrow(rows, wider(parts.schema, "rule string, verdict string"))
