"""Documents drawn from a corpus so that their words resemble a target collection.

Runs of words are hashed into buckets. A bucket is worth more the more frequent it is in the
target than in the corpus; a document weighs the mean of its buckets. Adding a random number
(Gumbel noise) and keeping the highest sums draws without replacement in proportion to the
weights. The lowest sum that is still kept is found by a distributed quickselect, so only the
documents drawn are ever sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillbook.llm.segments import LOWER, NOT_ALPHANUMERIC, chunks
from tillbook.llm.vectors import tree_sum
from tillbook.session import materialize

# Gains, weights and noise are whole thousandths.
SCALE = 1000
PIVOTS = 16
# Lower case for A-Z, a blank for every other ASCII character but letters and digits.
WORD_BYTES = np.where(NOT_ALPHANUMERIC, 0x20, LOWER).astype(np.uint8).tobytes()


def feature_buckets(text: str | None, most_words: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of each run of 1 to ``most_words`` words."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    runs = list(words)
    for length in range(2, most_words + 1):
        runs += map(b" ".join, zip(*(words[i:] for i in range(length))))
    return len(words), np.fromiter(map(crc32, runs), dtype=np.int64, count=len(runs)) % buckets


def bucket_counts(texts: DataFrame, text_col: str, most_words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                totals += np.bincount(feature_buckets(text.as_py(), most_words, buckets)[1], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array([totals.tobytes()], pa.binary())], ["totals"])

    return tree_sum(texts.select(text_col).mapInArrow(count, "totals binary"), buckets)


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The logarithm of each bucket's share in the target over that in the corpus, smoothed by one."""
    buckets, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(SCALE * math.log((t + 1.0) * (all_corpus + buckets) / ((s + 1.0) * (all_target + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, most_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, n_words, n_features, weight) per document; without features it weighs 0."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found = [feature_buckets(text, most_words, len(gains)) for text in batch.column("text").to_pylist()]
            weights = [int(gains[f].sum()) // max(len(f), 1) for _, f in found]
            columns = [[n for n, _ in found], [len(f) for _, f in found], weights]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *[pa.array(c, pa.int64()) for c in columns]],
                                             ["id", "n_words", "n_features", "weight"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(rows, f"id {chosen.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def noise(id_: Column, seed: int) -> Column:
    """Gumbel noise that depends on nothing but the id and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def kth_key(keys: DataFrame, k: int) -> Column:
    """The k-th smallest ``key`` (a struct column), for 1 <= k <= rows.

    Each round draws some keys at random, counts exactly how many keys lie below, at and
    between them, and goes on within the one gap that holds the k-th. Rows never move; a round
    sends a few counts to the driver.
    """
    fields = keys.schema["key"].dataType.fields

    def literal(row: Row) -> Column:
        return F.struct(*[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in fields])

    seed = 0
    while True:
        draw = F.xxhash64("key", F.lit(seed))
        drawn = keys.groupBy(F.pmod(draw, F.lit(PIVOTS))).agg(F.min_by("key", draw).alias("key")).select("key").distinct()
        pivots = [literal(row["key"]) for row in drawn.orderBy("key").collect()]
        # 2i is the gap before pivot i, 2i + 1 the pivot itself.
        place = sum((F.when(F.col("key") > p, 2).when(F.col("key") == p, 1).otherwise(0) for p in pivots), F.lit(0))
        for row in keys.groupBy(place.alias("place")).count().orderBy("place").collect():
            if k <= row["count"]:
                break
            k -= row["count"]
        pivot, at_pivot = divmod(row["place"], 2)
        if at_pivot:
            return pivots[pivot]
        if pivot:
            keys = keys.where(F.col("key") > pivots[pivot - 1])
        if pivot < len(pivots):
            keys = keys.where(F.col("key") < pivots[pivot])
        seed += 1


def ranked(rows: DataFrame) -> DataFrame:
    """Number the rows from 1 in the order of ``key``, sorted in parts."""
    part = F.shiftright("place", 33)  # the id has the partition in its high bits
    placed = materialize(rows.repartitionByRange("key").sortWithinPartitions("key").withColumn("place", F.monotonically_increasing_id()))
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(starts), part == F.col("part")).withColumn("rank", F.col("start") + within + 1).drop("part", "start", "place")


def resample(docs: DataFrame, target: DataFrame, percent: int, most_words: int = 1, buckets: int = 10_000,
             least_words: int = 20, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words`` words or more.

    Returns one row (id, n_features, weight, score, rank) per document. Those drawn are ranked
    from 1 by falling score, ties by id; the others have no rank. Null texts have no words.
    Repeated rows each count as a document. Rows without an id share their noise and come
    before others of the same score. An empty target makes rare words worth more.
    """
    gains = bucket_gains(*(bucket_counts(t, text_col, most_words, buckets) for t in (docs, target)))
    score = F.col("weight") + noise(F.col("id"), seed)
    scored = materialize(weigh(docs, gains, most_words, id_col, text_col).withColumn("score", score).withColumn(
        "key", F.struct((-F.col("score")).alias("falling"), "id")))
    allowed = F.col("n_words") >= least_words
    eligible = scored.where(allowed)
    drawn = percent * eligible.count() // 100
    columns = "id", "n_features", "weight", "score", "rank"
    if not drawn:
        return scored.withColumn("rank", F.lit(None).cast("long")).select(*columns)
    last = kth_key(eligible.select("key"), drawn)
    # Rows equal to the last one may be more than there is room for.
    winners = ranked(eligible.where(F.col("key") <= last)).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = scored.where(~allowed | (F.col("key") > last)).withColumn("rank", F.lit(None).cast("long"))
    return winners.select(*columns).unionByName(others.select(*columns))
