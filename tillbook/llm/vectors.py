"""Sums of count vectors that every partition has one of."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame


def tree_sum(vectors: DataFrame, size: int) -> np.ndarray:
    """Add up vectors of ``size`` 64-bit counts, held as bytes in the only column.

    Executors add them in several steps, so that the driver gets few, however many partitions
    there are.
    """
    counts = vectors.rdd.map(lambda row: np.frombuffer(row[0], dtype=np.int64))
    return counts.treeAggregate(np.zeros(size, dtype=np.int64), np.add, np.add, depth=3)
