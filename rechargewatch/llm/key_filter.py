"""A filter of fixed size that tells which keys can't be among many others."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of a filter: 8 MB on every executor.
KEY_BITS = 1 << 26


class KeyFilter:
    """A bit for each remainder of the keys it was made from; others may share one.

    Built as 64-bit words by the cluster, so at most ``KEY_BITS / 64`` rows
    reach the driver however many keys there are.
    """

    def __init__(self, keys: DataFrame, bits: int = KEY_BITS) -> None:
        place = F.pmod("key", F.lit(bits))
        flag = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
        words = keys.groupBy(F.floor(place / 64).alias("at")).agg(F.bit_or(flag).alias("word")).toArrow()
        self.words = np.zeros(bits // 64, dtype=np.uint64)
        self.words[words["at"].to_numpy()] = words["word"].to_numpy().view(np.uint64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place = (keys % (64 * len(self.words))).astype(np.uint64)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)

    def split(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """The rows whose ``key`` may be among the filter's, and those whose key is not; no row is moved."""
        words = pa.array([self.words.view(np.int64)], pa.list_(pa.int64()))
        table = F.broadcast(rows.sparkSession.createDataFrame(pa.table({"words": words})))
        place = F.pmod(key, F.lit(64 * len(self.words)))
        known = F.getbit(F.get(table["words"], F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1
        return rows.join(table, known, "left_semi"), rows.join(table, known, "left_anti")
