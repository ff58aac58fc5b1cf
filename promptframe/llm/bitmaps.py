"""A set of hashes as a bit map of fixed size, small enough for every task whatever the input."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits in each value that Spark's bit map aggregate returns.
ROW_BITS = 32_768


class BitMap:
    """Which hashes may be in a set: never wrong about a member, and more often right the larger the map.

    ``hashes`` has the 64-bit hashes as its only column.  The lowest two bits don't count, so that callers can use
    them.  What is fetched has the size of the map, however many hashes there are.
    """

    def __init__(self, hashes: DataFrame, bits: int):
        if bits % ROW_BITS or bits & (bits - 1):
            raise ValueError(f"the size must be a power of two and at least {ROW_BITS}")
        self.last = np.uint64(bits - 1)
        self.map = np.zeros(bits // 8, dtype=np.uint8)
        at = F.shiftrightunsigned(hashes.columns[0], 2).bitwiseAND(F.lit(bits - 1)) + 1
        rows = hashes.select(F.bitmap_bucket_number(at).alias("bucket"), F.bitmap_bit_position(at).alias("bit")).groupBy(
            "bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
        for row in rows.toLocalIterator():
            start = (row["bucket"] - 1) * ROW_BITS // 8
            self.map[start:start + ROW_BITS // 8] = np.frombuffer(row["bits"], dtype=np.uint8)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """For each hash (as an unsigned number) whether it may be in the set."""
        at = hashes >> np.uint64(2) & self.last
        return (self.map[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
