"""A filter of fixed size that tells which keys can be in a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter; 4 MiB whatever the size of the table.
FILTER_BITS = 1 << 25
_BLOCK_BITS = 32_768  # of one aggregated bitmap


class KeyFilter:
    """Set of 64-bit keys that never misses a member and rarely takes another key for one.

    The more keys it was made of, the more other keys pass, so an exact join has to follow.
    """

    def __init__(self, blocks: dict[int, bytes]) -> None:
        self.bits = np.zeros(FILTER_BITS // 8, np.uint8)
        for number, block in blocks.items():
            at = number * _BLOCK_BITS // 8
            self.bits[at : at + _BLOCK_BITS // 8] = np.frombuffer(block, np.uint8)

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> KeyFilter:
        """Spark sets the bits; the driver gets the finished bitmap of fixed size."""
        slot = F.pmod(F.col(key), F.lit(FILTER_BITS)) + 1
        blocks = (
            rows.where(F.col(key).isNotNull())
            .select(F.bitmap_bucket_number(slot).alias("number"), F.bitmap_bit_position(slot).alias("bit"))
            .groupBy("number")
            .agg(F.bitmap_construct_agg("bit").alias("block"))
        )
        return cls({r["number"] - 1: bytes(r["block"]) for r in blocks.toLocalIterator()})

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slot = keys.view(np.uint64) & np.uint64(FILTER_BITS - 1)
        return (self.bits[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
