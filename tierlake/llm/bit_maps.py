"""A map of bits that tells which keys may belong to a set, small enough to send to every task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a map: 8 MB, whatever the number of keys. With many keys more others pass as well.
BITS = 1 << 26


def bit_map(keys: DataFrame) -> np.ndarray:
    """The map of all values in the column ``key`` (64-bit hashes), filled in parts by Spark."""
    def fill(rows: pa.Table) -> pa.Table:
        bits = np.zeros(1 << 16, bool)
        bits[rows["bit"].to_numpy() & 0xFFFF] = True
        return pa.table({"part": rows["part"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    bit = F.col("key").bitwiseAND(F.lit(BITS - 1))
    parts = keys.select(bit.alias("bit"), F.shiftright(bit, 16).alias("part")).distinct().groupBy("part").applyInArrow(
        fill, "part long, bits binary")
    whole = np.zeros((BITS >> 16, 1 << 13), np.uint8)
    for part, bits in parts.collect():
        whole[part] = np.frombuffer(bits, np.uint8)
    return whole.ravel()


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the set; never false for one that is."""
    at = keys & (BITS - 1)
    return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
