"""A set of 64-bit hashes as one table of bits, small enough for every task.

It has the same size whatever it holds. Two hashes may share a bit, so it can only
rule hashes out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27


def bit_table(frame: DataFrame, column: str) -> np.ndarray:
    """The table that holds the hashes in a long column."""
    slot = F.shiftrightunsigned(column, 64 - BITS)
    groups = frame.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).cast("int").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")).toArrow()
    table = np.zeros(1 << (BITS - 6), dtype=np.uint64)
    table[groups.column("at").to_numpy()] = groups.column("bits").to_numpy().view(np.uint64)
    return table


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which unsigned hashes the table may hold; the others it doesn't."""
    slots = hashes >> np.uint64(64 - BITS)
    return (table[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63))) & np.uint64(1) == 1
