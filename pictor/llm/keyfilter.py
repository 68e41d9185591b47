"""A Bloom filter of fixed size, so that rows without a partner need not shuffle for a join.

The filter lets every listed key pass and few others.  Rows that pass are then joined exactly,
so a fuller filter costs traffic but never changes a result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 4 MB, whatever the number of keys.
_MARK_BITS = 25
# A key is a hash already, so three slices of its bits serve as its marks.
_SLICES = (0, 19, 39)


def possibly_in(keys: DataFrame, name: str) -> Callable[[Column], Column]:
    """A test whether a 64-bit hash may occur in the column ``name`` of ``keys``; false for nulls."""
    mask = (1 << _MARK_BITS) - 1
    marks = F.array(*(F.shiftrightunsigned(name, shift).bitwiseAND(F.lit(mask)) for shift in _SLICES))
    marked = keys.where(F.col(name).isNotNull()).select(F.explode(marks).alias("bit"))
    words = marked.groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS int))")).alias("bits")).toArrow()
    table = np.zeros((mask + 1) // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared = keys.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    def listed(hashes: pa.Array) -> pa.Array:
        found = hashes.is_valid().to_numpy(zero_copy_only=False)
        values = hashes.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for shift in _SLICES:
            bit = values >> np.uint64(shift) & np.uint64(mask)
            found = found & (shared.value[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) == 1)
        return pa.array(found)

    return F.arrow_udf(listed, "boolean")
