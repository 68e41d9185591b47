"""Keyed pseudo-random draws.

Randomness is a hash of the seed and the row's key, never generator state, so every
draw survives repartitioning, retries and re-execution.  md5 is used because it is
also available in SQL engines used to cross-check results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_text(*parts: Column | str | int) -> Column:
    """The text '<p1>:<p2>:...' from literals and columns."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return F.concat_ws(":", *[c.cast("string") for c in cols])


def md5_key(*parts: Column | str | int) -> Column:
    """Lower-case hex md5 of '<p1>:<p2>:...', a uniform sort key."""
    return F.md5(keyed_text(*parts))


def uniform(*parts: Column | str | int) -> Column:
    """A draw in [0, 1): the first 8 hex digits of the md5 key divided by 2^32."""
    head = F.substring(md5_key(*parts), 1, 8)
    return F.conv(head, 16, 10).cast("long") / F.lit(float(1 << 32))
