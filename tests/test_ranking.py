"""Exact positions from id ranges."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pictor.operators.ranking import cut_points, with_id_position


@pytest.mark.parametrize("ranges", [513, 700, 1500])
def test_id_ranges_are_even(spark, ranges):
    rows = 60_000
    ids = spark.range(rows).select((F.col("id") * F.col("id")).alias("id"))
    sizes = np.diff(np.searchsorted(np.arange(rows) ** 2, [0, *cut_points(ids, "id", ranges), rows ** 2]))
    assert len(sizes) == ranges and sizes.max() <= 2 * rows / ranges


def test_positions_have_no_gaps_over_many_ranges(spark):
    ids = spark.range(3_000).select((F.col("id") * 7 - 500).alias("id"))
    found = with_id_position(ids, "id", rows_per_bucket=5).orderBy("id").collect()
    assert [row["position"] for row in found] == list(range(3_000))
    assert with_id_position(ids.limit(0), "id").count() == 0
