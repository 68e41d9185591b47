"""Stored backbone features: ``sample_id, view_id, features array<float>``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictor.functions.logits import all_finite, as_doubles

FEATURE_DIM = 64


def usable_features(raw: DataFrame, view: int = 0, dim: int = FEATURE_DIM) -> DataFrame:
    """One row per sample for ``view``: a non-null array of ``dim`` finite values, as doubles.

    Rows repeated for the same (sample, view) are copies, so one of them is kept.
    """
    ok = (F.col("features").isNotNull() & (F.size("features") == dim)
          & all_finite(F.col("features")))
    return (raw.where((F.col("view_id") == view) & ok)
            .select("sample_id", as_doubles(F.col("features")).alias("features"))
            .dropDuplicates(["sample_id"]))
