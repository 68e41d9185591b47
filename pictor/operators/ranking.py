"""Exact, gap-free row positions without a single-task window.

A window ordered over a whole table runs in one task, and a window partitioned by
class puts a dominant class in one task.  Instead rows are split into buckets that are
monotone in the sort order (a prefix of a uniform hash, or an id range from approximate
quantiles).  Each bucket is ranked by its own window task, and a small table of bucket
sizes, whose running totals give each bucket's offset, is joined back.  That table grows with
the number of buckets, so Spark usually broadcasts it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket to aim for when buckets come from quantiles of an id column.
ROWS_PER_BUCKET = 1_000_000
# Largest table that is collected and broadcast; a larger one is joined with a shuffle instead.
MAX_BROADCAST_BUCKETS = 200_000


def with_position(df: DataFrame, order: Sequence[Column | str], bucket: Column,
                  name: str = "position", within: Sequence[str] = ()) -> DataFrame:
    """Adds ``name``, the 0-based position of each row by ``order``, restarting per ``within``.

    ``bucket`` must never decrease along ``order`` inside a ``within`` group, and
    ``order`` must make rows unique (end it with a key).
    """
    within = list(within)
    keyed = df.withColumn("_bucket", bucket)
    sizes = keyed.groupBy(*within, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*within).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(*within, "_bucket",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_bucket = Window.partitionBy(*within, "_bucket").orderBy(*order)
    ranked = keyed.join(offsets, on=[*within, "_bucket"], how="inner")
    return ranked.withColumn(
        name, (F.row_number().over(in_bucket) - 1 + F.col("_offset")).cast("long")
    ).drop("_bucket", "_offset")


def bounded_broadcast(small: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``small`` as a broadcast table when it has at most ``max_rows`` rows (default
    ``MAX_BROADCAST_BUCKETS``), checked by collecting at most one row more; otherwise
    the lazy table, joined with a shuffle."""
    if max_rows is None:
        max_rows = MAX_BROADCAST_BUCKETS
    head = small.limit(max_rows + 1).collect()
    if len(head) > max_rows:
        return small
    return F.broadcast(small.sparkSession.createDataFrame(head, small.schema))


def hash_prefix_bucket(hex_key: Column, digits: int = 3) -> Column:
    """Bucket from the leading hex digits of a uniform hex hash (16^digits buckets)."""
    return F.substring(hex_key, 1, digits)


def cut_points(df: DataFrame, id_col: str, ranges: int) -> list[float]:
    """Ids that cut the table into so many ranges of about equal size."""
    shares = [i / ranges for i in range(1, ranges)]
    cuts = df.agg(F.percentile_approx(id_col, shares, 10 * ranges)).first()[0]
    return sorted({float(cut) for cut in cuts or []})


def with_id_position(df: DataFrame, id_col: str, name: str = "position",
                     within: Sequence[str] = (), rows_per_bucket: int = ROWS_PER_BUCKET,
                     ties: Sequence[str] = ()) -> DataFrame:
    """Adds the 0-based position of each row by the numeric ``id_col``, nulls first.

    Ids are unique, or ``ties`` names the columns that order rows of one id.

    Buckets are id ranges cut at approximate quantiles, so they stay even however the
    ids are spread.  Their number follows the row count, so a bucket keeps its size as the
    table grows; the driver holds one cut point per bucket, and the lookup is the JVM's
    binary search in ``Bucketizer``.
    """
    buckets = -(-df.count() // rows_per_bucket)
    if buckets <= 1:
        return with_position(df, [id_col, *ties], F.lit(0), name, within)
    splits = cut_points(df, id_col, buckets)
    bucketizer = Bucketizer(splits=[-float("inf"), *splits, float("inf")],
                            inputCol="_id_double", outputCol="_id_bucket")
    staged = bucketizer.transform(df.withColumn(
        "_id_double", F.coalesce(F.col(id_col).cast("double"), F.lit(-float("inf")))))
    ranked = with_position(staged, [id_col, *ties], F.col("_id_bucket"), name, within)
    return ranked.drop("_id_double", "_id_bucket")
