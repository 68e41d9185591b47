"""Images that are almost but not exactly equal, such as re-saved copies with a few changed bytes.

Two images of one shape are near when at most one byte in a thousand differs.  Each image is entered
in a dozen tables under the bytes at 700 random positions, the same for all images of its size.  A
near pair agrees at all positions of one table with a chance of one half, wherever its changes
lie, so all tables together miss one pair in four thousand.  Images that differ in a hundredth of their bytes
meet once in a hundred times.

Images that meet are compared with the first of them only.  What differs there is a short
list, and two such lists tell exactly how many bytes differ between their images.  So a
large group of copies needs one comparison of pixels for each image, not for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictor.session import materialize, prepare_workers, spread

NEAR_FRACTION = 0.001
TABLES = 12
POSITIONS = 700
_SHAPE = ["height", "width", "n_channels"]


def _draws() -> tuple[np.ndarray, np.ndarray]:
    """Positions as shares of an image's length, and a random factor for each."""
    rng = np.random.default_rng(17)
    shape = TABLES, POSITIONS
    return rng.random(shape), rng.integers(1 << 63, size=shape, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_PLACES, _FACTORS = _draws()


def table_keys(data: bytes) -> np.ndarray:
    """The key of an image's bytes at the sampled positions of each table."""
    raw = np.frombuffer(data, np.uint8)
    if not len(raw):
        return np.zeros(TABLES, np.int64)
    sampled = raw[(_PLACES * len(raw)).astype(np.int64)]
    return (sampled * _FACTORS).sum(axis=1, dtype=np.uint64).view(np.int64)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [table_keys(data.as_buffer()) for data in batch["data"]]
        yield batch.drop_columns(["data"]).append_column("keys", pa.array(keys, pa.list_(pa.int64())))


def _changes(images: pa.Array, others: pa.Array) -> pa.Array:
    """Where each image differs from its other one, and its own bytes there."""
    at, values = [], []
    for image, other in zip(images, others):
        a, b = (np.frombuffer(x.as_buffer(), np.uint8) for x in (image, other))
        differ = np.flatnonzero(a != b)
        at.append(differ.astype("<i4").tobytes())
        values.append(a[differ].tobytes())
    return pa.StructArray.from_arrays([pa.array(at, pa.binary()), pa.array(values, pa.binary())], ["at", "bytes"])


def _differences(ones: pa.Array, others: pa.Array) -> pa.Array:
    """How many bytes differ between two images whose changes against a third one are given."""
    counts = []
    for one, other in zip(ones.to_pylist(), others.to_pylist()):
        (a, x), (b, y) = ((np.frombuffer(c["at"], "<i4"), np.frombuffer(c["bytes"], np.uint8)) for c in (one, other))
        _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        counts.append(len(a) + len(b) - len(i) - int((x[i] == y[j]).sum()))
    return pa.array(counts, pa.int64())


def near_duplicates(files: DataFrame, fraction: float = NEAR_FRACTION, copies: bool = True) -> DataFrame:
    """Pairs of decodable files of one shape that differ in 1 to ``fraction`` of their bytes.

    Columns: path_a < path_b, n_diff (exact).  Pixels are read twice: for the keys of all images,
    then for those that met another one.  Exact copies are looked up once and listed each; without
    ``copies``, the first file of each content stands for all of them.
    """
    prepare_workers(files.sparkSession)
    described = files.select("file_path", *_SHAPE, F.sha2("data", 256).alias("content"), "data")
    keyed = materialize(spread(described).mapInArrow(
        _with_keys, "file_path string, height int, width int, n_channels int, content string, keys array<long>"))
    contents = keyed.groupBy(*_SHAPE, "content").agg(
        F.min(F.struct("file_path", "keys")).alias("first")).select(*_SHAPE, "content", "first.*")
    entries = contents.select(*_SHAPE, "content", "file_path", F.posexplode("keys").alias("table", "key"))
    meeting = [*_SHAPE, "table", "key"]
    first = entries.groupBy(meeting).agg(F.min("file_path").alias("first"), F.count("*").alias("n")).where("n > 1")
    met = materialize(entries.join(first, meeting).select(*meeting, "file_path", "first"))

    # Each image that met others, against the first of them.
    pixels = files.select("file_path", "data").join(
        met.select("file_path").distinct(), "file_path", "left_semi")
    changes = F.arrow_udf(_changes, "struct<at:binary,bytes:binary>")("data", "first_data")
    changed = materialize(met.select("file_path", "first").distinct().join(pixels, "file_path").join(
        pixels.select(F.col("file_path").alias("first"), F.col("data").alias("first_data")), "first"
    ).select("file_path", "first", changes.alias("changes")))

    one, other = (met.select(*meeting, "first", F.col("file_path").alias(side)) for side in "ab")
    pairs = one.join(other, [*meeting, "first"]).where("a < b").groupBy(*_SHAPE, "a", "b").agg(
        F.min("first").alias("first"))
    for side in "ab":
        pairs = pairs.join(changed.select(
            "first", F.col("file_path").alias(side), F.col("changes").alias(f"changes_{side}")), ["first", side])
    limit = F.floor(F.lit(fraction) * F.col("height") * F.col("width") * F.col("n_channels"))
    near = materialize(pairs.withColumn(
        "n_diff", F.arrow_udf(_differences, "long")("changes_a", "changes_b")).where(
        F.col("n_diff").between(1, limit)).select("a", "b", "n_diff"))

    if not copies:
        return near.select(F.least("a", "b").alias("path_a"), F.greatest("a", "b").alias("path_b"), "n_diff")
    # From one file for each content to all files that hold it.
    holders = keyed.select(*_SHAPE, "content", F.col("file_path").alias("copy")).join(
        contents.select(*_SHAPE, "content", "file_path"), [*_SHAPE, "content"])
    for side in "ab":
        near = near.join(holders.select(F.col("file_path").alias(side), F.col("copy").alias(f"copy_{side}")), side)
    return near.select(F.least("copy_a", "copy_b").alias("path_a"), F.greatest("copy_a", "copy_b").alias("path_b"),
                       "n_diff")
