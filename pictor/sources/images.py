"""Image file tables: scanning folders, describing files, and converting pixels to RGB.

An image-file table has one row per file: ``file_path`` (an unescaped URI),
``size_bytes``, ``modified`` and ``image``, the struct Spark's ``image`` source
produces (origin, height, width, nChannels, mode, data with B, G, R(, A) bytes).
Undecodable files carry -1 sizes; empty files a null ``image``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pictor.functions.paths import first_folder, uri_relative, uri_root
from pictor.session import prepare_workers, spread

STATUS_OK = "ok"
STATUS_EMPTY = "empty"
STATUS_UNDECODABLE = "undecodable"


def describe_files(files: DataFrame, root_uri: str) -> DataFrame:
    """One row per file with its root folder, relative path, class folder and status.

    ``class_name`` is the first folder of the relative path (null for files directly
    under a root, such as test images).  Pixel columns are flattened out of the struct.
    """
    img = F.col("image")
    status = (F.when(img.isNull(), F.lit(STATUS_EMPTY))
              .when(img["width"] <= 0, F.lit(STATUS_UNDECODABLE))
              .otherwise(F.lit(STATUS_OK)))
    rel = uri_relative(F.col("file_path"), root_uri)
    return files.select(
        "file_path",
        uri_root(F.col("file_path"), root_uri).alias("root"),
        rel.alias("rel_path"),
        first_folder(rel).alias("class_name"),
        "size_bytes",
        "modified",
        status.alias("status"),
        img["height"].alias("height"),
        img["width"].alias("width"),
        img["nChannels"].alias("n_channels"),
        img["data"].alias("data"),
    )


def decodable(files: DataFrame, root_uri: str, root: str | None = None) -> DataFrame:
    """Described files that decode, optionally restricted to one root folder."""
    if root is not None:
        # A plain prefix reaches the scan, so other folders' pixels are not read.
        files = files.where(F.col("file_path").startswith(f"{root_uri}/{root}/"))
    described = describe_files(files, root_uri).where(F.col("status") == STATUS_OK)
    if root is not None:
        described = described.where(F.col("root") == root)
    return described


def content_key() -> F.Column:
    """Identity of decoded content: sizes, channel count and a SHA-256 of the pixels.

    Shuffles then move 32 bytes per image instead of the pixels.
    """
    return F.struct(F.col("height"), F.col("width"), F.col("n_channels"),
                    F.sha2(F.col("data"), 256).alias("digest"))


def rgb_bytes(data: bytes, height: int, width: int, channels: int) -> bytes:
    """Row-major R, G, B bytes from stored grey, B-G-R or B-G-R-A bytes."""
    pixels = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
    if channels == 1:
        out = np.repeat(pixels, 3, axis=2)
    else:
        out = pixels[:, :, 2::-1]
    return np.ascontiguousarray(out).tobytes()


def rgb_array(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """H x W x 3 uint8 RGB array from stored bytes."""
    pixels = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
    if channels == 1:
        return np.repeat(pixels, 3, axis=2)
    return pixels[:, :, 2::-1]


def with_rgb(described: DataFrame, keep: list[str]) -> DataFrame:
    """Adds ``rgb`` (R, G, B bytes) for ok rows and nulls sizes and pixels elsewhere.

    The conversion is a numpy step inside one Arrow-batched Python stage; ``keep``
    names the other columns to carry through.
    """
    prepare_workers(described.sparkSession)
    out_schema = T.StructType(
        [described.schema[c] for c in keep]
        + [T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
           T.StructField("rgb", T.BinaryType())])
    cols = [*keep] + [c for c in ("status", "height", "width", "n_channels", "data")
                      if c not in keep]
    keep_names = list(keep)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            status = batch.column("status").to_pylist()
            heights = batch.column("height").to_pylist()
            widths = batch.column("width").to_pylist()
            chans = batch.column("n_channels").to_pylist()
            datas = batch.column("data").to_pylist()
            out_h, out_w, out_rgb = [], [], []
            for s, h, w, c, d in zip(status, heights, widths, chans, datas):
                if s == STATUS_OK:
                    out_h.append(h)
                    out_w.append(w)
                    out_rgb.append(rgb_bytes(d, h, w, c))
                else:
                    out_h.append(None)
                    out_w.append(None)
                    out_rgb.append(None)
            arrays = [batch.column(k) for k in keep_names] + [
                pa.array(out_h, pa.int32()), pa.array(out_w, pa.int32()),
                pa.array(out_rgb, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep_names, "height", "width", "rgb"])

    return spread(described.select(*cols)).mapInArrow(convert, out_schema)


def scan_folder(spark: SparkSession, root: str) -> DataFrame:
    """Scans a folder tree into an image-file table in one pass.

    Pixels come from Spark's ``image`` source (undecodable files are kept with -1
    sizes); path, length and modification time come from the file metadata of the
    same scan, so no listing has to be joined back and no pixels are shuffled.  The
    source escapes spaces in ``origin`` as %20; ``file_path`` is the unescaped URI.
    The source skips empty files, so they do not appear.
    """
    images = (spark.read.format("image").option("recursiveFileLookup", "true")
              .option("dropInvalid", "false").load(root))
    return images.select(_unescape_uri(F.col("_metadata.file_path")).alias("file_path"),
                         F.col("_metadata.file_size").alias("size_bytes"),
                         F.col("_metadata.file_modification_time").alias("modified"),
                         "image")


def _unescape_uri(uri: F.Column) -> F.Column:
    """file:///a/b%20c -> file:/a/b c, and file:/a/b c unchanged."""
    decoded = F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))
    return F.regexp_replace(decoded, r"^file:///", "file:/")
