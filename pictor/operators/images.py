"""Image-table jobs: preprocessing, augmentation, policy augmentation and edge maps.

Each job takes a table of decoded images (``height``, ``width``, ``n_channels``,
``data`` as stored: grey, B-G-R or B-G-R-A bytes) and returns a table; all pixel work
for a row happens in one Arrow-batched Python stage with numpy, so pixels cross from
the JVM to Python once and nothing shuffles.  Random parameters are drawn on the JVM
as keyed hashes (see ``pictor.functions.draws``) and passed in as columns, so every
draw is reproducible under retries and repartitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pictor.functions.draws import uniform
from pictor.operators.ranking import bounded_broadcast
from pictor.session import prepare_workers, spread
from pictor.sources.images import rgb_array

IMAGENET_MEAN = (0.485, 0.456, 0.406)
IMAGENET_STD = (0.229, 0.224, 0.225)
# Tensors handed back at a time, unless a single one is larger.
OUTPUT_BYTES = 8 << 20


# ---------------------------------------------------------------------------------
# Pixel routines (numpy, per image)
# ---------------------------------------------------------------------------------

def _axis(n_in: int, n_out: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    src = (np.arange(n_out) + 0.5) * n_in / n_out - 0.5
    src = np.clip(src, 0, n_in - 1)
    lo = np.floor(src).astype(np.int64)
    hi = np.minimum(lo + 1, n_in - 1)
    return lo, hi, src - lo


def resize_bilinear(img: np.ndarray, out_h: int, out_w: int,
                    dtype: type = np.float64) -> np.ndarray:
    """Bilinear resize with half-pixel centres, clamped at the border, no antialiasing.

    Separable: rows are interpolated first, then columns, which is the same weighted
    sum of the four neighbours with fewer operations.
    """
    y0, y1, wy = _axis(img.shape[0], out_h)
    x0, x1, wx = _axis(img.shape[1], out_w)
    f = img.astype(dtype)
    wy = wy.astype(dtype)[:, None, None]
    wx = wx.astype(dtype)[None, :, None]
    rows = f[y0] * (1 - wy) + f[y1] * wy
    return rows[:, x0] * (1 - wx) + rows[:, x1] * wx


def normalise_chw(img: np.ndarray, mean=IMAGENET_MEAN, std=IMAGENET_STD) -> np.ndarray:
    """(v / 255 - mean_c) / std_c, channels first, as float32."""
    scale = (1.0 / (255.0 * np.asarray(std))).astype(np.float32)
    shift = (np.asarray(mean) / np.asarray(std)).astype(np.float32)
    out = img.astype(np.float32, copy=False) * scale - shift
    return np.ascontiguousarray(out.transpose(2, 0, 1))


def _warp(img: np.ndarray, inverse: np.ndarray, mode: str = "nearest",
          border: str = "constant") -> np.ndarray:
    """Maps each output pixel through a 2x3 inverse affine matrix to source coordinates."""
    h, w = img.shape[:2]
    yy, xx = np.mgrid[0:h, 0:w].astype(np.float64)
    sx = inverse[0, 0] * xx + inverse[0, 1] * yy + inverse[0, 2]
    sy = inverse[1, 0] * xx + inverse[1, 1] * yy + inverse[1, 2]
    f = img.astype(np.float64)

    def fetch(iy, ix):
        if border == "reflect":
            iy = _reflect101(iy, h)
            ix = _reflect101(ix, w)
            return f[iy, ix], np.ones(iy.shape, bool)
        inside = (iy >= 0) & (iy < h) & (ix >= 0) & (ix < w)
        vals = f[np.clip(iy, 0, h - 1), np.clip(ix, 0, w - 1)]
        vals[~inside] = 0.0
        return vals, inside

    if mode == "nearest":
        out, _ = fetch(np.floor(sy + 0.5).astype(np.int64), np.floor(sx + 0.5).astype(np.int64))
    else:
        x0 = np.floor(sx).astype(np.int64)
        y0 = np.floor(sy).astype(np.int64)
        ax = (sx - x0)[..., None]
        ay = (sy - y0)[..., None]
        a, _ = fetch(y0, x0)
        b, _ = fetch(y0, x0 + 1)
        c, _ = fetch(y0 + 1, x0)
        d, _ = fetch(y0 + 1, x0 + 1)
        out = (a * (1 - ax) + b * ax) * (1 - ay) + (c * (1 - ax) + d * ax) * ay
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def _reflect101(i: np.ndarray, n: int) -> np.ndarray:
    if n == 1:
        return np.zeros_like(i)
    period = 2 * (n - 1)
    i = np.mod(i, period)
    return np.where(i >= n, period - i, i)


def rotation_inverse(h: int, w: int, degrees: float) -> np.ndarray:
    """Inverse map of a rotation about the image centre (counter-clockwise degrees)."""
    cx, cy = (w - 1) / 2.0, (h - 1) / 2.0
    t = math.radians(degrees)
    c, s = math.cos(t), math.sin(t)
    # output (x, y) comes from source R^-1 (x - c) + c, with y pointing down
    return np.array([[c, -s, cx - c * cx + s * cy], [s, c, cy - s * cx - c * cy]])


def rotate(img: np.ndarray, degrees: float, mode: str = "bilinear", border: str = "reflect"
           ) -> np.ndarray:
    return _warp(img, rotation_inverse(img.shape[0], img.shape[1], degrees), mode, border)


def grey(img: np.ndarray) -> np.ndarray:
    """Luma 0.299 R + 0.587 G + 0.114 B."""
    return img[..., 0] * 0.299 + img[..., 1] * 0.587 + img[..., 2] * 0.114


def _blend(a: np.ndarray, b: np.ndarray, factor: float) -> np.ndarray:
    """b + (a - b) * factor, clipped: factor 1 keeps a, 0 gives b."""
    return np.clip(b + (a.astype(np.float64) - b) * factor, 0, 255)


def flip_horizontal(img: np.ndarray) -> np.ndarray:
    return img[:, ::-1]


# ---------------------------------------------------------------------------------
# Preprocessing
# ---------------------------------------------------------------------------------

def _rows_iter(batch: pa.RecordBatch, names: Sequence[str]) -> Iterator[tuple]:
    cols = [batch.column(n).to_pylist() for n in names]
    return zip(*cols)


def preprocess_images(images: DataFrame, key: str = "file_path", size: int = 448,
                      mean=IMAGENET_MEAN, std=IMAGENET_STD) -> DataFrame:
    """Square resize (aspect ratio ignored), scaling and per-channel normalisation,
    channels first.  Columns: ``key``, shape [3, size, size], tensor (R, G, B planes).
    """
    prepare_workers(images.sparkSession)
    key_type = images.schema[key].dataType
    schema = T.StructType([T.StructField(key, key_type),
                           T.StructField("shape", T.ArrayType(T.IntegerType())),
                           T.StructField("tensor", T.ArrayType(T.FloatType()))])
    arrow_schema = pa.schema([(key, _arrow_type(key_type)), ("shape", pa.list_(pa.int32())),
                              ("tensor", pa.list_(pa.float32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, shapes, tensors = [], [], []
            for k, h, w, c, data in _rows_iter(batch, [key, "height", "width", "n_channels",
                                                      "data"]):
                img = rgb_array(data, h, w, c)
                keys.append(k)
                shapes.append([3, size, size])
                tensors.append(normalise_chw(resize_bilinear(img, size, size, np.float32),
                                             mean, std))
                if (len(keys) + 1) * tensors[0].nbytes > OUTPUT_BYTES:
                    yield _tensor_batch(keys, shapes, tensors, arrow_schema)
                    keys, shapes, tensors = [], [], []
            if keys:
                yield _tensor_batch(keys, shapes, tensors, arrow_schema)

    return spread(images.select(key, "height", "width", "n_channels", "data")).mapInArrow(
        run, schema)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    return pa.string()


def _tensor_batch(keys, shapes, tensors, schema) -> pa.RecordBatch:
    flat = np.concatenate([t.ravel() for t in tensors])
    offsets = np.cumsum([0] + [t.size for t in tensors]).astype(np.int32)
    tensor_col = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.float32()))
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, schema.field(0).type), pa.array(shapes, pa.list_(pa.int32())),
         tensor_col], schema=schema)


# ---------------------------------------------------------------------------------
# Random augmentation (flip, rotation, brightness and contrast)
# ---------------------------------------------------------------------------------

PRESETS = ("basic", "jitter")


def _draw(seed: int, key: Column, copy: Column, purpose: str) -> Column:
    return uniform(seed, key, copy, purpose)


def augment_params(df: DataFrame, key: str, copies: int, seed: int, preset: str) -> DataFrame:
    """Explodes ``copies`` copies per image and draws their parameters as columns."""
    if preset not in PRESETS:
        raise ValueError(f"unknown preset {preset!r}; expected one of {PRESETS}")
    out = df.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    k, c = F.col(key), F.col("copy")
    if preset == "basic":
        return out.select(
            "*",
            (_draw(seed, k, c, "flip") < 0.5).alias("flip"),
            F.when(_draw(seed, k, c, "rotate") < 0.5,
                   (2 * _draw(seed, k, c, "angle") - 1) * 15.0).otherwise(0.0).alias("angle"),
            F.when(_draw(seed, k, c, "light") < 0.2,
                   0.8 + 0.4 * _draw(seed, k, c, "alpha")).otherwise(1.0).alias("alpha"),
            F.when(_draw(seed, k, c, "light") < 0.2,
                   0.4 * _draw(seed, k, c, "beta") - 0.2).otherwise(0.0).alias("beta"))
    return out.select(
        "*",
        (_draw(seed, k, c, "flip") < 0.5).alias("flip"),
        ((2 * _draw(seed, k, c, "angle") - 1) * 15.0).alias("angle"),
        (0.8 + 0.4 * _draw(seed, k, c, "alpha")).alias("alpha"),
        (0.8 + 0.4 * _draw(seed, k, c, "beta")).alias("beta"))


def apply_augment(img: np.ndarray, flip: bool, angle: float, alpha: float, beta: float,
                  preset: str) -> np.ndarray:
    out = flip_horizontal(img) if flip else img
    if preset == "basic":
        if angle:
            out = rotate(out, angle, "bilinear", "reflect")
        if alpha != 1.0 or beta != 0.0:
            out = np.clip(alpha * out.astype(np.float64) + 255.0 * beta, 0, 255)
        return np.rint(out).astype(np.uint8)
    out = rotate(out, angle, "nearest", "constant")
    out = np.clip(out.astype(np.float64) * alpha, 0, 255)
    mean = grey(out).mean()
    out = np.clip((out - mean) * beta + mean, 0, 255)
    return np.rint(out).astype(np.uint8)


IMAGE_OUT = [T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
             T.StructField("rgb", T.BinaryType())]


def augment_images(images: DataFrame, key: str = "sample_id", copies: int = 2, seed: int = 42,
                   preset: str = "basic") -> DataFrame:
    """``copies`` randomly augmented copies of each image: flip, rotation, brightness and
    contrast.  Columns: key, copy, flip, angle, alpha, beta, height, width, rgb."""
    prepare_workers(images.sparkSession)
    drawn = augment_params(images.select(key, "height", "width", "n_channels", "data"),
                           key, copies, seed, preset)
    params = ["copy", "flip", "angle", "alpha", "beta"]
    keep = [key, *params]
    schema = T.StructType([drawn.schema[c] for c in keep] + IMAGE_OUT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out_h, out_w, out_rgb = [], [], []
            for h, w, c, data, flip, angle, alpha, beta in _rows_iter(
                    batch, ["height", "width", "n_channels", "data", "flip", "angle", "alpha",
                            "beta"]):
                img = apply_augment(rgb_array(data, h, w, c), flip, angle, alpha, beta, preset)
                out_h.append(img.shape[0])
                out_w.append(img.shape[1])
                out_rgb.append(img.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in keep]
                + [pa.array(out_h, pa.int32()), pa.array(out_w, pa.int32()),
                   pa.array(out_rgb, pa.binary())], names=[*keep, "height", "width", "rgb"])

    return spread(drawn).mapInArrow(run, schema)


# ---------------------------------------------------------------------------------
# Policy augmentation (AutoAugment-style two-step sub-policies from a table)
# ---------------------------------------------------------------------------------

BINS = 10
SIGNED_OPS = {"shear_x", "shear_y", "translate_x", "translate_y", "rotate", "brightness",
              "color", "contrast", "sharpness"}


def op_magnitude(op: str, magnitude: float, h: int, w: int) -> float:
    """Magnitude bin (0..9) to an operation's parameter, over the usual ten-bin ranges."""
    m = int(min(BINS - 1, max(0, round(magnitude))))
    if op in ("shear_x", "shear_y"):
        return float(np.linspace(0.0, 0.3, BINS)[m])
    if op == "translate_x":
        return float(np.linspace(0.0, 150.0 / 331.0 * w, BINS)[m])
    if op == "translate_y":
        return float(np.linspace(0.0, 150.0 / 331.0 * h, BINS)[m])
    if op == "rotate":
        return float(np.linspace(0.0, 30.0, BINS)[m])
    if op in ("brightness", "color", "contrast", "sharpness"):
        return float(np.linspace(0.0, 0.9, BINS)[m])
    if op == "posterize":
        return float(8 - int(round(m / ((BINS - 1) / 4))))
    if op == "solarize":
        return float(np.linspace(255.0, 0.0, BINS)[m])
    return 0.0


def _sharpen_base(img: np.ndarray) -> np.ndarray:
    f = img.astype(np.float64)
    kernel = np.array([[1, 1, 1], [1, 5, 1], [1, 1, 1]], dtype=np.float64) / 13.0
    out = f.copy()
    h, w = f.shape[:2]
    if h > 2 and w > 2:
        acc = np.zeros_like(f[1:-1, 1:-1])
        for dy in range(3):
            for dx in range(3):
                acc += kernel[dy, dx] * f[dy:h - 2 + dy, dx:w - 2 + dx]
        out[1:-1, 1:-1] = acc
    return out


def _equalize_channel(ch: np.ndarray) -> np.ndarray:
    hist = np.bincount(ch.ravel(), minlength=256)
    nonzero = hist[hist > 0]
    if nonzero.size <= 1:
        return ch
    step = (hist.sum() - nonzero[-1]) // 255
    if step == 0:
        return ch
    lut = (np.concatenate([[0], np.cumsum(hist)[:-1]]) + step // 2) // step
    return np.clip(lut, 0, 255).astype(np.uint8)[ch]


def apply_op(img: np.ndarray, op: str, value: float, sign: float) -> np.ndarray:
    """One policy operation on an RGB uint8 image; geometric ops fill with black."""
    h, w = img.shape[:2]
    v = value * sign if op in SIGNED_OPS else value
    if op == "shear_x":
        return _warp(img, np.array([[1.0, -v, 0.0], [0.0, 1.0, 0.0]]))
    if op == "shear_y":
        return _warp(img, np.array([[1.0, 0.0, 0.0], [-v, 1.0, 0.0]]))
    if op == "translate_x":
        return _warp(img, np.array([[1.0, 0.0, -v], [0.0, 1.0, 0.0]]))
    if op == "translate_y":
        return _warp(img, np.array([[1.0, 0.0, 0.0], [0.0, 1.0, -v]]))
    if op == "rotate":
        return rotate(img, v, "nearest", "constant")
    if op == "brightness":
        return np.rint(_blend(img, np.zeros_like(img, dtype=np.float64), 1 + v)).astype(np.uint8)
    if op == "color":
        g = grey(img.astype(np.float64))[..., None]
        return np.rint(_blend(img, np.repeat(g, 3, axis=2), 1 + v)).astype(np.uint8)
    if op == "contrast":
        mean = np.floor(grey(img.astype(np.float64)).mean() + 0.5)
        return np.rint(_blend(img, np.full(img.shape, mean), 1 + v)).astype(np.uint8)
    if op == "sharpness":
        return np.rint(_blend(img, _sharpen_base(img), 1 + v)).astype(np.uint8)
    if op == "posterize":
        bits = int(value)
        mask = np.uint8((0xFF << (8 - bits)) & 0xFF)
        return img & mask
    if op == "solarize":
        return np.where(img >= value, 255 - img, img).astype(np.uint8)
    if op == "autocontrast":
        out = np.empty_like(img)
        for ch in range(3):
            lo, hi = int(img[..., ch].min()), int(img[..., ch].max())
            if hi <= lo:
                out[..., ch] = img[..., ch]
            else:
                scaled = (img[..., ch].astype(np.float64) - lo) * 255.0 / (hi - lo)
                out[..., ch] = np.clip(np.rint(scaled), 0, 255)
        return out
    if op == "equalize":
        return np.stack([_equalize_channel(img[..., ch]) for ch in range(3)], axis=2)
    if op == "invert":
        return 255 - img
    if op == "identity":
        return img
    raise ValueError(f"unknown augmentation operation {op!r}")


def policy_steps(policy: DataFrame) -> DataFrame:
    """One row per sub-policy with its steps in order and ``choice``, its 0-based place
    among the sub-policies by id (a table of a few dozen rows)."""
    by_id = Window.orderBy("sub_policy")
    return (policy.groupBy("sub_policy")
            .agg(F.array_sort(F.collect_list(F.struct("step", "op", "probability", "magnitude")))
                 .alias("steps"))
            .withColumn("choice", (F.row_number().over(by_id) - 1).cast("int")))


def plan_policy_views(images: DataFrame, policy: DataFrame, key: str,
                      views: Column | Sequence[int], seed: int = 42,
                      sub_policy: Column | None = None) -> DataFrame:
    """One row per image and view with the sub-policy drawn for it (view 0: none).

    ``views`` is a list of view ids or an array column computed per image.  The draw
    is floor(u * S) with u the keyed draw of '<seed>:<key>:<view>' (or ``sub_policy``
    when given), taken as a place in the list of sub-policies sorted by id, so ids
    need not run from 0.  The policy table is broadcast: it is a short list of
    sub-policies, counted first.  Columns: key, view_id, height, width, n_channels,
    data, sub_policy, draws, steps (null for view 0).
    """
    steps = policy_steps(policy)
    n_sub = steps.count()
    if n_sub > 100_000:
        raise ValueError(f"policy table has {n_sub} sub-policies; expected a short list")
    views_col = views if isinstance(views, Column) else F.array(*[F.lit(int(v)) for v in views])
    exploded = (images.select(key, "height", "width", "n_channels", "data",
                              views_col.alias("_views"))
                .withColumn("view_id", F.explode("_views")).drop("_views"))
    k, v = F.col(key), F.col("view_id")
    chosen = sub_policy if sub_policy is not None else F.floor(uniform(seed, k, v) * n_sub)
    drawn = exploded.withColumn("choice", F.when(v > 0, chosen.cast("int"))).withColumn(
        "draws", F.array(*[uniform(seed, k, v, f"apply{i}") for i in range(2)]
                         + [uniform(seed, k, v, f"sign{i}") for i in range(2)]))
    return drawn.join(bounded_broadcast(steps), "choice", "left").drop("choice")


def apply_plan(img: np.ndarray, draws: Sequence[float], plan) -> tuple[np.ndarray, list[str]]:
    """Applies each step of a sub-policy whose draw falls below its probability."""
    applied: list[str] = []
    if not plan:
        return img, applied
    h, w = img.shape[:2]
    img = np.ascontiguousarray(img)
    for i, step in enumerate(plan):
        if draws[i] < step["probability"]:
            sign = -1.0 if draws[2 + (i % 2)] < 0.5 else 1.0
            value = op_magnitude(step["op"], step["magnitude"], h, w)
            img = apply_op(img, step["op"], value, sign)
            applied.append(step["op"])
    return img, applied


def policy_augment(images: DataFrame, policy: DataFrame, key: str = "file_path",
                   views: Column | Sequence[int] = (1,), seed: int = 42,
                   sub_policy: Column | None = None) -> DataFrame:
    """Applies a randomly drawn two-step sub-policy (each step with its probability) to
    each image, once per view (see ``plan_policy_views``; view 0 stays clean).

    Columns: key, view_id, sub_policy (its id), applied (ops applied), height, width, rgb.
    """
    prepare_workers(images.sparkSession)
    joined = plan_policy_views(images, policy, key, views, seed, sub_policy)
    keep = [key, "view_id", "sub_policy"]
    schema = T.StructType([joined.schema[c] for c in keep]
                          + [T.StructField("applied", T.ArrayType(T.StringType()))] + IMAGE_OUT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            applied_all, out_h, out_w, out_rgb = [], [], [], []
            for h, w, c, data, draws, plan in _rows_iter(
                    batch, ["height", "width", "n_channels", "data", "draws", "steps"]):
                img, applied = apply_plan(rgb_array(data, h, w, c), draws, plan)
                applied_all.append(applied)
                out_h.append(img.shape[0])
                out_w.append(img.shape[1])
                out_rgb.append(np.ascontiguousarray(img).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in keep]
                + [pa.array(applied_all, pa.list_(pa.string())), pa.array(out_h, pa.int32()),
                   pa.array(out_w, pa.int32()), pa.array(out_rgb, pa.binary())],
                names=[*keep, "applied", "height", "width", "rgb"])

    return spread(joined).mapInArrow(run, schema)


# ---------------------------------------------------------------------------------
# Edge maps (grey, Canny with hysteresis, Guo-Hall thinning, threshold)
# ---------------------------------------------------------------------------------

def gaussian_blur(img: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(4.0 * sigma + 0.5)
    x = np.arange(-radius, radius + 1)
    k = np.exp(-(x ** 2) / (2 * sigma * sigma))
    k /= k.sum()
    padded = np.pad(img, radius, mode="reflect")
    rows = sum(k[i] * padded[:, i:i + img.shape[1]] for i in range(len(k)))
    return sum(k[i] * rows[i:i + img.shape[0], :] for i in range(len(k)))


def canny(img: np.ndarray, sigma: float = 1.0, low: float = 0.1, high: float = 0.2
          ) -> np.ndarray:
    """Boolean edges of a grey image in [0, 1]: smoothing, Sobel gradients,
    non-maximum suppression and hysteresis (weak edges kept when 8-connected to strong)."""
    s = gaussian_blur(img, sigma)
    p = np.pad(s, 1, mode="edge")
    gx = (p[:-2, 2:] + 2 * p[1:-1, 2:] + p[2:, 2:]) - (p[:-2, :-2] + 2 * p[1:-1, :-2] + p[2:, :-2])
    gy = (p[2:, :-2] + 2 * p[2:, 1:-1] + p[2:, 2:]) - (p[:-2, :-2] + 2 * p[:-2, 1:-1] + p[:-2, 2:])
    mag = np.hypot(gx, gy)
    angle = (np.rad2deg(np.arctan2(gy, gx)) + 180.0) % 180.0
    mp = np.pad(mag, 1)
    h, w = mag.shape

    def shifted(dy, dx):
        return mp[1 + dy:1 + dy + h, 1 + dx:1 + dx + w]

    d0 = (angle < 22.5) | (angle >= 157.5)
    d45 = (angle >= 22.5) & (angle < 67.5)
    d90 = (angle >= 67.5) & (angle < 112.5)
    d135 = (angle >= 112.5) & (angle < 157.5)
    keep = ((d0 & (mag >= shifted(0, -1)) & (mag >= shifted(0, 1)))
            | (d45 & (mag >= shifted(-1, 1)) & (mag >= shifted(1, -1)))
            | (d90 & (mag >= shifted(-1, 0)) & (mag >= shifted(1, 0)))
            | (d135 & (mag >= shifted(-1, -1)) & (mag >= shifted(1, 1))))
    thin = np.where(keep, mag, 0.0)
    strong = thin >= high
    weak = thin >= low
    edges = strong.copy()
    while True:
        grown = _dilate(edges) & weak
        if (grown == edges).all():
            return edges
        edges = grown


def _dilate(mask: np.ndarray) -> np.ndarray:
    p = np.pad(mask, 1)
    h, w = mask.shape
    out = np.zeros_like(mask)
    for dy in range(3):
        for dx in range(3):
            out |= p[dy:dy + h, dx:dx + w]
    return out


def guo_hall_thin(mask: np.ndarray) -> np.ndarray:
    """Guo-Hall parallel thinning with two sub-iterations, until nothing changes."""
    img = mask.astype(np.uint8).copy()
    while True:
        changed = False
        for it in (0, 1):
            p = np.pad(img, 1)
            h, w = img.shape
            n = [p[0:h, 1:w + 1], p[0:h, 2:w + 2], p[1:h + 1, 2:w + 2], p[2:h + 2, 2:w + 2],
                 p[2:h + 2, 1:w + 1], p[2:h + 2, 0:w], p[1:h + 1, 0:w], p[0:h, 0:w]]
            p2, p3, p4, p5, p6, p7, p8, p9 = n
            c = ((1 - p2) & (p3 | p4)) + ((1 - p4) & (p5 | p6)) + ((1 - p6) & (p7 | p8)) \
                + ((1 - p8) & (p9 | p2))
            n1 = (p9 | p2) + (p3 | p4) + (p5 | p6) + (p7 | p8)
            n2 = (p2 | p3) + (p4 | p5) + (p6 | p7) + (p8 | p9)
            nmin = np.minimum(n1, n2)
            if it == 0:
                m = ((p6 | p7 | (1 - p9)) & p8)
            else:
                m = ((p2 | p3 | (1 - p5)) & p4)
            remove = (img == 1) & (c == 1) & (nmin >= 2) & (nmin <= 3) & (m == 0)
            if remove.any():
                img[remove] = 0
                changed = True
        if not changed:
            return img.astype(bool)


def edge_map(rgb: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Line drawing of an RGB image: grey, Canny, thinning, then a strict threshold
    (the edge map is already binary, so the threshold keeps it as is)."""
    g = grey(rgb.astype(np.float64)) / 255.0
    edges = guo_hall_thin(canny(g, sigma))
    return np.where(edges.astype(np.float64) > 0.5, 255, 0).astype(np.uint8)


def edge_maps(images: DataFrame, key: str = "file_path", sigma: float = 1.0) -> DataFrame:
    """One-channel edge images (0 or 255 per pixel).  Columns: key, height, width, edges."""
    prepare_workers(images.sparkSession)
    schema = T.StructType([images.schema[key], T.StructField("height", T.IntegerType()),
                           T.StructField("width", T.IntegerType()),
                           T.StructField("edges", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hs, ws, es = [], [], []
            for h, w, c, data in _rows_iter(batch, ["height", "width", "n_channels", "data"]):
                e = edge_map(rgb_array(data, h, w, c), sigma)
                hs.append(h)
                ws.append(w)
                es.append(e.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(hs, pa.int32()), pa.array(ws, pa.int32()),
                 pa.array(es, pa.binary())], names=[key, "height", "width", "edges"])

    return spread(images.select(key, "height", "width", "n_channels", "data")).mapInArrow(
        run, schema)


# ---------------------------------------------------------------------------------
# Feature extraction with a frozen backbone
# ---------------------------------------------------------------------------------

class ProjectionBackbone:
    """A fixed backbone: bilinear resize to ``size`` x ``size``, normalisation, and a
    seeded Gaussian random projection to ``dim`` features.  It stands in for a
    pretrained network, which any callable with the same signature can replace."""

    def __init__(self, dim: int = 64, size: int = 32, seed: int = 7):
        self.dim, self.size, self.seed = dim, size, seed
        self._matrix = None

    def __call__(self, images: list[np.ndarray]) -> np.ndarray:
        if self._matrix is None:
            rng = np.random.default_rng(self.seed)
            n_in = 3 * self.size * self.size
            self._matrix = rng.standard_normal((n_in, self.dim)) / math.sqrt(n_in)
        x = np.stack([normalise_chw(resize_bilinear(im, self.size, self.size)).ravel()
                      for im in images])
        return x @ self._matrix


class OnnxBackbone:
    """A backbone exported to ONNX, run with onnxruntime; loaded once per Python worker.

    ``input_size`` is the square side the model expects; inputs are normalised
    N x 3 x S x S float32 tensors and the first output is taken as the features.
    """

    _sessions: dict = {}

    def __init__(self, model_path: str, input_size: int = 224):
        self.model_path, self.input_size = model_path, input_size

    def __call__(self, images: list[np.ndarray]) -> np.ndarray:
        import onnxruntime as ort
        session = self._sessions.get(self.model_path)
        if session is None:
            session = ort.InferenceSession(self.model_path, providers=["CPUExecutionProvider"])
            self._sessions[self.model_path] = session
        x = np.stack([normalise_chw(resize_bilinear(im, self.input_size, self.input_size))
                      for im in images])
        name = session.get_inputs()[0].name
        out = session.run(None, {name: x})[0]
        return out.reshape(len(images), -1)


def extract_features(images: DataFrame, backbone: Callable[[list[np.ndarray]], np.ndarray],
                     key: str = "file_path", view_col: str | None = None,
                     pixels: str = "stored", batch_rows: int = 64,
                     policy: DataFrame | None = None,
                     views: Column | Sequence[int] = (0,), seed: int = 42) -> DataFrame:
    """Runs a frozen backbone once per image and view in Arrow batches.

    ``pixels='stored'`` reads height, width, n_channels and data as stored;
    ``pixels='rgb'`` reads height, width and rgb bytes (the output of the augmentation
    jobs).  With ``policy``, each stored image is expanded to ``views`` (view 0 clean,
    others with a drawn sub-policy, see ``plan_policy_views``) and augmented inside the
    same Python stage, so pixels are read once for all views.
    Columns: key, view_id, features array<float>.
    """
    prepare_workers(images.sparkSession)
    planned = policy is not None
    if planned:
        staged = plan_policy_views(images, policy, key, views, seed).select(
            key, "view_id", "height", "width", "n_channels", "data", "draws", "steps")
        cols = ["height", "width", "n_channels", "data", "draws", "steps"]
    else:
        view = F.col(view_col) if view_col else F.lit(0)
        cols = ["height", "width", "n_channels", "data"] if pixels == "stored" else \
            ["height", "width", "rgb"]
        staged = images.select(key, view.cast("int").alias("view_id"), *cols)
    schema = T.StructType([staged.schema[key], T.StructField("view_id", T.IntegerType()),
                           T.StructField("features", T.ArrayType(T.FloatType()))])

    def pictures(batch: pa.RecordBatch) -> list[np.ndarray]:
        if planned:
            return [apply_plan(rgb_array(d, h, w, c), draws, plan)[0]
                    for h, w, c, d, draws, plan in _rows_iter(batch, cols)]
        if pixels == "stored":
            return [rgb_array(d, h, w, c) for h, w, c, d in _rows_iter(batch, cols)]
        return [np.frombuffer(d, np.uint8).reshape(h, w, 3)
                for h, w, d in _rows_iter(batch, cols)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key).to_pylist()
            view_ids = batch.column("view_id").to_pylist()
            imgs = pictures(batch)
            for start in range(0, len(imgs), batch_rows):
                feats = np.asarray(backbone(imgs[start:start + batch_rows]), dtype=np.float32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[start:start + batch_rows]),
                     pa.array(view_ids[start:start + batch_rows], pa.int32()),
                     pa.array(list(feats), pa.list_(pa.float32()))],
                    names=[key, "view_id", "features"])

    return spread(staged).mapInArrow(run, schema)


def score_images(images: DataFrame, models: dict[int, Callable[[list[np.ndarray]], np.ndarray]],
                 key: str = "file_path", view_col: str | None = None, pixels: str = "stored",
                 batch_rows: int = 64) -> DataFrame:
    """Logits of each image (and view) under each user-supplied model.

    ``models`` maps a model id to a callable from a list of RGB images to an
    N x classes array (an ``OnnxBackbone`` whose output is the class scores, for
    instance).  Each Arrow batch is scored by every model, so the pixels are decoded
    once for all of them.  Columns: key, view_id, model_id, logits array<float>.
    """
    prepare_workers(images.sparkSession)
    view = F.col(view_col) if view_col else F.lit(0)
    cols = ["height", "width", "n_channels", "data"] if pixels == "stored" else \
        ["height", "width", "rgb"]
    staged = images.select(key, view.cast("int").alias("view_id"), *cols)
    schema = T.StructType([staged.schema[key], T.StructField("view_id", T.IntegerType()),
                           T.StructField("model_id", T.IntegerType()),
                           T.StructField("logits", T.ArrayType(T.FloatType()))])
    ids = sorted(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key).to_pylist()
            views = batch.column("view_id").to_pylist()
            if pixels == "stored":
                imgs = [rgb_array(d, h, w, c) for h, w, c, d in _rows_iter(
                    batch, ["height", "width", "n_channels", "data"])]
            else:
                imgs = [np.frombuffer(d, np.uint8).reshape(h, w, 3) for h, w, d in _rows_iter(
                    batch, ["height", "width", "rgb"])]
            for start in range(0, len(imgs), batch_rows):
                chunk = imgs[start:start + batch_rows]
                for mid in ids:
                    logits = np.asarray(models[mid](chunk), dtype=np.float32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[start:start + batch_rows]),
                         pa.array(views[start:start + batch_rows], pa.int32()),
                         pa.array([mid] * len(chunk), pa.int32()),
                         pa.array(list(logits), pa.list_(pa.float32()))],
                        names=[key, "view_id", "model_id", "logits"])

    return spread(staged).mapInArrow(run, schema)
