"""Image sources and pixel jobs on small images built by the tests."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pictor.operators import images as im
from pictor.sources.images import decodable, describe_files, rgb_bytes, scan_folder, with_rgb


def png_bytes(pixels: np.ndarray) -> bytes:
    """A minimal PNG encoder (8-bit grey, RGB or RGBA, no filtering)."""
    h, w, c = pixels.shape
    color_type = {1: 0, 3: 2, 4: 6}[c]
    raw = b"".join(b"\x00" + pixels[y].tobytes() for y in range(h))

    def chunk(tag: bytes, data: bytes) -> bytes:
        return (struct.pack(">I", len(data)) + tag + data
                + struct.pack(">I", zlib.crc32(tag + data) & 0xFFFFFFFF))

    header = struct.pack(">IIBBBBB", w, h, 8, color_type, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw))
            + chunk(b"IEND", b""))


@pytest.fixture(scope="module")
def image_folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("images")
    (root / "train" / "c 1").mkdir(parents=True)
    (root / "train" / "k2").mkdir(parents=True)
    red_blue = np.array([[[255, 0, 0], [0, 0, 255]]], dtype=np.uint8)
    (root / "train" / "c 1" / "rb.png").write_bytes(png_bytes(red_blue))
    grey = np.array([[[10], [200]], [[30], [40]]], dtype=np.uint8)
    (root / "train" / "k2" / "grey.png").write_bytes(png_bytes(grey))
    rgba = np.zeros((2, 2, 4), dtype=np.uint8)
    rgba[..., 0], rgba[..., 3] = 7, 128
    (root / "train" / "k2" / "alpha.png").write_bytes(png_bytes(rgba))
    # made-up for the test: text saved under an image name, and an empty file
    (root / "train" / "k2" / "broken.JPEG").write_bytes(b"this is not an image")
    (root / "train" / "k2" / "empty.png").write_bytes(b"")
    return str(root)


def test_scan_folder_converts_to_rgb(spark, image_folder):
    files = scan_folder(spark, image_folder)
    uri = "file:" + image_folder
    described = describe_files(files, uri)
    rows = {r["rel_path"]: r for r in with_rgb(described, ["rel_path", "status"]).collect()}
    assert bytes(rows["c 1/rb.png"]["rgb"]) == bytes([255, 0, 0, 0, 0, 255])
    assert bytes(rows["k2/grey.png"]["rgb"]) == bytes([10, 10, 10, 200, 200, 200,
                                                        30, 30, 30, 40, 40, 40])
    assert bytes(rows["k2/alpha.png"]["rgb"]) == bytes([7, 0, 0] * 4)
    assert rows["k2/broken.JPEG"]["status"] == "undecodable"
    assert rows["k2/broken.JPEG"]["rgb"] is None
    assert "k2/empty.png" not in rows or rows["k2/empty.png"]["status"] == "empty"
    ok = decodable(files, uri, "train").select("class_name").distinct().collect()
    assert {r["class_name"] for r in ok} == {"c 1", "k2"}


def test_rgb_law_three_bytes_per_pixel():
    data = np.arange(2 * 3 * 3, dtype=np.uint8).tobytes()
    out = rgb_bytes(data, 2, 3, 3)
    assert len(out) == 3 * 2 * 3
    assert out[:3] == bytes([2, 1, 0])


def test_bilinear_resize_matches_the_sampling_rule():
    rng = np.random.default_rng(1)
    img = rng.integers(0, 256, (6, 4, 3)).astype(np.uint8)
    out = im.resize_bilinear(img, 12, 8)
    h, w, size_h, size_w = 6, 4, 12, 8
    for y, x in [(0, 0), (5, 3), (11, 7), (6, 2)]:
        sy = min(max((y + 0.5) * h / size_h - 0.5, 0), h - 1)
        sx = min(max((x + 0.5) * w / size_w - 0.5, 0), w - 1)
        y0, x0 = int(np.floor(sy)), int(np.floor(sx))
        y1, x1 = min(y0 + 1, h - 1), min(x0 + 1, w - 1)
        fy, fx = sy - y0, sx - x0
        f = img.astype(float)
        want = ((f[y0, x0] * (1 - fx) + f[y0, x1] * fx) * (1 - fy)
                + (f[y1, x0] * (1 - fx) + f[y1, x1] * fx) * fy)
        assert np.allclose(out[y, x], want)


def test_preprocess_job_normalises_channels_first(spark):
    pixels = np.full((2, 2, 3), [255, 0, 0], dtype=np.uint8)  # stored B, G, R: pure blue
    df = spark.createDataFrame([("x", 2, 2, 3, pixels.tobytes())],
                               "file_path string, height int, width int, n_channels int, "
                               "data binary")
    row = im.preprocess_images(df, "file_path", 4).first()
    assert row["shape"] == [3, 4, 4]
    tensor = np.asarray(row["tensor"]).reshape(3, 4, 4)
    assert np.allclose(tensor[0], (0 - 0.485) / 0.229, atol=1e-5)
    assert np.allclose(tensor[2], (1 - 0.406) / 0.225, atol=1e-5)


def test_flip_twice_is_identity_and_rotation_keeps_shape():
    rng = np.random.default_rng(2)
    img = rng.integers(0, 256, (9, 7, 3)).astype(np.uint8)
    assert np.array_equal(im.flip_horizontal(im.flip_horizontal(img)), img)
    assert np.array_equal(im.rotate(img, 0.0), img)
    assert im.rotate(img, 12.0).shape == img.shape


def test_augment_draws_are_reproducible(spark):
    pixels = np.arange(4 * 5 * 3, dtype=np.uint8).tobytes()
    df = spark.createDataFrame([(i, 4, 5, 3, pixels) for i in range(20)],
                               "sample_id long, height int, width int, n_channels int, "
                               "data binary")
    a = im.augment_images(df, "sample_id", 3, 42).orderBy("sample_id", "copy").collect()
    b = im.augment_images(df.repartition(3), "sample_id", 3, 42).orderBy(
        "sample_id", "copy").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert len(a) == 60
    assert any(r["flip"] for r in a) and not all(r["flip"] for r in a)


def test_policy_operations(spark):
    img = np.tile(np.arange(0, 250, 10, dtype=np.uint8)[None, :, None], (5, 1, 3))
    assert np.array_equal(im.apply_op(img, "invert", 0, 1), 255 - img)
    assert (im.apply_op(img, "posterize", 4, 1) % 16 == 0).all()
    assert np.array_equal(im.apply_op(img, "solarize", 256, 1), img)
    auto = im.apply_op(img, "autocontrast", 0, 1)
    assert auto.min() == 0 and auto.max() == 255
    with pytest.raises(ValueError):
        im.apply_op(img, "melt", 0, 1)
    policy = spark.createDataFrame(
        [(0, 0, "invert", 1.0, 0.0), (0, 1, "identity", 1.0, 0.0)],
        "sub_policy int, step int, op string, probability double, magnitude double")
    df = spark.createDataFrame([("x", 5, 25, 3, img[:, :, ::-1].tobytes())],
                               "file_path string, height int, width int, n_channels int, "
                               "data binary")
    row = im.policy_augment(df, policy, "file_path", (1,), 42).first()
    assert row["applied"] == ["invert", "identity"]
    assert np.array_equal(np.frombuffer(row["rgb"], np.uint8).reshape(5, 25, 3), 255 - img)


def test_edge_map_of_a_square(spark):
    img = np.full((32, 32, 3), 255, dtype=np.uint8)
    img[8:24, 8:24] = 0
    edges = im.edge_map(img, 1.0)
    assert edges.shape == (32, 32)
    assert set(np.unique(edges)) <= {0, 255}
    assert edges[16, 16] == 0 and edges[0, 0] == 0
    assert edges[6:11, 8:24].any()
    df = spark.createDataFrame([("sq", 32, 32, 3, img.tobytes())],
                               "file_path string, height int, width int, n_channels int, "
                               "data binary")
    row = im.edge_maps(df).first()
    assert len(row["edges"]) == 32 * 32


def test_thinning_leaves_one_pixel_lines():
    mask = np.zeros((10, 10), bool)
    mask[3:6, 1:9] = True
    thin = im.guo_hall_thin(mask)
    assert thin.sum() < mask.sum()
    assert thin[:, 4].sum() == 1


def test_projection_backbone_features(spark):
    pixels = np.arange(6 * 6 * 3, dtype=np.uint8).tobytes()
    df = spark.createDataFrame([("a", 6, 6, 3, pixels), ("b", 6, 6, 3, pixels[::-1])],
                               "file_path string, height int, width int, n_channels int, "
                               "data binary")
    rows = im.extract_features(df, im.ProjectionBackbone(dim=8, size=4)).collect()
    assert len(rows) == 2 and all(len(r["features"]) == 8 for r in rows)
    assert rows[0]["features"] != rows[1]["features"]


def test_score_images_with_user_models(spark):
    pixels = np.arange(4 * 4 * 3, dtype=np.uint8).tobytes()
    df = spark.createDataFrame([("a", 4, 4, 3, pixels)],
                               "file_path string, height int, width int, n_channels int, "
                               "data binary")

    def brightness(images):
        return np.array([[im.mean(), -im.mean()] for im in images])

    def constant(images):
        return np.ones((len(images), 2))

    rows = {r["model_id"]: r for r in im.score_images(df, {1: brightness, 2: constant}).collect()}
    assert sorted(rows) == [1, 2]
    rgb = np.frombuffer(pixels, np.uint8).reshape(4, 4, 3)[:, :, ::-1]
    assert rows[1]["logits"][0] == pytest.approx(rgb.mean(), rel=1e-6)
    assert rows[2]["logits"] == [1.0, 1.0]


def test_image_queries_on_the_tables(spark, sf001):
    import duckdb

    from pictor.plans import images as image_plans
    decodable_files = duckdb.connect().execute(
        f"SELECT count(*) FILTER (WHERE image IS NOT NULL AND image.width > 0), "
        f"count(*) FILTER (WHERE image IS NOT NULL AND image.width > 0 "
        f"AND starts_with(file_path, 'file:/data/train/')) "
        f"FROM '{sf001}/image_files.parquet'").fetchone()
    features = image_plans.extract_features(spark, sf001)
    counts = {r["view_id"]: r["n"] for r in features.groupBy("view_id").count()
              .withColumnRenamed("count", "n").collect()}
    assert counts[0] == decodable_files[0]
    assert counts[1] == counts[2] == decodable_files[1]
    assert features.where("size(features) != 64").count() == 0
    views = image_plans.policy_augment(spark, sf001)
    assert views.count() == decodable_files[0]
    assert views.where("length(rgb) != 3 * height * width").count() == 0
    edges = image_plans.edge_maps(spark, sf001)
    assert edges.where("length(edges) != height * width").count() == 0
    folds = image_plans.cv_image_training_job(spark, sf001, max_epochs=5).collect()
    assert sorted(r["fold"] for r in folds) == [1, 2, 3, 4, 5]
    assert all(np.isfinite(r["val_loss"]) and r["n_train"] > r["n_val"] for r in folds)


def test_policy_ids_need_not_start_at_zero(spark):
    img = np.zeros((3, 4, 3), dtype=np.uint8)
    policy = spark.createDataFrame(
        [(7, 0, "invert", 1.0, 0.0), (7, 1, "identity", 1.0, 0.0),
         (12, 0, "identity", 1.0, 0.0), (12, 1, "identity", 1.0, 0.0)],
        "sub_policy int, step int, op string, probability double, magnitude double")
    df = spark.createDataFrame([(f"f{i}", 3, 4, 3, img.tobytes()) for i in range(40)],
                               "file_path string, height int, width int, n_channels int, "
                               "data binary")
    rows = im.policy_augment(df, policy, "file_path", (1, 2), 42).collect()
    assert len(rows) == 80
    assert {r["sub_policy"] for r in rows} == {7, 12}
    for r in rows:
        inverted = r["sub_policy"] == 7
        assert (bytes(r["rgb"]) == bytes([255]) * 36) == inverted


def test_workers_take_few_large_images_at_a_time(spark):
    cores = spark.sparkContext.defaultParallelism
    files = spark.range(12).select(
        F.col("id").alias("file_path"), F.lit(600).alias("height"), F.lit(600).alias("width"),
        F.lit(3).alias("n_channels"), F.expr("cast(repeat('a', 1080000) as binary)").alias("data"))
    # All images are in one partition; the features tell how many came at a time.
    found = im.extract_features(files.repartition(cores, F.lit(1)),
                                lambda images: np.full((len(images), 1), len(images))).collect()
    assert len(found) == 12 and max(row["features"][0] for row in found) <= 5
