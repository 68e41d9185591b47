"""Queries without exact SQL, checked against brute force on the tables and small inputs."""

from __future__ import annotations

import itertools
import math
import os
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from pictor.operators import duplicates as dup
from pictor.operators.near_duplicates import near_duplicates
from pictor.plans import duplicates, evaluation


def _training_images(folder):
    con = duckdb.connect()
    return con.execute(f"""
        SELECT file_path, split_part(substr(file_path, 18), '/', 1), image.height,
               image.width, image.nChannels, image.data
        FROM '{folder}/image_files.parquet'
        WHERE starts_with(file_path, 'file:/data/train/') AND image IS NOT NULL
          AND image.width > 0""").fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_near_duplicates_against_all_pairs(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    groups = defaultdict(list)
    for path, _, h, w, c, data in _training_images(folder):
        groups[(h, w, c)].append((path, np.frombuffer(data, np.uint8)))
    expected = {}
    for members in groups.values():
        for (pa_, a), (pb, b) in itertools.combinations(members, 2):
            n = int(np.count_nonzero(a != b))
            if 1 <= n <= math.floor(0.001 * a.size):
                expected[tuple(sorted((pa_, pb)))] = n
    got = {(r["path_a"], r["path_b"]): r["n_diff"]
           for r in duplicates.near_duplicate_images(spark, folder).collect()}
    assert set(got) <= set(expected)
    assert all(got[k] == expected[k] for k in got)
    assert len(got) >= 0.95 * len(expected)


def test_near_duplicates_small_case(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 256, 3000).astype(np.uint8)
    one = base.copy()
    one[10] ^= 1
    two = base.copy()
    two[1500] ^= 7
    two[1501] ^= 7
    far = base.copy()
    far[::100] ^= 1
    rows = [("a", base), ("b", one), ("c", two), ("d", far), ("e", base)]
    df = spark.createDataFrame([(p, "k", 1, 1000, 3, d.tobytes()) for p, d in rows],
                               "file_path string, class_name string, height int, width int, "
                               "n_channels int, data binary")
    got = {(r["path_a"], r["path_b"]): r["n_diff"] for r in near_duplicates(df).collect()}
    # a and e are exact copies (not near pairs); d differs in 30 bytes (> 0.1%);
    # b and c are edited copies of a and differ in 3 bytes (the limit)
    assert got[("a", "b")] == 1 and got[("b", "e")] == 1
    assert got[("a", "c")] == 2 and got[("c", "e")] == 2
    assert got[("b", "c")] == 3
    assert ("a", "e") not in got and ("a", "d") not in got
    assert len(got) == 5


def test_near_duplicates_copies_of_one_original(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 256, 4000).astype(np.uint8)
    rows = [("orig", base)]
    for i, pos in enumerate([5, 900, 1800, 2700, 3999, 3998]):
        copy = base.copy()
        copy[pos] ^= 0x55
        rows.append((f"copy{i}", copy))
    far = base.copy()
    far[100:110] ^= 1
    rows.append(("far", far))
    df = spark.createDataFrame([(p, "k", 1, 2000, 2, d.tobytes()) for p, d in rows],
                               "file_path string, class_name string, height int, width int, "
                               "n_channels int, data binary")
    got = {(r["path_a"], r["path_b"]): r["n_diff"] for r in near_duplicates(df).collect()}
    expected = {}
    for (pa_, a), (pb, b) in itertools.combinations(rows, 2):
        n = int(np.count_nonzero(a != b))
        if 1 <= n <= 4:
            expected[tuple(sorted((pa_, pb)))] = n
    assert got == expected


@pytest.mark.parametrize("changes", ["adjacent", "across", "spread"])
def test_near_duplicates_wherever_the_changes_lie(spark, changes):
    rng = np.random.default_rng(9)
    size, limit, rows = 30_000, 30, []
    for i in range(150):
        base = rng.choice([0, 255], size, p=[0.05, 0.95]).astype(np.uint8)
        copy = base.copy()
        at = {"adjacent": np.arange(limit) + limit * i, "across": np.arange(limit) + limit * i + limit // 2,
              "spread": rng.choice(size, limit, replace=False)}[changes]
        copy[at] ^= 1 + i
        rows += [(f"{i} base", 100, 100, 3, base.tobytes()), (f"{i} copy", 100, 100, 3, copy.tobytes())]
    df = spark.createDataFrame(rows, "file_path string, height int, width int, n_channels int, data binary")
    got = {(r["path_a"], r["path_b"]): r["n_diff"] for r in near_duplicates(df).collect()}
    assert set(got) <= {(f"{i} base", f"{i} copy") for i in range(150)} and set(got.values()) == {limit}
    assert len(got) >= 0.95 * 150


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_content_estimate_within_bound(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exact = defaultdict(set)
    files = defaultdict(int)
    for _, cls, h, w, c, data in _training_images(folder):
        exact[cls].add((h, w, c, bytes(data)))
        files[cls] += 1
    got = {r["class_name"]: r for r in
           duplicates.approx_distinct_image_contents(spark, folder).collect()}
    assert set(got) == set(exact)
    for cls, row in got.items():
        assert row["n_files"] == files[cls]
        assert abs(row["distinct_est"] - len(exact[cls])) <= max(1, 0.02 * len(exact[cls]))
        assert row["distinct_est"] <= row["n_files"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_loss_quantiles_within_rank_bound(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    from compare import duck, duck_rows
    _, rows = duck_rows(duck(folder), f"SELECT target, lse - zt AS loss FROM "
                                      f"({evaluation.HELDOUT_ROWS_SQL})")
    losses = defaultdict(list)
    for t, loss in rows:
        losses[t].append(loss)
    got = {r["target"]: r for r in
           evaluation.approx_per_class_loss_quantiles(spark, folder).collect()}
    assert set(got) == set(losses)
    for t, values in losses.items():
        values = sorted(values)
        n = len(values)
        assert got[t]["n"] == n
        for q, name in ((0.5, "q50"), (0.9, "q90")):
            value = got[t][name]
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - value) <= 1e-9]
            assert ranks, "the quantile must be one of the class's losses"
            exact_rank = math.ceil(q * n)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_duplicate_audit_with_one_group_holding_a_third_of_files(spark):
    rng = np.random.default_rng(11)
    hot = rng.integers(0, 256, 48).astype(np.uint8).tobytes()
    rows = []
    for i in range(900):
        # made-up files: every third file repeats one picture, the rest are unique
        data = hot if i % 3 == 0 else rng.integers(0, 256, 48).astype(np.uint8).tobytes()
        rows.append((f"file:/r/train/c{i % 7}/f{i:04d}.png", f"c{i % 7}", 4, 4, 3, data))
    files = spark.createDataFrame(rows, "file_path string, class_name string, height int, "
                                        "width int, n_channels int, data binary").repartition(8)
    pairs = {r["dup_path"]: r for r in dup.find_duplicates(files, "all").collect()}
    hot_paths = sorted(p for p, c, *_rest, d in rows if d == hot)
    assert len(pairs) == len(hot_paths) - 1
    assert all(r["orig_path"] == hot_paths[0] for r in pairs.values())
    cross = dup.find_duplicates(files).count()
    assert cross == sum(1 for p in hot_paths[1:] if p.split("/")[3] != hot_paths[0].split("/")[3])


def test_distinct_content_sketch_option(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    files = duplicates.training_files(spark, folder)
    exact = {r["class_name"]: r["distinct_est"] for r in
             dup.approx_distinct_contents(files).collect()}
    sketch = {r["class_name"]: r["distinct_est"] for r in
              dup.approx_distinct_contents(files, "sketch", 0.01).collect()}
    assert exact.keys() == sketch.keys()
    assert all(abs(exact[k] - sketch[k]) <= max(1, 0.02 * exact[k]) for k in exact)
    with pytest.raises(ValueError):
        dup.approx_distinct_contents(files, "guess")


def test_preprocess_images_against_per_pixel_formula(spark, data_root):
    from pictor.plans import images as image_plans
    folder = os.path.join(data_root, "sf0.001")
    raw = {r[0]: r[1:] for r in duckdb.connect().execute(f"""
        SELECT file_path, image.height, image.width, image.nChannels, image.data
        FROM '{folder}/image_files.parquet'
        WHERE image IS NOT NULL AND image.width > 0""").fetchall()}
    mean, std, size = (0.485, 0.456, 0.406), (0.229, 0.224, 0.225), 448
    rows = image_plans.preprocess_images(spark, folder).collect()
    assert len(rows) == len(raw)
    rng = np.random.default_rng(4)
    for row in rows:
        h, w, c, data = raw[row["file_path"]]
        stored = np.frombuffer(data, np.uint8).reshape(h, w, c).astype(float)
        tensor = np.asarray(row["tensor"], dtype=np.float64)
        assert row["shape"] == [3, size, size] and tensor.size == 3 * size * size
        for _ in range(25):
            ch, y, x = int(rng.integers(3)), int(rng.integers(size)), int(rng.integers(size))
            sy = min(max((y + 0.5) * h / size - 0.5, 0.0), h - 1.0)
            sx = min(max((x + 0.5) * w / size - 0.5, 0.0), w - 1.0)
            y0, x0 = int(math.floor(sy)), int(math.floor(sx))
            y1, x1 = min(y0 + 1, h - 1), min(x0 + 1, w - 1)
            src = 0 if c == 1 else 2 - ch
            v = ((stored[y0, x0, src] * (1 - (sx - x0)) + stored[y0, x1, src] * (sx - x0))
                 * (1 - (sy - y0))
                 + (stored[y1, x0, src] * (1 - (sx - x0)) + stored[y1, x1, src] * (sx - x0))
                 * (sy - y0))
            want = (v / 255.0 - mean[ch]) / std[ch]
            assert tensor[ch * size * size + y * size + x] == pytest.approx(want, abs=1e-5)


def test_near_duplicates_need_equal_shapes(spark):
    rng = np.random.default_rng(9)
    base = rng.integers(0, 256, 3000).astype(np.uint8)
    edited = base.copy()
    edited[7] ^= 1
    rows = [("a", 1, 1000, 3, base), ("b", 1, 1000, 3, edited),
            ("c", 3, 1000, 1, edited), ("d", 1, 3000, 1, base)]
    df = spark.createDataFrame([(p, "k", h, w, c, d.tobytes()) for p, h, w, c, d in rows],
                               "file_path string, class_name string, height int, width int, "
                               "n_channels int, data binary")
    got = {(r["path_a"], r["path_b"]): r["n_diff"] for r in near_duplicates(df).collect()}
    assert got == {("a", "b"): 1}
