"""Streaming jobs give the batch result whatever the batch boundaries, and across restarts."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import assert_same, duck, duck_rows, spark_rows
from pictor.plans import streams
from pictor.streaming import history as sh


def _write_chunks(source: str, target_dir: str, name: str, sort_by: list[str], n_chunks: int,
                  order=None) -> list[str]:
    """Splits a table into files that arrive in ``order`` (default: sorted order)."""
    table = pq.read_table(source)
    table = table.take(pc.sort_indices(table, [(c, "ascending") for c in sort_by]))
    folder = os.path.join(target_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // n_chunks)
    paths = []
    for i in order or range(n_chunks):
        path = os.path.join(folder, f"part-{len(paths):03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        stamp = time.time() - 1000 + len(paths)
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def arrivals(tmp_path_factory, data_root):
    src = os.path.join(data_root, "sf0.01")
    out = str(tmp_path_factory.mktemp("arrivals"))
    for name in ("train_manifest", "test_manifest", "aug_policy"):
        pq.write_table(pq.read_table(os.path.join(src, f"{name}.parquet")),
                       os.path.join(out, f"{name}.parquet"))
    # Late and out-of-order arrivals: chunks are not delivered in sort order.
    _write_chunks(os.path.join(src, "epoch_history.parquet"), out, "epoch_history",
                  ["logged_at"], 4, order=[0, 2, 1, 3])
    _write_chunks(os.path.join(src, "image_files.parquet"), out, "image_files",
                  ["modified", "file_path"], 3)
    _write_chunks(os.path.join(src, "model_scores.parquet"), out, "model_scores",
                  ["scored_at"], 3, order=[2, 0, 1])
    return src, out


def _check(spark, got_df, src, sql):
    columns, expected = duck_rows(duck(src), sql)
    assert_same(spark_rows(got_df, columns), expected)


def test_duplicate_watch_over_several_batches(spark, arrivals):
    src, out = arrivals
    got = streams.streaming_duplicate_watch(spark, out, max_files_per_trigger=1)
    _check(spark, got, src, streams.STREAMING_DUPLICATE_WATCH_SQL)


def test_early_stop_walk_matches_batch_rule():
    stop, best = sh.early_stop_walk([1.0, 0.9994, 0.9988, 0.9985, 0.9984, 0.9983, 0.5])
    assert stop == 5 and best == pytest.approx(0.9988)
    assert sh.early_stop_walk([0.5, 0.4, 0.4, 0.6]) == (None, 0.4)
