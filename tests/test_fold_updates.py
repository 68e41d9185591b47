"""Folds that stay when rows arrive, and folds that copies do not cross."""

from collections import Counter, defaultdict

import numpy as np

from pictor.operators import splits
from pictor.plans import training_set

KEPT, NEW = "sample_id long, target int, fold int", "sample_id long, target int"


def test_new_samples_go_to_the_emptiest_fold(spark):
    kept = spark.createDataFrame([(1, 7, 1), (2, 7, 3), (3, 7, 3)], KEPT)
    new = spark.createDataFrame([(i, 7) for i in range(10, 14)], NEW)
    order = splits.stratified_kfold(new, "target", 100).orderBy("fold").collect()
    folds = {r["sample_id"]: r["fold"] for r in splits.extend_folds(kept, new).collect()}
    assert [folds[r["sample_id"]] for r in order] == [4, 5, 2, 4]


def test_placing_by_rank_equals_placing_one_by_one(spark):
    rng = np.random.default_rng(3)
    kept = [(i, int(t), int(f)) for i, (t, f) in enumerate(zip(rng.integers(0, 9, 200), rng.integers(1, 6, 200) ** 2 % 6))
            if f]
    new = spark.createDataFrame([(1000 + i, int(t)) for i, t in enumerate(rng.integers(0, 12, 300))], NEW)
    held = defaultdict(Counter)
    for _, target, fold in kept:
        held[target][fold] += 1
    expected = {}
    for row in splits.stratified_kfold(new, "target", 100_000).orderBy("fold").collect():
        own, target = held[row["target"]], row["target"]
        fold = min(((target + i) % 5 + 1 for i in range(5)), key=lambda f: own[f])
        own[fold] += 1
        expected[row["sample_id"]] = fold
    got = splits.extend_folds(spark.createDataFrame(kept, KEPT), new).collect()
    assert {r["sample_id"]: r["fold"] for r in got} == expected
    assert splits.extend_folds(spark.createDataFrame(kept, KEPT), new.limit(0)).count() == 0


def test_known_samples_keep_their_folds(spark):
    manifest = spark.createDataFrame([(i, i % 3) for i in range(40)], NEW)
    before = {r["sample_id"]: r["fold"] for r in training_set.updated_folds(manifest, manifest.limit(0)).collect()}
    old = splits.stratified_kfold(manifest).collect()
    assert before == {r["sample_id"]: r["fold"] for r in old}
    # Made-up update: 0 loses its label, 1 gets another, 50 and 51 are new, the label of 51 is unknown.
    update = spark.createDataFrame([(0, None), (1, 2), (50, 1), (51, 900)], NEW)
    after = {r["sample_id"]: r for r in training_set.updated_folds(manifest, update).collect()}
    assert set(after) == set(range(1, 40)) | {50} and after[1]["target"] == 2
    assert all(after[i]["fold"] == before[i] and not after[i]["is_new"] for i in range(1, 40)) and after[50]["is_new"]


def test_groups_stay_together_and_folds_even(spark):
    rng = np.random.default_rng(4)
    # One group holds a third of the rows.
    groups = [0] * 200 + [int(g) for g in rng.integers(1, 60, 150)] + list(range(100, 350))
    rows = [(i, int(t), g) for i, (t, g) in enumerate(zip(rng.integers(0, 6, 600), groups))]
    got = splits.grouped_kfold(spark.createDataFrame(rows, "sample_id long, target int, picture long"), "picture").collect()
    members = Counter(groups)
    assert len(got) == 600 and len({(r["picture"], r["fold"], r["group_id"]) for r in got}) == len(members)
    assert all(r["group_id"] == groups.index(r["picture"]) for r in got)
    largest = max(members.values())
    for target in [None, *range(6)]:
        own = [r for r in got if target in (None, r["target"])]
        sizes = Counter({f: 0 for f in range(1, 6)})
        sizes.update(r["fold"] for r in own)
        room = largest if target is None else sum(members[r["picture"]] > 1 for r in own)
        assert max(sizes.values()) - min(sizes.values()) <= 1 + room
