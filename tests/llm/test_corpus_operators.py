"""Operators that look at the whole corpus: duplicates, passages, mixing, search, language model."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from corpus_samples import ODD, prose
from pyspark.sql import functions as F

from pictor.llm import language_model, mixing, neardup, passages, topk
from pictor.llm.keyfilter import possibly_in
from pictor.llm.text import words


def edited(text, every):
    words = text.split()
    return " ".join(w if i % every else "changed" for i, w in enumerate(words, 1))


def test_near_duplicates_match_brute_force(documents):
    base, other = prose(1, 400), prose(2, 400)
    texts = [base, base.upper() + "!", edited(base, 90), edited(base, 12), other, other, edited(other, 130),
             prose(3), "two words", "two words", "two others"]
    texts += [edited(base, 60 + i) for i in range(30)]
    rows = list(enumerate(texts, 10))

    def shingles(text):
        words = re.findall("[a-z0-9]+", text.lower())
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))
    counts = {i: shingles(text) for i, text in rows}
    root = {i: i for i in counts}
    for _ in root:
        for a in counts:
            for b in counts:
                shared = (counts[a] & counts[b]).total()
                if shared >= 0.8 * (counts[a] | counts[b]).total():
                    root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicate_classes(documents(rows)).collect()}
    assert got == root
    kept = neardup.without_near_duplicates(documents(rows + ODD + [rows[0]])).collect()
    ids = [r["doc_id"] for r in kept]
    assert set(ids) >= set(root.values()) | {1, 2, 3, 5, None} and ids.count(10) == ids.count(7) == 1


def test_signatures_estimate_weighted_similarity():
    one, other = prose(5, 300), prose(6, 300)
    a, b = one + " " + other, one + " " + prose(7, 300)
    places = neardup.signatures(pa.array([a, b, None]))
    assert abs((places[0] == places[1]).mean() - 1 / 3) < 0.15 and np.isinf(places[2]).all()


def test_signatures_count_every_repeat():
    for fewer in (7, 15):
        texts = [" ".join([prose(fewer, 80)] * n) for n in (fewer, fewer + 1)]
        places = neardup.signatures(pa.array(texts), neardup.FINE_PLACES)
        assert abs((places[0] == places[1]).mean() - fewer / (fewer + 1)) < 0.05


def test_common_words_match_the_longest_common_subsequence(monkeypatch):
    def longest(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0] + [max(row[j + 1], row[j] + 1 if x == y else 0) for j, y in enumerate(b)]
            for j in range(len(b)):
                row[j + 1] = max(row[j + 1], row[j])
        return row[-1]
    draw = np.random.default_rng(1)
    monkeypatch.setattr(passages, "STRIP", 7)
    for _ in range(200):
        a, b = (draw.integers(4, size=draw.integers(25)).tolist() for _ in range(2))
        assert passages.common_words(a, b) == longest(a, b)


def test_repeated_passages_are_found_and_cut_once(documents):
    passage = prose(40, 70)
    rows = [(100 + i, f"{prose(i, 60)} {passage if i % 2 else edited(passage, 30)} {prose(i + 50, 60)}")
            for i in range(8)] + [(120, prose(20, 200)), (121, "short text")]
    docs = documents(rows + ODD[:7])
    result = {r["doc_id"]: r["text"] for r in passages.without_repeats(docs).collect()}
    assert len(result) == len(dict(rows + ODD[:7]))
    cut = [i - 100 for i, text in rows if result[i] != text]
    assert len(cut) == 7 and set(cut) < set(range(8))
    for i in cut:
        assert result[100 + i].startswith(prose(i, 58))
        assert result[100 + i].endswith(" ".join(prose(i + 50, 60).split()[2:]))
    found = passages.repeated_passages(docs).collect()
    assert len({r["text_key"] for r in found}) == 7
    assert all(65 <= r["words"] <= 75 and r["identity"] > 0.9 for r in found)
    assert passages.repeated_passages(documents([])).count() == 0


def test_passages_are_found_on_both_sides_of_other_text(documents):
    for gap in (60, 150):
        one, other = prose(60, 60), prose(61, 60)
        rows = [(i, " ".join([prose(62 + i, 40), one, prose(64 + i, gap), other, prose(66 + i, 40)])) for i in range(2)]
        found = sorted(passages.repeated_passages(documents(rows)).collect(), key=lambda r: r["start"])
        assert [(r["words"], r["identity"]) for r in found] == [(60, 1.0)] * 2
        texts = dict(rows).values()
        for row, passage in zip(found, (one, other)):
            assert {text[row["start"]:row["end"]] for text in texts} & {passage}


def test_a_text_with_part_of_a_passage_hides_no_other(documents):
    # In each of 30 groups, two texts share 60 words and a third one has 45 of them.
    rows = []
    for group in range(30):
        passage = prose(500 + group, 60).split()
        rows += [(10 * group + i, " ".join([prose(900 + 10 * group + i, 40), *passage[:size], prose(2_000 + 10 * group + i, 40)]))
                 for i, size in enumerate((60, 60, 45))]
    docs = documents(rows)
    keys = {r[1]: r[0] for r in docs.select("doc_id", passages.text_key(F.col("text"))).collect()}
    found = {frozenset((keys[r["text_key"]], keys[r["first_key"]])) for r in passages.repeated_passages(docs).collect()
             if r["words"] >= 60}
    assert found == {frozenset((10 * group, 10 * group + 1)) for group in range(30)}


def test_several_texts_with_parts_of_a_passage_hide_no_other(documents):
    # In each of 12 groups, two texts share 60 words and four others have 45 of them.
    rows = []
    for group in range(12):
        passage = prose(3_000 + group, 60).split()
        rows += [(10 * group + i, " ".join([prose(4_000 + 10 * group + i, 40), *passage[part], prose(5_000 + 10 * group + i, 40)]))
                 for i, part in enumerate([slice(60)] * 2 + [slice(45), slice(15, 60), slice(5, 50), slice(10, 55)])]
    docs = documents(rows)
    keys = {r[1]: r[0] for r in docs.select("doc_id", passages.text_key(F.col("text"))).collect()}
    found = {frozenset((keys[r["text_key"]], keys[r["first_key"]])) for r in passages.repeated_passages(docs).collect()
             if r["words"] >= 60}
    assert found == {frozenset((10 * group, 10 * group + 1)) for group in range(12)}


def test_a_repeat_is_cut_though_many_texts_have_parts_of_it(documents):
    parts = [slice(60)] * 2 + [slice(n, n + 45) for n in (0, 15, 5, 10)]
    rows, passages_of = [], [prose(6_000 + group, 60) for group in range(12)]
    for group, passage in enumerate(passages_of):
        rows += [(10 * group + i, " ".join([prose(7_000 + 10 * group + i, 40), *passage.split()[part],
                                            prose(8_000 + 10 * group + i, 40)])) for i, part in enumerate(parts)]
    left = [r["text"] for r in passages.without_repeats(documents(rows)).collect()]
    assert [sum(passage in text for text in left) for passage in passages_of] == [1] * 12


def test_a_frequent_short_piece_brings_few_pairs(documents, monkeypatch):
    # 80 texts start with the same 45 words, and two of them share 60 more.
    start, passage = prose(9_000, 45), prose(9_001, 60)
    rows = [(i, f"{start} {prose(9_100 + i, 40)} {passage if i in (20, 50) else ''} {prose(9_200 + i, 40)}") for i in range(80)]
    compared, numbers = passages._compared, []

    def counted(pairs, *others):
        numbers.append(pairs.count())
        return compared(pairs, *others)
    monkeypatch.setattr(passages, "_compared", counted)
    found = passages.repeated_passages(documents(rows)).collect()
    assert [r["words"] for r in found] == [60] and sum(numbers) < 3 * len(rows)


def test_each_pair_of_texts_is_compared_once(spark, documents, monkeypatch):
    passage = prose(9_300, 80)
    rows = [(i, f"{prose(9_301 + i, 40)} {passage} {prose(9_401 + i, 40)}") for i in range(2)]
    shared, compared = passages.shared_passages, spark.sparkContext.accumulator(0)

    def counted(texts: pa.Array, others: pa.Array) -> pa.Array:
        compared.add(len(texts))
        return shared(texts, others)
    monkeypatch.setattr(passages, "shared_passages", counted)
    found = passages.repeated_passages(documents(rows)).collect()
    assert [r["words"] for r in found] == [80] and compared.value == 1


def test_repeats_within_a_text_are_met_one_after_the_other():
    one, other = (np.full(n, 7, np.uint64) for n in (730, 73))
    found = passages.align(one, other, *(x[:-7] for x in (one, other)))
    covered = {i for start, end, *_ in found for i in range(start, end)}
    assert covered == set(range(730)) and len(found) <= 20


def test_no_short_word_counts_as_the_end_of_a_text():
    ones = [chr(i) for i in range(128) if not chr(i).isspace()]
    found = words(pa.array([*ones, *(a + b for a in ones for b in ones)]))
    assert len(found.hashes) >= len(ones) and language_model.END not in found.hashes


def test_chains_prefer_ordered_seeds_to_strays():
    anchors = [(i * 8, i * 8 + 100) for i in range(10)] + [(36, 900), (50, 20)]
    best = passages.chains([(i, j, i, j) for i, j in sorted(anchors)])[0]
    assert best == [(i * 8, i * 8 + 100) * 2 for i in range(10)]


def test_seeds_join_only_across_equal_words():
    text = np.arange(100, dtype=np.uint64)
    other = text.copy()
    other[50] = 999
    anchors = [(0, 0), (12, 12), (28, 28), (42, 42), (55, 55), (63, 63), (70, 75)]
    assert passages.equal_runs(anchors, text, other) == [(0, 0, 42, 42), (55, 55, 63, 63), (70, 75, 70, 75)]


def test_targets_follow_weights_up_to_twice_the_source():
    got = mixing.targets({"a": 10, "b": 100, None: 100, "c": 0})
    assert got["a"] == 20 and got["c"] == 0 and abs(sum(got.values()) - 315) < 1e-9
    assert got[None] <= 200 and got["b"] <= 200


def test_key_filter_passes_all_listed_keys_and_few_others(spark):
    keys = spark.range(20_000).select(F.xxhash64("id").alias("key"), "id")
    passes = possibly_in(keys.where("id % 4 = 0"), "key")
    passed = {r["id"] for r in keys.where(passes(F.col("key"))).collect()}
    assert passed >= set(range(0, 20_000, 4)) and len(passed) < 5_100
    assert spark.createDataFrame([(None,)], "key long").where(passes(F.col("key"))).count() == 0
    assert keys.where(possibly_in(keys.limit(0), "key")(F.col("key"))).count() == 0


def test_shards_share_all_blocks_without_overlap():
    blocks = [37, 5, 0, 210]
    quotas = [mixing.shard_quotas(i, 7, blocks, 3) for i in range(7)]
    for source, number in enumerate(blocks):
        taken = sorted(x for first, count in quotas for x in range(first[source], first[source] + count[source]))
        assert taken == list(range(number))
    assert {int(count.sum()) for _, count in quotas} <= {35, 36, 37}


def test_mix_meets_targets_and_repeats_agree(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = mixing.document_mix(spark, sf001).collect()
    assert sorted(rows) == sorted(mixing.document_mix(spark, sf001).collect())
    source = dict(docs.select("doc_id", "source").collect())
    taken, target = Counter(), {}
    for row in rows:
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        taken[source[row["doc_id"]]] += row["taken"]
        target[source[row["doc_id"]]] = row["target"]
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] for s in target)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["taken"] // r["size"] for r in rows if r["size"])


def test_small_sources_meet_their_targets():
    rng = np.random.default_rng(8)
    for target in (0.4, 0.9, 1.3, 1.9):
        sizes = rng.integers(20, 2_000, 10)
        chosen = mixing.choose_blocks(sizes, target * sizes.sum(), rng)
        assert abs(sizes[chosen].sum() - target * sizes.sum()) <= 0.02 * target * sizes.sum()
        assert max(Counter(chosen).values()) <= 2
    assert mixing.choose_blocks(np.array([0, 0]), 0.0, rng) == []


def test_columns_with_clashing_names_stay(documents):
    rows = [(i, prose(i % 7, 30)) for i in range(20)]
    docs = documents(rows).selectExpr("*", "doc_id AS size", "doc_id AS key", "doc_id AS shard", "doc_id AS _key")
    for result in (mixing.mix(docs), neardup.without_near_duplicates(docs), passages.without_repeats(docs)):
        assert result.columns == docs.columns and result.count() > 0
        assert result.where("size != doc_id OR key != doc_id OR shard != doc_id OR _key != doc_id").count() == 0
    assert mixing.draw(docs).where("size != 30").count() == 0


def test_mix_takes_odd_rows(documents):
    docs = documents(ODD).unionByName(documents([(30, "a b c")], None))
    assert mixing.draw(docs).count() == len(ODD) + 1
    assert mixing.draw(documents([])).count() == 0


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 10, (5_000, 12))
    vectors[7] = vectors[9] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1] * 12), (9_000, None)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = topk.top_k(frame, F.col("vec_id") % 500 == 0, 4).collect()
    expected = []
    for q in range(0, 5_000, 500):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(5_000), -scores)) if i != q][:4]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    assert sorted(map(tuple, got)) == expected
    assert topk.top_k(frame.limit(0), F.lit(True)).count() == 0


def test_vectors_with_missing_or_infinite_components_take_no_part(spark):
    rows = [([0.5, -0.001],), ([None, 1.0],), ([float("nan")],), ([float("-inf")],), (None,)]
    got = spark.createDataFrame(rows, "v array<float>").select(topk.quantized(F.col("v"))).collect()
    assert [r[0] for r in got] == [[128, -1], None, None, None, None]


def test_language_model_is_a_distribution_and_beats_single_words(documents, spark, data_root):
    texts = [(1, "a b a b c"), (2, "b a b d"), (3, None), (4, "c c a")]
    model = language_model.fit(documents(texts))
    assert (model.tokens, model.words) == (16, 5)
    # All words that may follow "a", a new one too, have chances that add up to 1.
    scorer = language_model.Scorer(model)
    total = 0.0
    for last in ("a", "b", "c", "d", "new", ""):
        whole, alone = (scorer.chances(pa.array([text])) for text in (f"a {last}", last))
        total += whole[1]
        assert len(alone) == len(last.split()) + 1
    assert abs(total - 1) < 1e-9
    empty = language_model.fit(documents([]))
    assert language_model.score(documents(ODD), empty).where("scored.n_known > 0").count() == 0

    rows = language_model.document_scores(spark, os.path.join(data_root, "sf0.01")).where("held_out").collect()
    assert np.mean([r["score"] > r["base_score"] for r in rows]) > 0.8


def test_language_model_reads_every_stored_range(documents, monkeypatch):
    monkeypatch.setattr(language_model, "PAIRS_PER_RANGE", 3)
    names = "abcdefgh"
    texts = [(i, f"{names[i % 8]} {names[i * 3 % 8]} {names[i * 5 % 7]}") for i in range(40)]
    model = language_model.fit(documents(texts))
    stored = [name for name in os.listdir(model.folder) if re.fullmatch(r"pair-\d+", name)]
    assert len(stored) > 5 and all(int(name[5:]) < model.ranges for name in stored)
    # All words that may start a text, a new one and none at all too, have chances that add up to 1.
    scorer = language_model.Scorer(model)
    assert abs(sum(scorer.chances(pa.array([text]))[0] for text in [*names, "new", ""]) - 1) < 1e-9
