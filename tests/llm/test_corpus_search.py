"""Fingerprint links, ranked word search and the Merkle manifest, each against brute force."""

import math
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from corpus_samples import ODD, prose
from pyspark.sql import functions as F

from pictor.llm import lexical, merkle, simhash


def roots(ids, near):
    """The smallest id that each one reaches over near pairs."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in near:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << j for j in range(64) if 2 * sum(h >> j & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_plain_votes(documents, monkeypatch):
    texts = [None, "", "one", "One two", "a b c d", "A b  c\td\ne", prose(1, 300), "x" * 5_000, "é ü " * 500]
    for piece in (1 << 20, 64, 7):
        monkeypatch.setattr(simhash, "_PIECE", piece)
        assert [simhash.fingerprint((t or "").encode()) for t in texts] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize("largest", [simhash.MAX_GROUP, 2])
def test_links_reach_all_fingerprints_within_four_bits(spark, monkeypatch, largest):
    monkeypatch.setattr(simhash, "MAX_GROUP", largest)
    rng = np.random.default_rng(3)
    prints = set()
    for centre in rng.integers(-2**63, 2**63, 40):
        for _ in range(12):
            flips = rng.choice(64, rng.integers(0, 7), replace=False)
            prints.add(int(centre) ^ sum(-2**63 if i == 63 else 1 << int(i) for i in flips))
    near = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    found = [tuple(r) for r in simhash.links(spark.createDataFrame([(p,) for p in prints], "print long")).collect()]
    assert set(found) <= set(near)
    assert roots(prints, found) == roots(prints, near)


def test_components_of_documents_match_brute_force(documents):
    base = prose(1, 400).split()
    texts = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 400, 20)]
    rows = list(enumerate([*texts, " ".join(base).upper(), prose(2), prose(3), None, "", " \n"], 10))
    marks = {i: plain_fingerprint(text) for i, text in rows}
    near = [(a, b) for a in marks for b in marks if (marks[a] ^ marks[b]).bit_count() <= 4]
    got = simhash.components(documents(rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == roots(marks, near)
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in got} == marks
    assert simhash.components(documents(ODD + rows[:1])).count() == len(ODD) + 1
    assert simhash.components(documents([])).count() == 0


def ranked(docs, items, top=10):
    """All scores by the formula, without hashing or bounds."""
    terms = {i: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
             for i, t in docs}
    n, total = sum(map(bool, terms.values())), sum(map(len, terms.values()))
    counts = {i: Counter(t) for i, t in terms.items()}
    result = []
    for item, text in items:
        words = set(re.findall(r"\w+", (text or "").lower()))
        weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(w in c for c in counts.values()) + 1)))
                  for w in words}
        scores = [(-sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * (10 + 90 * len(terms[i]) * n // total)))
                        for w in words if c[w]), i) for i, c in counts.items()]
        result += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1) if score]
    return result


@pytest.mark.parametrize("places", [2_048, 4])
def test_search_ranks_like_the_formula(documents, spark, monkeypatch, places):
    monkeypatch.setattr(lexical, "SKETCH_PLACES", places)
    rng = np.random.default_rng(1)
    vocabulary = prose(4, 300).split()
    texts = [" ".join(rng.choice(vocabulary, rng.integers(1, 200) ** 2 // 100 + 1)) for _ in range(400)]
    rows = list(enumerate([*texts, texts[0], texts[0].upper(), None, "", "?!", "é漢字 only"], 100))
    items = [(i, " ".join(rng.choice(vocabulary, 12))) for i in range(30)] + [(40, None), (41, "unheard"), (42, "é漢字")]
    frame = spark.createDataFrame(items + items[:2], "item_id long, text string")
    for per_pass in (4_096, 7):
        got = lexical.top_documents(documents(rows).repartition(3), frame, items_per_pass=per_pass).collect()
        assert sorted(map(tuple, got)) == ranked(rows, items)


def test_search_takes_odd_rows(documents, spark):
    items = spark.createDataFrame([(1, "words"), (None, "text without"), (3, "b")], "item_id long, text string")
    found = {(r["item_id"], r["doc_id"]) for r in lexical.top_documents(documents(ODD), items).collect()}
    assert found == {(1, 7), (None, None), (3, 9)}
    assert lexical.top_documents(documents([]), items).count() == 0
    assert lexical.top_documents(documents(ODD), items.limit(0)).count() == 0


def test_search_scores_few_documents_exactly():
    rng = np.random.default_rng(2)
    vocabulary = prose(5, 2_000).split()
    texts = [" ".join(rng.choice(vocabulary, 100)) for _ in range(3_000)]
    items = lexical.read_items([texts[i] for i in range(0, 3_000, 300)])
    corpus = lexical.Corpus(3_000, 300_000, np.full(len(items.terms), 3_000))
    search = lexical.Search(items, corpus, 3)
    search.look_through(np.arange(3_000), lexical.pa.array(texts))
    assert [int(i) for i in search.doc[::3]] == list(range(0, 3_000, 300))
    assert search.scored < 0.2 * items.count * 3_000


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of a list of digests, and the siblings of each from the bottom up."""
    at, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            siblings[i] += nodes[place ^ 1:(place ^ 1) + 1]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        at = [place // 2 for place in at]
    return nodes[0], siblings


def test_manifest_matches_a_plain_tree(spark):
    groups = {None: 1, "": 2, "de": 5, "en": 37, "é": 8}
    rows = [(g, i * 7 % 101, digest(f"{g} {i}"), "kept") for g, n in groups.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "group string, id long, leaf string, path string")
    got = merkle.manifest(frame.withColumn("at", F.lit(5)).repartition(3))
    assert got.columns == ["group", "id", "leaf", "at", "subroot", "root", "path"]
    got = {r["leaf"]: r for r in got.select(
        "*", merkle.climb(F.col("leaf"), F.col("path")).alias("climbed"),
        merkle.path_digest(F.col("path")).alias("proof"),
        merkle.climb(F.sha2("leaf", 256), F.col("path")).alias("other")).collect()}
    leaves = {g: [leaf for _, leaf in sorted((i, leaf) for h, i, leaf, _ in rows if h == g)] for g in groups}
    trees = {g: tree(nodes) for g, nodes in leaves.items()}
    root, above = tree([trees[g][0] for g in groups])
    for i, g in enumerate(groups):
        for leaf, siblings in zip(leaves[g], trees[g][1]):
            row = got[leaf]
            assert row["subroot"] == trees[g][0] and row["root"] == row["climbed"] == root != row["other"]
            assert row["proof"] == digest(*siblings, *above[i])


def test_manifest_of_odd_rows(documents):
    def manifest(docs):
        return merkle.manifest(docs.select(
            F.col("lang").alias("group"), F.col("doc_id").alias("id"),
            merkle.leaf(F.col("doc_id"), F.col("text")).alias("leaf"))).collect()
    rows = manifest(documents(ODD))
    assert len(rows) == len(ODD) and {r["root"] for r in rows} == {r["root"] for r in manifest(documents(ODD[::-1]))}
    assert digest("1:1", "-") in {r["leaf"] for r in rows}
    assert digest("1:6", f"{len(ODD[5][1].encode())}:", ODD[5][1]) in {r["leaf"] for r in rows}
    assert manifest(documents([])) == []
