"""Operators that judge each text by itself: tokens, language, quality, licences, fingerprints."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from corpus_samples import ODD, prose
from pyspark.sql import functions as F

from pictor.llm import fingerprints, language, licenses, quality, text, tokens


def test_words_and_shingles_match_plain_python():
    texts = ["One two\nTWO three", None, "", " a ", "é b\tc d e f g", "a b c d e f g"]
    found = text.words(pa.array(texts))
    plain = [[w.translate({c: c + 32 for c in range(65, 91)}) for w in (t or "").split()] for t in texts]
    assert np.diff(found.offsets).tolist() == [len(x) for x in plain]
    names = dict(zip(found.hashes.tolist(), sum(plain, [])))
    assert [names[h] for h in found.hashes.tolist()] == sum(plain, [])
    hashes, offsets = text.shingles(found, 5)
    assert np.diff(offsets).tolist() == [1, 0, 0, 1, 3, 3]
    assert len(set(hashes.tolist())) == 6  # two of three shingles are shared


def test_tokens_equal_the_tokenizer_on_whole_texts(documents):
    ranks = tokens.read_ranks()
    rows = ODD + [(20, "don't  stop\n\n now, 123 times!   "), (21, prose(1, 30_000))]
    for row in tokens.tokenize(documents(rows), ranks).collect():
        ids = np.frombuffer(row["token_ids"], "<u4").tolist()
        assert bytes(row["decoded"]).decode() == (row["text"] or "")
        if len(row["text"] or "") != 300_000:
            assert ids == tokens._encoder(ranks).encode_ordinary(row["text"] or "")
    assert tokens.tokenize(documents([]), ranks).count() == 0


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, sf001).join(docs, "doc_id").where("held_out").collect()
    assert np.mean([row["lang"] == row["lang_pred"] for row in rows]) > 0.97
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_language_is_undetermined_without_letters(documents):
    model = language.fit([("the house and the tree", "en"), ("das Haus und der Baum", "de"),
                          ("la maison et les arbres", "fr")] * 3)
    rows = language.identify(documents(ODD), model).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        letters = any(map(str.isalpha, row["text"] or ""))
        assert (row["language"]["lang"] == "und") == (not letters)
    assert language.identify(documents(ODD), language.fit([])).first()["language"]["lang"] == "und"


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.document_quality(spark, folder).join(labels, "doc_id").where("held_out").collect()
    for label in (0, 1):
        own = [row["predicted"] == label for row in rows if row["quality"] == label]
        assert np.mean(own) > (0.97 if label else 0.7)


def test_quality_follows_label_shares_at_any_sample_size(documents, spark):
    # Labels that say nothing about their texts: the best score is the share of good ones.
    docs = documents([(i, prose(i, 20)) for i in range(2_000)])
    unseen = documents([(i, prose(i, 20)) for i in range(5_000, 5_300)])
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(2_000)], "doc_id long, quality int")
    for size in (100, 2_000):
        model = quality.fit(*quality.training_sample(docs, labels, size))
        scores = [row["score"] for row in quality.score(unseen, model).collect()]
        assert abs(np.mean(scores) - 0.9) < 0.05


def test_quality_scores_odd_texts(documents):
    model = quality.fit([("good words " * 9, 1), ("#$% &*! " * 9, 0)] * 20)
    rows = quality.score(documents(ODD), model).collect()
    assert len(rows) == len(ODD) and all(0 <= row["score"] <= 1 for row in rows)
    assert quality.score(documents([]), quality.fit([])).count() == 0


@pytest.mark.parametrize("license,notice", [(k, n) for k, texts in licenses.NOTICES.items() for n in texts])
def test_each_notice_is_retrieved_wherever_it_starts(license, notice, documents):
    rows = [(i, f"{prose(i, 40 + i)}\n{notice} {prose(i + 9, 30)}") for i in range(2)]
    found = {(r["doc_id"], r["license"]) for r in licenses.scan(documents(rows)).collect()}
    assert {(0, license), (1, license)} <= found


def test_each_notice_names_its_own_license_only(documents):
    rows = [(license, notice) for license, texts in licenses.NOTICES.items() for notice in texts]
    found = licenses.scan(documents([(i, f"{notice} {prose(i, 30)}") for i, (_, notice) in enumerate(rows)])).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(i, license) for i, (license, _) in enumerate(rows)]
    unknown = "This work is licensed under the GNU General Public License, version 1."
    assert licenses.scan(documents([(1, unknown)])).count() == 0


def test_licenses_match_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = {r["doc_id"] for r in licenses.document_licenses(spark, sf001).collect()}
    named = docs.where(r"text rlike '(?i)licensed under (the|cc)|released under the'").collect()
    assert found == {r["doc_id"] for r in named}


def test_no_license_in_odd_texts(documents):
    assert licenses.scan(documents(ODD)).count() == 0
    assert licenses.scan(documents([])).count() == 0
    assert licenses.scan(documents(ODD), {}).count() == 0


def test_fingerprints_ignore_order_and_can_be_updated(spark):
    parts = ["First part.", "Second one!", "Third?", "Second one!"]
    rows = [(" ".join(parts), " ".join(parts[::-1]), " ".join(parts[:3]), parts[3])]
    vector = fingerprints.multiset_vector
    got = spark.createDataFrame(rows, "a string, b string, c string, d string").select(
        fingerprints.fingerprint(vector(F.col("a"))).alias("a"),
        fingerprints.fingerprint(vector(F.col("b"))).alias("b"),
        fingerprints.fingerprint(fingerprints.add(vector(F.col("c")), vector(F.col("d")))).alias("added"),
        fingerprints.fingerprint(fingerprints.subtract(vector(F.col("a")), vector(F.col("d")))).alias("cut"),
        fingerprints.fingerprint(vector(F.col("c"))).alias("c")).first()
    assert got["a"] == got["b"] == got["added"] and got["cut"] == got["c"] != got["a"]


def test_likeness_estimates_shared_paragraphs(documents):
    one, other = [[prose(i * 100 + j, 5) + "." for j in range(60)] for i in (1, 2)]
    pairs = [(1, " ".join(one)), (2, " ".join(one[:30] + other[:30])), (3, " ".join(other)), (4, None)]
    vectors = documents(pairs).select("doc_id", fingerprints.multiset_vector(F.col("text")).alias("v"))
    near = {(r[0], r[1]): r[2] for r in vectors.alias("x").join(vectors.alias("y"), F.expr("x.doc_id <= y.doc_id"))
            .select("x.doc_id", "y.doc_id", fingerprints.likeness(F.col("x.v"), F.col("y.v"))).collect()}
    assert near[1, 1] == near[4, 4] == 1 and near[1, 4] == 0
    assert abs(near[1, 2] - 0.5) < 0.3 and near[1, 3] < 0.3


def test_fingerprint_of_odd_texts(documents):
    rows = documents(ODD).select("text", fingerprints.fingerprint(
        fingerprints.multiset_vector(F.col("text"))).alias("f")).collect()
    by_text = {}
    for row in rows:
        by_text.setdefault(hashlib.sha256((row["text"] or "").encode()).digest(), set()).add(row["f"])
    assert all(len(f) == 1 for f in by_text.values()) and all(len(row["f"]) == 520 for row in rows)
