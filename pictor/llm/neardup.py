"""Near-duplicate documents by weighted MinHash and exact multiset overlap.

A text is a multiset of five-word shingles.  Its signature comes from Poisson processes, as in
BagMinHash: each further occurrence of a shingle has a process of its own, every point of a
process falls on one of the signature's places, and each place keeps its earliest point.  Two
texts agree in a place with a probability equal to their weighted Jaccard similarity.

Texts that agree in a whole band of places share a bucket.  First each text is verified against
one text of each of its buckets, so a group of many copies costs few comparisons.  Then
only members of a bucket that are still apart are compared with one another, in bounded
chunks by a finer signature and exactly where the signatures are close, closest pairs first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pictor.llm.keyfilter import possibly_in
from pictor.llm.text import NOT_ALPHANUMERIC, mix, shingles, text_slices, words
from pictor.operators.components import connected_components
from pictor.session import materialize, prepare_workers
from pictor.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# At a similarity of 0.8, 20 bands of 6 places miss a pair once in 400.
BANDS = 20
BAND_PLACES = 6
PLACES = BANDS * BAND_PLACES
# Signatures of similar texts agree in fewer places than this once in 20,000.
MIN_AGREEMENT = 0.65
# Texts still apart get a finer signature, which tells 0.8 from 0.76 except once in 1,000.
FINE_PLACES = 1_024
MIN_FINE_AGREEMENT = 0.76
CHUNK = 512
_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(texts: pa.Array, places: int = PLACES) -> np.ndarray:
    """One row of earliest points for each text; infinite where a text has no word."""
    found, offsets = shingles(words(texts, NOT_ALPHANUMERIC), SHINGLE_WORDS)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    # 40 bits of a shingle's hash tell apart the shingles of one text.
    element, count = np.unique((text << np.uint64(40)) | (found >> np.uint64(24)),
                               return_counts=True)
    owner = np.repeat(element >> np.uint64(40), count).astype(np.int64)
    occurrence = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    seed = mix(np.repeat(element << np.uint64(24), count) + occurrence.astype(np.uint64))
    time = np.zeros(len(owner))
    earliest = np.full((len(texts), places), np.inf)
    flat = earliest.reshape(-1)
    while len(owner):
        seed = mix(seed + _STEP)
        time = time - np.log(((seed >> np.uint64(24)).astype(float) + 0.5) / 2.0 ** 40)
        place = (seed & np.uint64(0xFFFFFF)).astype(np.int64) % places
        np.minimum.at(flat, owner * places + place, time)
        going = time < earliest.max(axis=1)[owner]
        owner, seed, time = owner[going], seed[going], time[going]
    return earliest


def band_keys(earliest: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each row."""
    places = np.ascontiguousarray(earliest).view(np.uint64).reshape(len(earliest), BANDS, BAND_PLACES)
    keys = np.zeros((len(earliest), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for j in range(BAND_PLACES):
        keys = mix(keys * _STEP + places[:, :, j])
    return keys.view(np.int64)


def _signature(texts: pa.Array) -> pa.Array:
    parts = [signatures(part) for part in text_slices(texts)]
    earliest = np.concatenate(parts) if parts else np.zeros((0, PLACES))
    bands = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * BANDS,
                                     pa.array(band_keys(earliest).reshape(-1)))
    return pa.StructArray.from_arrays([bands, _short(earliest)], ["bands", "signature"])


def _short(earliest: np.ndarray) -> pa.Array:
    """Two bytes for each place, enough to see whether two places agree."""
    short = (mix(np.ascontiguousarray(earliest).view(np.uint64)) >> np.uint64(48)).astype("<u2")
    return pa.array([row.tobytes() for row in short], pa.binary())


def _fine_signature(texts: pa.Array) -> pa.Array:
    return pa.chunked_array([_short(signatures(part, FINE_PLACES)) for part in text_slices(texts)],
                            pa.binary()).combine_chunks()


def overlap(one: np.ndarray, other: np.ndarray) -> float:
    """The Jaccard similarity of two multisets of hashes."""
    (a, na), (b, nb) = (np.unique(x, return_counts=True) for x in (one, other))
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.minimum(na[i], nb[j]).sum()
    return float(shared / max(len(one) + len(other) - shared, 1))


def similarity(texts: pa.Array, others: pa.Array) -> pa.Array:
    """The exact similarity of two texts' shingle multisets."""
    result: list[float] = []
    for part in text_slices(texts):
        pair = part, others.slice(len(result), len(part))
        (a, at), (b, bt) = (shingles(words(x, NOT_ALPHANUMERIC), SHINGLE_WORDS) for x in pair)
        result += [overlap(a[at[i]:at[i + 1]], b[bt[i]:bt[i + 1]]) for i in range(len(part))]
    return pa.array(result, pa.float64())


def _close_pairs(chunks: pa.Array, bands: pa.Array, closest: pa.Array) -> pa.Array:
    """Pairs of different groups in a chunk whose signatures agree in enough places.

    Texts that share several bands are paired in the first one only.  ``closest`` asks for one
    pair of each text at most.
    """
    result = []
    for chunk, band, one in zip(chunks, bands.to_pylist(), closest.to_pylist()):
        rows = chunk.values
        ids, roots = (np.asarray(rows.field(name)) for name in ("id", "root"))
        places = np.frombuffer(b"".join(rows.field("signature").to_pylist()), "<u2")
        places = places.reshape(len(rows), PLACES)
        agree = np.zeros((len(rows), len(rows)), np.uint8)
        for column in places.T:
            agree += column[:, None] == column
        close = (agree >= MIN_AGREEMENT * PLACES) & (roots[:, None] != roots) & (ids[:, None] < ids)
        fine = np.frombuffer(b"".join(rows.field("fine").to_pylist()), "<u2")
        fine, found = fine.reshape(len(rows), FINE_PLACES), []
        banded = places.reshape(len(rows), BANDS, BAND_PLACES)
        for i in np.flatnonzero(close.any(axis=1)):
            others = np.flatnonzero(close[i])
            others = others[(banded[others] == banded[i]).all(axis=2).argmax(axis=1) == band]
            share = (fine[others] == fine[i]).mean(axis=1)
            order = np.argsort(-share, kind="stable")[:1 if one else None]
            found += [{"a": int(ids[i]), "b": int(ids[others[n]]), "share": float(share[n])}
                      for n in order if share[n] >= MIN_FINE_AGREEMENT]
        result.append(found)
    return pa.array(result, pa.list_(pa.struct(
        [("a", pa.int64()), ("b", pa.int64()), ("share", pa.float64())])))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    a, b = (texts.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    both = pairs.join(a, "a").join(b, "b")
    return materialize(both.where(F.arrow_udf(similarity, "double")("text_a", "text_b") >= MIN_SIMILARITY)
                       .select("a", "b"), "neardup")


def _roots(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs with the roots of both texts; a text outside all groups is its own root."""
    for side in "ab":
        pairs = pairs.join(groups.select(F.col("id").alias(side), F.col("root").alias(f"root_{side}")),
                           side, "left").withColumn(f"root_{side}", F.coalesce(f"root_{side}", side))
    return pairs


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after further links, which are followed from root to root only."""
    roots = connected_components(_roots(links, groups).select(
        F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    moved = groups.join(roots.select(F.col("id").alias("root"), F.col("root").alias("new")), "root", "left")
    return materialize(moved.select("id", F.coalesce("new", "root").alias("root")).unionByName(
        roots.join(groups, "id", "left_anti")), "neardup")


def text_key(text: Column) -> Column:
    """The text's 64-bit hash; null if it has no letter or digit, as nothing is like it."""
    return F.when(text.rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"), F.xxhash64(text))


def _apart(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the buckets that hold several groups, with their roots."""
    placed = shared.join(groups, "id", "left").withColumn("root", F.coalesce("root", "id"))
    return placed.join(placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                       .where("low < high").select("band"), "band")


def _close(shared: DataFrame, groups: DataFrame, signs: DataFrame, closest: bool) -> DataFrame:
    """Close pairs (a, b, share) of texts that share a bucket but no group, chunk by chunk."""
    pairs = F.arrow_udf(_close_pairs, "array<struct<a:bigint,b:bigint,share:double>>")
    chunked = _apart(shared, groups).join(signs, "id").withColumn(
        "chunks", F.ceil(F.col("n") / CHUNK)).withColumn(
        "chunk", F.pmod(F.xxhash64("id"), "chunks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    return chunked.groupBy("at", "band", F.least("chunk", "other").alias("x"),
                           F.greatest("chunk", "other").alias("y")).agg(
        F.collect_list(F.struct("id", "root", "signature", "fine")).alias("rows")).select(
        F.inline(pairs("rows", "at", F.lit(closest)))).distinct()


def similar_texts(docs: DataFrame) -> DataFrame:
    """Rows (id, root) for texts with a near duplicate, by ``text_key``."""
    prepare_workers(docs.sparkSession)
    signature = F.arrow_udf(_signature, "struct<bands:array<bigint>,signature:binary>")
    keyed = docs.select(text_key(F.col("text")).alias("id"), "text").where("id IS NOT NULL")
    signed = materialize(keyed.select("id", signature("text").alias("s")).groupBy("id").agg(
        F.first("s").alias("s")).select("id", "s.*"), "neardup")
    members = signed.select("id", F.posexplode("bands").alias("at", "band"))
    # The text whose id comes first after a change of bits by the band stands for the bucket.
    buckets = members.groupBy("band").agg(
        F.min(F.col("id").bitwiseXOR(F.col("band"))).alias("first"), F.count("*").alias("n")
    ).where("n > 1").withColumn("b", F.col("first").bitwiseXOR(F.col("band")))
    shared = materialize(members.join(buckets, "band").select("at", "band", "n", "id", "b"), "neardup")
    pairs = shared.where("id != b").select(F.col("id").alias("a"), "b").distinct()
    meeting = shared.select("id").distinct()
    texts = materialize(keyed.where(possibly_in(meeting, "id")(F.col("id"))).join(meeting, "id", "left_semi")
                        .groupBy("id").agg(F.first("text").alias("text")), "neardup")
    groups = connected_components(_verified(pairs, texts))

    fine = F.arrow_udf(_fine_signature, "binary")("text").alias("fine")
    still = _apart(shared, groups).select("id").distinct()
    signs = materialize(texts.join(still, "id", "left_semi").select("id", fine).join(
        signed.select("id", "signature"), "id"), "neardup")
    # Each text's closest pair comes first: it joins most groups, which leaves few pairs to verify.
    best = F.max(F.struct("share", "a", "b")).alias("best")
    closest = materialize(_close(shared, groups, signs, closest=True).select(
        "*", F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(best).select(
        "best.a", "best.b").distinct(), "neardup")
    groups = _merged(groups, _verified(closest, texts))
    rest = _close(shared, groups, signs, closest=False).join(closest, ["a", "b"], "left_anti")
    return _merged(groups, _verified(rest.select("a", "b"), texts))


def _classes(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows (doc_id, text_key, class_key), one for each document."""
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"))
    return keyed.join(groups.withColumnRenamed("id", "text_key"), "text_key", "left").select(
        "doc_id", "text_key", F.coalesce("root", "text_key").alias("class_key"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text_key, class_key, class_id), one for each document.

    Documents whose five-word shingles overlap by 0.8 or more, directly or through others, form a
    class, named by its smallest ``doc_id``.  Case and punctuation do not count.  Texts
    without a letter or digit, null ones too, stay alone (their keys are null).  Repeated rows share
    a class and each get their row.
    """
    placed = _classes(docs, similar_texts(docs))
    names = placed.where("class_key IS NOT NULL").groupBy("class_key").agg(
        F.min("doc_id").alias("class_id"))
    return placed.join(names, "class_key", "left").select(
        "doc_id", "text_key", "class_key",
        F.when(F.col("class_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
        .alias("class_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each class: that with the smallest ``doc_id``, a null one last.

    Only texts that may share their class with another document are shuffled.  Other columns stay as
    they are, whatever their names.
    """
    groups = similar_texts(docs)
    placed = materialize(_classes(docs, groups).where("class_key IS NOT NULL"), "neardup")
    kept = placed.groupBy("class_key").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")).select(
        F.col("first.text_key").alias("key"), F.col("first.doc_id").alias("id"))
    copied = placed.groupBy("text_key").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(copied.select(F.col("text_key").alias("key")).unionByName(
        groups.select(F.col("id").alias("key"))), "neardup")
    row = docs.select(F.struct("*").alias("row"), text_key(F.col("text")).alias("key"))
    marked = row.withColumn("shared", possibly_in(shared, "key")(F.col("key")))
    chosen = marked.where("shared").join(kept, "key").where(F.col("row.doc_id").eqNullSafe(F.col("id")))
    return chosen.dropDuplicates(["key"]).select("row.*").unionByName(marked.where("NOT shared").select("row.*"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the class of near duplicates that it belongs to."""
    return near_duplicate_classes(read_table(spark, folder, "documents")).select("doc_id", "class_id")
