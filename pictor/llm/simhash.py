"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint's bit is set when more than half of the text's shingles have it set in their
hash, so texts with mostly the same shingles differ in few bits.  Fingerprints that
differ in at most four bits are linked, and linked documents form components.

Multi-index hashing finds the links without comparing all fingerprints: of four differing bits,
at most two lie in one half of the fingerprint.  Every half is entered under all values
within one bit of it, so two such halves always meet under a common value.  What meets there
is verified by its whole distance.

Where thousands meet, comparing them with one another would cost too much.  They are entered under
all whole fingerprints within two bits instead.  Two that meet there differ in at most four bits,
and two that differ in at most four always meet, so each needs a link to the first one only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pictor.llm.text import utf8
from pictor.operators.components import connected_components
from pictor.session import materialize, prepare_workers
from pictor.tables import read_table

SHINGLE_WORDS = 4
HASH_SEED = 42
MAX_DISTANCE = 4
# Up to so many fingerprints that meet under one value are compared with one another.
MAX_GROUP = 4_096
# Bytes of a text, and shingles, that are worked on at a time.
_PIECE = 1 << 20


def _bit_counts(words: list[bytes]) -> tuple[int, np.ndarray]:
    """The number of shingles in a run of words, and in how many of them each bit is set."""
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = len(words) - SHINGLE_WORDS + 1
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
         for a, b in zip(starts[:last].tolist(), ends[SHINGLE_WORDS - 1:].tolist())),
        np.uint64, last)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return last, bits.sum(axis=0, dtype=np.int64)


def fingerprint(text: bytes) -> int:
    """The 64-bit fingerprint of a UTF-8 text, with A-Z in lower case; 0 without words.

    Shingles count as often as they occur.  A text of fewer than four words is one shingle.
    """
    total, counts, words, cut = 0, np.zeros(64, np.int64), [], b""
    for at in range(0, len(text), _PIECE):
        piece = cut + text[at:at + _PIECE].lower()
        words += piece.split()
        # A word may go on in the next piece.
        open_end = at + _PIECE < len(text) and not piece[-1:].isspace()
        cut = words.pop() if open_end else b""
        if len(words) >= SHINGLE_WORDS:
            number, found = _bit_counts(words)
            total, counts, words = total + number, counts + found, words[1 - SHINGLE_WORDS:]
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED) if words else 0
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def _fingerprints(texts: pa.Array) -> pa.Array:
    data, offsets = utf8(texts)
    found = [fingerprint(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
    return pa.array(np.array(found, np.uint64).view(np.int64))


def _dealt(table: DataFrame, rows: int) -> DataFrame:
    """A stored table over tasks of so many rows each, before it is multiplied."""
    return table.repartition(1 + table.count() // rows)


def _half_entries(prints: DataFrame) -> DataFrame:
    """Each fingerprint with every value within one bit of either half; upper halves have bit 32 set."""
    near = prints.select("print", F.explode(F.expr(
        "concat(array(0L), transform(sequence(0, 31), i -> shiftleft(1L, i)))")).alias("flip"))
    halves = F.expr("array(print & 4294967295L, shiftrightunsigned(print, 32) | 4294967296L)")
    return near.select("print", "flip", F.explode(halves).alias("half")).select(
        "print", F.col("half").bitwiseXOR(F.col("flip")).alias("entry"))


def _spanning_links(groups: pa.Array) -> pa.Array:
    """For each group of fingerprints, as few links within ``MAX_DISTANCE`` bits as join all that such
    links join."""
    result = []
    for group in groups:
        left, found = group.values.to_numpy(), []
        while len(left):
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                one = reached.pop()
                near = np.bitwise_count((left ^ one).view(np.uint64)) <= MAX_DISTANCE
                found += [{"a": int(one), "b": int(other)} for other in left[near]]
                reached += list(left[near])
                left = left[~near]
        result.append(found)
    return pa.array(result, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def _links_in_crowds(members: DataFrame) -> DataFrame:
    """Links (a, b) that join all members within four bits, found through whole values within two.

    At most 2,081 fingerprints lie within two bits of a value, so no group is larger.
    """
    bits = _dealt(members, 2_000).select("print", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("i")).select(
        "print", "i", F.explode(F.sequence(F.col("i"), F.lit(63))).alias("j"))
    met = bits.select("print", F.expr("print ^ (shiftleft(1L, i) | shiftleft(1L, j))").alias("value"))
    return met.select(F.min("print").over(Window.partitionBy("value")).alias("a"),
                      F.col("print").alias("b")).where("a < b")


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between the distinct fingerprints ``print``, a stored table.

    Every link joins two within ``MAX_DISTANCE`` bits, and all that such links could join are
    joined, directly or through others.
    """
    met = materialize(_half_entries(_dealt(prints, 50_000)).withColumn(
        "n", F.count("*").over(Window.partitionBy("entry"))).where("n > 1"), "simhash")
    spanning = F.arrow_udf(_spanning_links, "array<struct<a:bigint,b:bigint>>")
    grouped = met.where(F.col("n") <= MAX_GROUP).groupBy("entry").agg(F.collect_list("print").alias("group"))
    crowded = materialize(met.where(F.col("n") > MAX_GROUP).select("print").distinct(), "simhash")
    return grouped.select(F.inline(spanning("group"))).unionByName(_links_in_crowds(crowded)).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def components(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id), one for each document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links, the document's own
    included.  Null and empty texts have fingerprint 0 and are linked like others.  Repeated
    rows each get their row.  A null ``doc_id`` never names a component, unless all its ids are null.
    """
    prepare_workers(docs.sparkSession)
    marked = materialize(docs.select("doc_id", F.arrow_udf(_fingerprints, "long")("text").alias("print")),
                         "simhash")
    prints = materialize(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash")
    joined = connected_components(links(prints.select("print")))
    rooted = prints.join(joined.withColumnRenamed("id", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select("print", "component_id")
    return marked.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the component of near duplicates that it belongs to."""
    return components(read_table(spark, folder, "documents"))
