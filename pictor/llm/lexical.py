"""Exact ranked word search of many items over all documents, by hashed max-sketches.

A document's sketch has a fixed number of places.  Each word's impact (how much the document is about it)
is folded into the place its hash names, which keeps the largest.  Looking up an item's words in the
sketch therefore gives an upper bound of the document's score.  One matrix product gives the bounds of
many documents for all items at once.

Each task keeps the best documents it has seen for each item.  It scores documents exactly, those with
the highest bounds first, until no other bound reaches the item's last kept score.  The tasks' best are
then ranked together.  Nothing but the items and their words' counts passes through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pictor.llm.text import NOT_ALPHANUMERIC, text_slices, words
from pictor.session import materialize, prepare_workers
from pictor.tables import read_table

TOP = 10
# Items searched for in one pass over the documents.
ITEMS_PER_PASS = 4_096
SKETCH_PLACES = 2_048
# Documents scored exactly for each item before the bounds are looked at again.
_ROUND = 8
_NO_ID = np.iinfo(np.int64).max


class Items(NamedTuple):
    """The distinct words of the items at hand: ``terms`` are sorted hashes, ``owner`` and ``term``
    list which item holds which of them."""
    count: int
    terms: np.ndarray
    owner: np.ndarray
    term: np.ndarray


class Corpus(NamedTuple):
    """Documents with words, all their words, and each term's weight."""
    documents: int
    words: int
    weights: np.ndarray


def read_items(texts: list[str | None]) -> Items:
    found = words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
    terms, term = np.unique(found.hashes, return_inverse=True)
    pairs = np.unique(np.repeat(np.arange(len(texts)), np.diff(found.offsets)) * max(len(terms), 1) + term)
    return Items(len(texts), terms, pairs // max(len(terms), 1), pairs % max(len(terms), 1))


def matches(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words in each text; text * len(terms) + term for each that occurs, ascending; its occurrences."""
    found = words(texts, NOT_ALPHANUMERIC)
    count = np.diff(found.offsets)
    at = np.minimum(np.searchsorted(terms, found.hashes), len(terms) - 1)
    known = terms[at] == found.hashes
    text = np.repeat(np.arange(len(texts)), count)[known]
    keys, times = np.unique(text * len(terms) + at[known], return_counts=True)
    return count, keys, times


def _corpus(docs: DataFrame, items: Items) -> Corpus:
    """Counts over all documents."""
    terms = items.terms

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Two more places than terms: documents with words, and words.
        totals = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                number, keys, _ = matches(texts, terms)
                totals[:-2] += np.bincount(keys % len(terms), minlength=len(terms))
                totals[-2:] += (number > 0).sum(), number.sum()
        yield pa.record_batch({"at": np.arange(len(totals)), "n": totals})

    totals = np.zeros(len(terms) + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(
            F.sum("n").alias("n")).collect():
        totals[row["at"]] = row["n"]
    n, total = int(totals[-2]), int(totals[-1])
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in totals[:-2].tolist()]
    return Corpus(n, total, np.array(weights, np.int64))


class Search:
    """The best documents for each item among those seen so far."""

    def __init__(self, items: Items, corpus: Corpus, top: int) -> None:
        self.items, self.corpus, self.top = items, corpus, top
        self.place = (items.terms % np.uint64(SKETCH_PLACES)).astype(np.int64)
        self.lookup = np.zeros((SKETCH_PLACES, items.count))
        np.add.at(self.lookup, (self.place[items.term], items.owner), corpus.weights[items.term])
        self.first = np.searchsorted(items.owner, np.arange(items.count + 1))
        self.owner = self.doc = self.score = np.zeros(0, np.int64)
        self.needed = np.ones(items.count)
        self.scored = 0

    def look_through(self, ids: np.ndarray, texts: pa.Array) -> None:
        """Takes in further documents."""
        width = len(self.items.terms)
        count, keys, times = matches(texts, self.items.terms)
        text, term = keys // width, keys % width
        length = 100 - 90 + 90 * count * self.corpus.documents // max(self.corpus.words, 1)
        impact = 1_000_000_000 * times // (1000 * times + 8 * length[text])
        sketches = np.zeros((len(texts), SKETCH_PLACES))
        np.maximum.at(sketches, (text, self.place[term]), impact)
        # All sums are whole numbers below 2^53, so they are exact.
        bounds = sketches @ self.lookup
        while True:
            item = np.flatnonzero((bounds >= self.needed).any(axis=0))
            if not len(item):
                return
            best = np.argpartition(-bounds[:, item], min(_ROUND, len(texts)) - 1, axis=0)[:_ROUND]
            pairs = best.reshape(-1), np.tile(item, len(best))
            reached = bounds[pairs] >= self.needed[pairs[1]]
            document, item = (side[reached] for side in pairs)
            bounds[document, item] = -1
            self._keep(item, ids[document], self._exact(document, item, keys, impact))

    def _exact(self, document: np.ndarray, item: np.ndarray, keys: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """The scores of pairs of a document and an item."""
        self.scored += len(item)
        number = self.first[item + 1] - self.first[item]
        pair = np.repeat(np.arange(len(item)), number)
        term = self.items.term[self.first[item][pair] + np.arange(len(pair))
                               - np.repeat(np.cumsum(number) - number, number)]
        key = document[pair] * len(self.items.terms) + term
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        scores = np.zeros(len(item), np.int64)
        np.add.at(scores, pair, np.where(keys[at] == key, impact[at], 0) * self.corpus.weights[term])
        return scores

    def _keep(self, item: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores > 0
        owner, doc, score = (np.append(old, new[good]) for old, new in (
            (self.owner, item), (self.doc, ids), (self.score, scores)))
        order = np.lexsort((doc, -score, owner))
        owner, doc, score = owner[order], doc[order], score[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        kept = rank < self.top
        self.owner, self.doc, self.score = owner[kept], doc[kept], score[kept]
        last = rank == self.top - 1
        # An equal score still counts, as it may belong to a smaller id.
        self.needed[owner[last]] = score[last]

    def result(self) -> pa.RecordBatch:
        return pa.record_batch({"item": self.owner, "score": self.score,
                                "doc_id": pa.array(self.doc, mask=self.doc == _NO_ID)})


def _search(docs: DataFrame, texts: list[str | None], top: int) -> DataFrame:
    """The best documents of each task for each item."""
    items = read_items(texts)
    schema = "item long, score long, doc_id long"
    if not len(items.terms):
        return docs.sparkSession.createDataFrame([], schema)
    shared = docs.sparkSession.sparkContext.broadcast((items, _corpus(docs, items)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Search(*shared.value, top)
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            seen = 0
            for part in text_slices(batch.column(1)):
                best.look_through(ids[seen:seen + len(part)], part)
                seen += len(part)
        yield best.result()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)


def top_documents(docs: DataFrame, items: DataFrame, top: int = TOP,
                  items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): the best documents for each item, with a score above 0.

    Words are runs of letters and digits (all characters beyond ASCII count as such), with A-Z in
    lower case.  Rare words weigh more, and long documents score less.  Equal scores rank by ``doc_id``,
    a null one last.  Rows of items equal in ``item_id`` and ``text`` count as one item, rows
    of documents each count.  Null and wordless texts find nothing and are never found.

    The documents are read twice for every ``items_per_pass`` items.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    rows = items.select("item_id", "text").distinct().toLocalIterator()
    found = []
    while block := list(islice(rows, items_per_pass)):
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(block)],
                                      f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = _search(docs, [row["text"] for row in block], top).join(names, "item")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found.append(materialize(best.withColumn("rank", F.row_number().over(order)).where(
            F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"), "lexical"))
    if not found:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.unionByName, found)


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return top_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
