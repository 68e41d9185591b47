"""A word-pair language model with interpolated modified Kneser-Ney smoothing.

Counting: tasks count the words, then the word pairs, of their own documents with numpy and
send sorted counts; each range of keys is merged in one group and written as sorted
arrays to a folder on shared storage.  A word is known by its place in the sorted word hashes, so a
pair is one 64-bit key and pairs of one first word lie together.  Ranges of pairs are cut by
expected frequency, also inside the pairs of one frequent word.

Scoring: workers map the arrays into memory and look up sorted batches of words and pairs, so
the model may be larger than a worker's memory.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pictor.llm.text import held_out, mix, text_slices, words
from pictor.session import prepare_workers, run_dir
from pictor.tables import read_table

WORD_RANGES = 64
# Expected pairs in one range of the pair table.
PAIRS_PER_RANGE = 4_000_000
# Words counted by a task before it sends its sums.
WORDS_PER_PART = 8_000_000
# The end of a text is a word; texts have no words before their first one.  No word of one or two bytes has
# its hash, and a longer one has it as rarely as any two words share theirs.
END = mix(np.array([1 << 63], np.uint64))[0]
_BLOCK = 1 << 20
COUNTS = "part long, keys binary, counts binary"


def _local(folder: str) -> str:
    """The folder as a mounted path, which mapping files into memory needs."""
    parsed = urlparse(folder)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"the model folder must be mounted on all machines, not {folder}")
    return unquote(parsed.path)


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Writes an array whole or not at all, so a repeated task does no harm."""
    path = os.path.join(folder, name)
    part = f"{path}.{os.getpid()}.part"
    with open(part, "wb") as file:
        values.tofile(file)
    os.replace(part, path)


def _map(folder: str, name: str, kind: str) -> np.ndarray:
    path = os.path.join(folder, name)
    if not os.path.exists(path) or not os.path.getsize(path):
        return np.zeros(0, kind)
    return np.memmap(path, kind, "r")


def _pack(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, which lets Spark compress sorted keys well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpack(data: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind)[:, 0]


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


class Lookup:
    """Finds keys in sorted arrays that are stored range by range."""

    def __init__(self, arrays: list[np.ndarray]):
        self.arrays = [a for a in arrays if len(a)]
        self.first = np.array([a[0] for a in self.arrays], np.uint64)
        self.offsets = np.append(0, np.cumsum([len(a) for a in self.arrays])).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key over all ranges, or -1."""
        order = np.argsort(keys)
        ordered, places = keys[order], np.full(len(keys), -1, np.int64)
        cuts = np.append(np.searchsorted(ordered, self.first), len(keys))
        for i, array in enumerate(self.arrays):
            part = ordered[cuts[i]:cuts[i + 1]]
            if len(part):
                at = np.minimum(np.searchsorted(array, part), len(array) - 1)
                places[order[cuts[i]:cuts[i + 1]]] = np.where(
                    array[at] == part, at + self.offsets[i], -1)
        return places


def _take(arrays: list[np.ndarray], offsets: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Values at places over all ranges; 0 for place -1."""
    result = np.zeros(len(places), np.int64)
    owner = np.searchsorted(offsets, places, "right") - 1
    for i in np.unique(owner[places >= 0]):
        rows = np.flatnonzero((owner == i) & (places >= 0))
        result[rows] = arrays[i][places[rows] - offsets[i]]
    return result


class Vocabulary:
    """Words of the training texts, with their counts, mapped from a model folder."""

    def __init__(self, folder: str):
        names = range(WORD_RANGES)
        self.hashes = Lookup([_map(folder, f"word-{i}", "<u8") for i in names])
        self.counts = [a for a in (_map(folder, f"word-count-{i}", "<i8") for i in names) if len(a)]
        self.size = int(self.hashes.offsets[-1])

    def count(self, ids: np.ndarray) -> np.ndarray:
        return _take(self.counts, self.hashes.offsets, ids)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, and the offsets of the texts."""
    found = words(texts)
    tokens = np.insert(found.hashes, found.offsets[1:], END)
    return tokens, found.offsets + np.arange(len(found.offsets))


def _pairs(ids: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Keys of each word with the word before it; ``size`` stands before a text."""
    before = np.append(size, ids[:-1])
    before[offsets[:-1]] = size
    return (before.astype(np.uint64) << np.uint64(32)) | ids.astype(np.uint64)


def _count(docs: DataFrame, keys_of: Callable[[], Callable[[pa.Array], np.ndarray]],
           part_of: Callable[[], Callable[[np.ndarray], np.ndarray]],
           merge: Callable[[int, np.ndarray, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Counts the keys of all texts and merges them part by part."""
    def send(keys: list[np.ndarray], part_of) -> Iterator[pa.RecordBatch]:
        unique, counts = np.unique(np.concatenate(keys), return_counts=True)
        part = part_of(unique)
        cuts = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(part))
        for low, high in zip(cuts[:-1], cuts[1:]):
            if high > low:
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([int(part[low])], pa.int64()),
                    "keys": [_pack(unique[low:high])],
                    "counts": [_pack(counts[low:high].astype("<u4"))]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, parts, waiting = keys_of(), part_of(), []
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                waiting.append(keys(texts))
                if sum(map(len, waiting)) >= WORDS_PER_PART:
                    yield from send(waiting, parts)
                    waiting = []
        if waiting:
            yield from send(waiting, parts)

    def merge_part(group: pa.Table) -> pa.Table:
        keys = np.concatenate([_unpack(x.as_py(), "<u8") for x in group["keys"]])
        counts = np.concatenate([_unpack(x.as_py(), "<u4") for x in group["counts"]])
        return merge(group["part"][0].as_py(), *_sum_by_key(keys, counts.astype(np.int64)))

    return docs.select("text").mapInArrow(count, COUNTS).groupBy("part").applyInArrow(
        merge_part, schema)


class Model(NamedTuple):
    """Where a fitted model lies, and its few global numbers."""
    folder: str
    tokens: int
    words: int
    ranges: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    continuations: int
    new_word: float


def discounts(ones: float, twos: float, threes: float, fours: float) -> tuple[float, ...]:
    """The modified Kneser-Ney discounts for counts of 0, 1, 2, and 3 or more.

    Where too few counts exist to estimate one, it is half of the count's own limit.
    """
    share = ones / (ones + 2 * twos) if ones else 0.5
    result = [0.0]
    for k, (n, more) in enumerate(((ones, twos), (twos, threes), (threes, fours)), 1):
        value = k - (k + 1) * share * more / n if n else 0.5 * k
        result.append(value if 0 < value < k else 0.5 * k)
    return tuple(result)


def fit(docs: DataFrame) -> Model:
    """Counts the words and word pairs of all texts and stores them under the shared folder.

    Null texts are empty; each text counts one end.  Only a row per range reaches the driver.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    folder = _local(run_dir(spark, "language-model"))
    os.makedirs(folder)

    def store_words(part: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        _save(folder, f"word-{part}", keys)
        _save(folder, f"word-count-{part}", counts)
        return pa.table({"part": [part], "words": [len(keys)], "tokens": [int(counts.sum())],
                         "texts": [int(counts[keys == END].sum())]})

    totals = _count(docs, lambda: lambda texts: token_hashes(texts)[0],
                    lambda: lambda keys: (keys >> np.uint64(58)).astype(np.int64),
                    store_words, "part long, words long, tokens long, texts long").agg(
        *(F.sum(c).alias(c) for c in ("words", "tokens", "texts"))).first()
    size, tokens, starts = (totals[c] or 0 for c in ("words", "tokens", "texts"))
    # Every token follows a word or a text start; the pairs of text starts come after all others.
    ranges = (tokens + starts) // PAIRS_PER_RANGE + 1

    def pair_keys() -> Callable[[pa.Array], np.ndarray]:
        vocabulary = Vocabulary(folder)

        def keys(texts: pa.Array) -> np.ndarray:
            hashes, offsets = token_hashes(texts)
            return _pairs(vocabulary.hashes.find(hashes), offsets, size)
        return keys

    def pair_range() -> Callable[[np.ndarray], np.ndarray]:
        counts = Vocabulary(folder).counts
        mass = np.append(0, np.cumsum(np.concatenate(counts))) if counts else np.zeros(1)

        def part(keys: np.ndarray) -> np.ndarray:
            first, second = (keys >> np.uint64(32)).astype(np.int64), keys & np.uint64(0xFFFFFFFF)
            inside = second.astype(float) / size
            width = np.append(np.diff(mass), starts)[first]
            return ((mass[first] + inside * width) // PAIRS_PER_RANGE).astype(np.int64)
        return part

    def store_pairs(part: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Stores a range, and passes on what it says about its first and second words."""
        _save(folder, f"pair-{part}", keys)
        _save(folder, f"pair-count-{part}", counts.astype("<u4"))
        first, second = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        rows: dict[str, list] = {"block": [], "column": [], "ids": [], "values": []}
        level = np.minimum(counts, 3)
        for column, ids, values in (
                (0, second, np.ones(len(keys), np.int64)), (1, first, counts),
                *((1 + k, first[level == k], (level == k)[level == k].astype(np.int64)) for k in (1, 2, 3))):
            ids, values = _sum_by_key(ids, values)
            for block in np.unique(ids // _BLOCK):
                own = ids // _BLOCK == block
                rows["block"].append(int(block))
                rows["column"].append(column)
                rows["ids"].append(_pack((ids[own] % _BLOCK).astype("<u4")))
                rows["values"].append(_pack(values[own].astype("<u8")))
        number = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
        return pa.table({**rows, "n": [number if i == 0 else None for i in range(len(rows["block"]))]},
                        pa.schema([("block", pa.int64()), ("column", pa.int64()), ("ids", pa.binary()),
                                   ("values", pa.binary()), ("n", pa.list_(pa.int64()))]))

    def store_facts(group: pa.Table) -> pa.Table:
        """For a block of words: distinct words before, count as first word, and its pairs
        with counts of 1, 2, and 3 or more."""
        block = group["block"][0].as_py()
        facts = np.zeros((5, _BLOCK), np.int64)
        for column, ids, values in zip(*(group[c].to_pylist() for c in ("column", "ids", "values"))):
            facts[column][_unpack(ids, "<u4")] += _unpack(values, "<u8").astype(np.int64)
        _save(folder, f"facts-{block}", np.ascontiguousarray(facts.T))
        pairs = np.sum([n for n in group["n"].to_pylist() if n] or [[0] * 4], axis=0)
        before = [int((facts[0] == k).sum()) for k in (1, 2, 3, 4)]
        return pa.table({"n": [[*map(int, pairs), *before, int(facts[0].sum()),
                                int((facts[0] >= 3).sum())]]})

    facts = _count(docs, pair_keys, pair_range, store_pairs,
                   "block long, column long, ids binary, values binary, n array<long>")
    n = np.sum([row["n"] for row in facts.groupBy("block").applyInArrow(
        store_facts, "n array<long>").collect()] or [[0] * 10], axis=0)
    by_word = discounts(*n[4:8])
    saved = by_word[1] * n[4] + by_word[2] * n[5] + by_word[3] * n[9]
    return Model(folder, tokens, size, ranges, discounts(*n[:4]), by_word, int(n[8]),
                 float(saved / n[8] / (size + 1)) if n[8] else 1.0)


class Scorer:
    """A model mapped into a worker's memory."""

    def __init__(self, model: Model):
        self.model, folder = model, model.folder
        self.vocabulary = Vocabulary(folder)
        pairs = [(_map(folder, f"pair-{i}", "<u8"), _map(folder, f"pair-count-{i}", "<u4"))
                 for i in range(model.ranges)]
        self.pairs = Lookup([keys for keys, _ in pairs])
        self.pair_counts = [counts for _, counts in pairs if len(counts)]
        self.facts = [_map(folder, f"facts-{i}", "<i8").reshape(-1, 5)
                      for i in range(model.words // _BLOCK + 1)]

    def _facts(self, ids: np.ndarray) -> np.ndarray:
        result = np.zeros((len(ids), 5), np.int64)
        for block in np.unique(ids // _BLOCK):
            rows = np.flatnonzero((ids // _BLOCK == block) & (ids >= 0))
            if len(rows) and len(self.facts[block]):
                result[rows] = self.facts[block][ids[rows] % _BLOCK]
        return result

    def chances(self, texts: pa.Array) -> np.ndarray:
        """The probability of every word and end after the word before it."""
        hashes, offsets = token_hashes(texts)
        return self._chances(self.vocabulary.hashes.find(hashes), offsets)

    def _chances(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        model = self.model
        before = np.append(model.words, ids[:-1])
        before[offsets[:-1]] = model.words
        pairs = np.where((ids >= 0) & (before >= 0), (before << 32) | ids, (1 << 63) - 1).astype(np.uint64)
        seen = _take(self.pair_counts, self.pairs.offsets, self.pairs.find(pairs))

        distinct = self._facts(ids)[:, 0]
        cut = np.array(model.word_discounts)[np.minimum(distinct, 3)]
        single = np.maximum(distinct - cut, 0) / max(model.continuations, 1) + model.new_word
        first = self._facts(before)
        freed = first[:, 2:] @ np.array(model.pair_discounts[1:])
        kept = seen - np.array(model.pair_discounts)[np.minimum(seen, 3)]
        known = first[:, 1] > 0
        return np.where(known, (kept + freed * single) / np.maximum(first[:, 1], 1), single)

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, and log10 probabilities by add-one counts and by the model."""
        model = self.model
        hashes, offsets = token_hashes(texts)
        ids = self.vocabulary.hashes.find(hashes)
        count = self.vocabulary.count(ids)
        base = np.log10((count + 1) / (model.tokens + model.words + 1))
        sums = {"n_known": count > 0, "base_score": base, "score": np.log10(self._chances(ids, offsets))}
        return {"n_tokens": np.diff(offsets)} | {
            name: np.add.reduceat(values, offsets[:-1], dtype=float) for name, values in sums.items()}


_scorers: dict[str, Scorer] = {}


def score(docs: DataFrame, model: Model, name: str = "scored") -> DataFrame:
    """Adds struct ``name`` (n_tokens, n_known, base_score, score) to every row.

    The scores are log10 probabilities of the whole text and its end; ``base_score`` is that of
    single-word counts plus one.  ``10 ** (-score / n_tokens)`` is the perplexity.  Null
    texts are empty.  All rows and other columns stay.
    """
    kind = "struct<n_tokens:bigint,n_known:bigint,base_score:double,score:double>"

    def log_probability(texts: pa.Array) -> pa.Array:
        if model.folder not in _scorers:
            _scorers.clear()
            _scorers[model.folder] = Scorer(model)
        parts = [_scorers[model.folder].score(part) for part in text_slices(texts)]
        columns = {c: np.concatenate([p[c] for p in parts] or [np.zeros(0)])
                   for c in ("n_tokens", "n_known", "base_score", "score")}
        return pa.StructArray.from_arrays(
            [pa.array(v.astype("i8") if c[0] == "n" else v) for c, v in columns.items()], list(columns))

    return docs.withColumn(name, F.arrow_udf(log_probability, kind)(F.col("text")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document with a model of six sevenths of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    apart = held_out(F.col("doc_id"), 7, 2)
    model = fit(docs.where(~apart))
    return score(docs, model).select(
        "doc_id", apart.alias("held_out"), "scored.n_tokens", "scored.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "scored.base_score", "scored.score")
