"""Language identification: the language family first, then the language within it.

Texts become frequencies of letter trigrams.  Linear support vector machines, one for each
pair of families and one for each pair of languages of a family, vote on them.  They are fitted on the
driver to a bounded, documented sample of labelled documents and applied to whole texts.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pictor.llm.text import hash_share, held_out, text_slices, utf8
from pictor.session import prepare_workers
from pictor.tables import read_table

UNDETERMINED = "und"
# About this many training texts are taken per language, none longer than MAX_TRAIN_CHARS.
SAMPLE_PER_LANGUAGE = 600
MAX_TRAIN_CHARS = 20_000
# The machines weigh this many of the most frequent trigrams.
FEATURES = 4_096

# ISO 639-1 codes by family; any other language forms a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

# Letters a-z (either case) are 1-26, parts of other characters 27-31, the rest is 0.
_LETTERS = np.zeros(256, np.int32)
_LETTERS[65:91] = _LETTERS[97:123] = np.arange(1, 27)
_LETTERS[128:] = 27 + (np.arange(128, 256) & 31) % 5
_TRIGRAMS = 32 ** 3


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes), language)


class Machine(NamedTuple):
    """Separates ``one`` (positive side) from ``other``; both are families or languages."""
    one: str
    other: str


class LanguageModel(NamedTuple):
    languages: list[str]
    machines: list[Machine]
    weights: np.ndarray  # trigrams x machines
    bias: np.ndarray


def _trigrams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The trigram at each byte; 0 (no letters) where it would run over its text's end."""
    codes = _LETTERS[np.append(data, np.zeros(2, np.uint8))]
    grams = (codes[:-2] * 32 + codes[1:-1]) * 32 + codes[2:]
    for back in (1, 2):
        grams[(ends - back)[ends - back >= starts]] = 0
    return grams


def margins(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Each machine's margin for each text."""
    result, last = np.zeros((len(texts), len(model.machines))), 0
    for part in text_slices(texts):
        data, offsets = utf8(part)
        first, last, starts, ends = last, last + len(part), offsets[:-1], offsets[1:]
        grams = _trigrams(data, starts, ends)
        for j in range(len(model.machines)):
            sums = np.append(0.0, np.cumsum(model.weights[grams, j], dtype=np.float64))
            result[first:last, j] = sums[ends] - sums[starts]
        seen = np.append(0, np.cumsum(grams > 0))
        result[first:last] /= np.maximum(seen[ends] - seen[starts], 1)[:, None]
    return result + model.bias


def _vote(names: list[str], machines: list[Machine], margin: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray]:
    """The name with most won duels (margins break ties) and its least confident duel."""
    votes, least = np.zeros((len(margin), len(names))), np.ones((len(margin), len(names)))
    for j, machine in enumerate(machines):
        if machine.one in names and machine.other in names:
            sure = 1 / (1 + np.exp(-2 * np.clip(margin[:, j], -20, 20)))
            for name, p in ((machine.one, sure), (machine.other, 1 - sure)):
                k = names.index(name)
                votes[:, k] += (p > 0.5) + 1e-3 * p
                least[:, k] = np.minimum(least[:, k], p)
    best = votes.argmax(axis=1)
    return best, least[np.arange(len(margin)), best]


def predict(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Language and confidence (0 to 1) of each text; ``und`` and 0 without any letter."""
    margin = margins(texts, model)
    families = sorted({family_of(x) for x in model.languages})
    family, sure = _vote(families, model.machines, margin)
    names, score = np.empty(len(texts), object), np.zeros(len(texts))
    for k, name in enumerate(families):
        rows = np.flatnonzero(family == k)
        own = [x for x in model.languages if family_of(x) == name]
        best, inner = _vote(own, model.machines, margin[rows])
        names[rows], score[rows] = np.array(own, object)[best], np.minimum(sure[rows], inner)
    data, offsets = utf8(texts)
    plain = np.append(0, np.cumsum((_LETTERS[data] > 0) & (data < 128)))
    for i in np.flatnonzero(plain[offsets[1:]] == plain[offsets[:-1]]):
        if not any(map(str.isalpha, texts[int(i)].as_py() or "")):
            names[i], score[i] = UNDETERMINED, 0.0
    return list(names), score


def _frequencies(text: str) -> np.ndarray:
    """The share of each trigram among those with a letter."""
    data = np.frombuffer(text.encode(), np.uint8)
    grams = _trigrams(data, np.array([0]), np.array([len(data)]))
    grams = grams[grams > 0]
    return (np.bincount(grams, minlength=_TRIGRAMS) / max(len(grams), 1)).astype(np.float32)


def _fit_machine(x: np.ndarray, y: np.ndarray, steps: int = 150) -> tuple[np.ndarray, float]:
    """A linear machine under squared hinge loss, by accelerated gradient descent."""
    scale = 1 / np.sqrt((x ** 2).sum(axis=1).mean() + 1e-12)
    x = np.hstack([x * np.float32(scale), np.ones((len(x), 1), np.float32)])
    weight = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    w = last = np.zeros(x.shape[1])
    for step in range(steps):
        ahead = w + (w - last) * step / (step + 3)
        slack = np.maximum(0, 1 - y * (x @ ahead.astype(np.float32)))
        gradient = (-2 * weight * y * slack).astype(np.float32) @ x + 1e-4 * ahead
        last, w = w, ahead - 0.2 * gradient
    return w[:-1] * scale, float(w[-1])


def fit(samples: list[tuple[str, str]]) -> LanguageModel:
    """Fits all machines to (text, language) pairs."""
    samples = sorted(samples)
    total = sum((_frequencies(text) for text, _ in samples), np.zeros(_TRIGRAMS, np.float32))
    used = np.sort(np.argsort(-total, kind="stable")[:FEATURES])
    frequencies = np.array([_frequencies(text)[used] for text, _ in samples])
    languages = sorted({language for _, language in samples})
    labels = np.array([language for _, language in samples], object)
    groups = np.array([family_of(x) for x in labels], object)
    duels = [(groups, pair) for pair in combinations(sorted(set(groups)), 2)]
    duels += [(labels, pair) for pair in combinations(languages, 2)
              if family_of(pair[0]) == family_of(pair[1])]
    weights, bias = np.zeros((_TRIGRAMS, len(duels)), np.float32), np.zeros(len(duels))
    for j, (names, (one, other)) in enumerate(duels):
        rows = np.flatnonzero((names == one) | (names == other))
        weights[used, j], bias[j] = _fit_machine(
            frequencies[rows], np.where(names[rows] == one, 1.0, -1.0))
    return LanguageModel(languages, [Machine(*pair) for _, pair in duels], weights, bias)


def training_sample(docs: DataFrame, size: int = SAMPLE_PER_LANGUAGE) -> list[tuple[str, str]]:
    """About ``size`` texts of each language, drawn by a hash of the id and so repeatable.

    The counts are broadcast: they have one row per language.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.length("text").between(1, MAX_TRAIN_CHARS))
    counts = usable.groupBy("lang").count().withColumnRenamed("count", "rows")
    drawn = usable.select("doc_id", "text", "lang").join(F.broadcast(counts), "lang").where(
        hash_share(F.col("doc_id")) < F.lit(float(size)) / F.col("rows"))
    return [(row["text"], row["lang"]) for row in drawn.select("text", "lang").collect()]


def identify(docs: DataFrame, model: LanguageModel, name: str = "language") -> DataFrame:
    """Adds struct ``name`` (lang, score) to every row.

    Null texts and texts without a letter get ``und`` and 0.  All rows and columns stay;
    an earlier column of that name is replaced.  A model fitted to no text answers ``und``.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("struct<lang:string,score:double>")
    def language(texts: pa.Array) -> pa.Array:
        if model.languages:
            names, scores = predict(texts, model)
        else:
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return docs.withColumn(name, language(F.col("text")))


def in_test_set(doc_id: Column) -> Column:
    return held_out(doc_id, 4, 2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts each document's language, learning from three quarters of the documents."""
    docs = read_table(spark, folder, "documents")
    model = fit(training_sample(docs.where(~in_test_set(F.col("doc_id")))))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", in_test_set(F.col("doc_id")).alias("held_out"),
        F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
