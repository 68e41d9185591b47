"""Text quality by compression: which dictionary, of good or of bad texts, fits better.

Two zstandard dictionaries are built from labelled texts.  A text compresses better with
the dictionary of the kind it resembles, so the difference of the two compressed sizes
over their sum tells the kinds apart, and a logistic curve fitted to labelled texts that
the dictionaries have not seen turns it into a probability.  There each text counts for all
texts of its label that it was drawn from, so scores follow the labels' real shares.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pictor.llm.text import hash_share, held_out
from pictor.session import prepare_workers
from pictor.tables import read_table

# About this many labelled texts of each kind are used, none longer than MAX_TRAIN_CHARS.
SAMPLE_PER_LABEL = 2_000
MAX_TRAIN_CHARS = 20_000
DICTIONARY_BYTES = 112_640
# Texts are compressed in pieces, so that long ones depend on the dictionary throughout.
PIECE_BYTES = 2_048
LEVEL = 3
GOOD_FROM = 0.3


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    slope: float
    intercept: float


_compressors: dict[int, object] = {}


def _compressor(dictionary: bytes):
    import zstandard
    key = hash(dictionary)
    if key not in _compressors:
        data = zstandard.ZstdCompressionDict(dictionary)
        data.precompute_compress(level=LEVEL)
        _compressors[key] = zstandard.ZstdCompressor(
            dict_data=data, level=LEVEL, write_content_size=False, write_dict_id=False)
    return _compressors[key]


def size_difference(text: str, good: bytes, bad: bytes) -> float:
    """From -1 to 1: how much smaller the text gets with the good texts' dictionary."""
    data = text.encode()
    sizes = [sum(len(compressor.compress(data[at:at + PIECE_BYTES]))
                 for at in range(0, len(data), PIECE_BYTES))
             for compressor in (_compressor(good), _compressor(bad))]
    return (sizes[1] - sizes[0]) / max(sum(sizes), 1)


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or plain content where there is too little text to train on."""
    import zstandard
    samples = [data[at:at + PIECE_BYTES] for data in map(str.encode, texts)
               for at in range(0, len(data), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"\n" * 8


def _fit_curve(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve, by Newton's method with a slight pull to 0."""
    weights = weights / weights.mean()
    scale = x.std() or 1.0
    design, w = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (weights * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        w = w - np.linalg.solve(hessian, design.T @ (weights * (p - y)) + 1e-2 * w)
    return float(w[0] / scale), float(w[1])


def fit(samples: list[tuple[str, int]], weights: dict[int, float] | None = None) -> QualityModel:
    """Builds dictionaries from one half of the (text, label) pairs and the curve from the other.

    ``weights`` says how many texts a sample of each label stands for; without it, all count the same.
    """
    samples = sorted(samples)
    seen, fresh = samples[::2], samples[1::2]
    good, bad = (_dictionary([text for text, y in seen if y == label]) for label in (1, 0))
    if not fresh:
        return QualityModel(good, bad, 0.0, 0.0)
    x = np.array([size_difference(text, good, bad) for text, _ in fresh])
    labels = [y for _, y in fresh]
    weight = np.array([(weights or {}).get(y, 1.0) for y in labels])
    return QualityModel(good, bad, *_fit_curve(x, np.array(labels, float), weight))


def training_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE_PER_LABEL
                    ) -> tuple[list[tuple[str, int]], dict[int, float]]:
    """About ``size`` texts of each label, and how many texts one of each label stands for.

    They are drawn by a hash of the id and so repeatable.  The drawn labels number about twice
    ``size``, so they are broadcast and no text is shuffled.
    """
    usable = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    counts = {row["quality"]: row["count"] for row in usable.groupBy("quality").count().collect()}
    weights = {label: max(1.0, counts.get(label, 0) / size) for label in (0, 1)}
    share = F.when(F.col("quality") == 1, 1 / weights[1]).otherwise(1 / weights[0])
    drawn = F.broadcast(usable.where(hash_share(F.col("doc_id")) <= share))
    texts = docs.where(F.length("text").between(1, MAX_TRAIN_CHARS)).select("doc_id", "text")
    return [(row["text"], row["quality"]) for row in texts.join(drawn, "doc_id").collect()], weights


def score(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Adds ``name``, the probability (0 to 1) that a text is good, to every row.

    Null and empty texts get the curve's value for equal sizes.  All rows and columns stay;
    an earlier column of that name is replaced.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        x = np.array([size_difference(text.as_py() or "", model.good, model.bad)
                      for text in texts], float)
        return pa.array(1 / (1 + np.exp(-np.clip(model.slope * x + model.intercept, -30, 30))))

    return docs.withColumn(name, probability(F.col("text")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document, learning from the labels of four fifths of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    apart = held_out(F.col("doc_id"), 5, 0)
    model = fit(*training_sample(docs.where(~apart), labels.where(~apart)))
    return score(docs, model).select(
        "doc_id", apart.alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
