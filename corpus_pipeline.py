"""Prepares a text corpus for training: from raw documents to mixed, tokenized ones.

Each stage is a function of (spark, documents, tables folder).  Its result is written as
Parquet to the shared folder and read back for the next stage, so a lost executor never
costs more than the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pictor.llm import language, mixing, neardup, passages, tokens
from pictor.session import materialize
from pictor.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in which no language can be told, and fills in missing languages."""
    model = language.fit(language.training_sample(docs))
    found = language.identify(docs, model, "_found").where(
        F.col("_found.lang") != language.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "_found.lang")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return neardup.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that another document keeps."""
    return passages.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents, some twice and some not at all, to meet the sources' target weights."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds each text's token ids, their number, and whether they decode to the text."""
    encoded = tokens.tokenize(docs, tokens.read_ranks())
    return encoded.select(
        *docs.columns, "token_ids", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        (F.decode("decoded", "UTF-8") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name}")
    return docs
