"""Mixing sources to target weights, and dealing the mix over output shards.

Each source is cut into blocks of documents by a hash.  Whole blocks, in a random order, are
taken until the source's target is met.  A tree over the output shards then splits the
blocks: at every node a multivariate hypergeometric draw decides how many blocks of each
source go left, so shards get exact, random quotas without anyone listing all blocks.  A
shard finds its own quotas by walking down from the root, draws the next blocks of each
source's order, and is shuffled locally.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pictor.session import materialize, prepare_workers
from pictor.tables import read_table

_ADDED = ("size", "source_size", "target", "shards")
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_REPEATS = 2
# Blocks per source: the mix meets a target to about a thousandth of the source.
BLOCKS = 1_024
# A shard holds about so many words, but there are never fewer shards than this.
SHARD_WORDS = 4_000_000
MIN_SHARDS = 64
# The last so many blocks of a source are chosen together, to come closest to its target.
LAST_BLOCKS = 18


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS,
            share: float = SHARE, most: float = MAX_REPEATS) -> dict[str | None, float]:
    """Each source's target size.

    Sources in code-point order (null last) get the weights in turn.  They share ``share``
    times the total size; none gets over ``most`` times its own size, and what it would
    exceed is shared again by weight among the others.
    """
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, result = share * sum(sizes.values()), list(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if left * weight[s] / total > most * sizes[s]]
        if not full:
            return result | {s: left * weight[s] / total for s in open_}
        result |= {s: float(most * sizes[s]) for s in full}
        left -= sum(result[s] for s in full)
        open_ = [s for s in open_ if s not in full]
    return result


def choose_blocks(sizes: np.ndarray, target: float, rng: np.random.Generator,
                  most: int = MAX_REPEATS) -> list[int]:
    """Positions of the blocks to take, repeats included, in a random order.

    Full passes over the source come first.  Of what is left, blocks are taken while they fit, and
    the smallest ones, further copies included, are chosen together to come closest to the target.
    """
    total = sizes.sum()
    passes = min(int(target // total), most) if total else 0
    chosen = [i for _ in range(passes) for i in rng.permutation(len(sizes))]
    rest = target - passes * total
    open_ = [i for i in rng.permutation(len(sizes)) if sizes[i] > 0]
    small = sorted([i for i in open_ for _ in range(most - passes)], key=lambda i: sizes[i])[:LAST_BLOCKS]
    for i in open_:
        if i not in small and sizes[i] <= rest:
            chosen.append(i)
            rest -= sizes[i]
    sums = np.zeros(1, np.int64)
    for i in small:
        sums = np.append(sums, sums + sizes[i])
    best = int(np.abs(sums - rest).argmin())
    return chosen + [i for bit, i in enumerate(small) if best >> bit & 1]


def shard_quotas(shard: int, shards: int, blocks: Sequence[int], seed: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of each source for one shard.

    Every shard repeats the draws on its path from the root, so all agree without talking.
    """
    low, high = 0, shards
    first, count = np.zeros(len(blocks), np.int64), np.array(blocks, np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left = rng.multivariate_hypergeometric(
            count, int(count.sum()) * (middle - low) // (high - low), method="marginals")
        if shard < middle:
            high, count = middle, left
        else:
            low, first, count = middle, first + left, count - left
    return first, count


def draw(docs: DataFrame, shards: int | None = None, seed: int = 0, weights: Sequence[float] = WEIGHTS,
         share: float = SHARE) -> DataFrame:
    """Every document with ``size``, ``source_size``, ``target`` and ``shards``.

    ``shards`` lists the output shards that take the document: none, or up to two times.  Without a
    number of shards, it follows from the words taken.
    Null sources form one source, null and empty texts have size 0 and are never taken to
    fill a target.  Rows with the same ``doc_id`` are taken together.  The driver holds one
    row per source.  Columns of the documents with these four names are replaced.
    """
    drawn = _draw(docs, shards, seed, weights, share)[0]
    return drawn.select(*(F.col(f"row.`{name}`") for name in docs.columns if name not in _ADDED), *_ADDED)


def _draw(docs: DataFrame, shards: int | None, seed: int, weights: Sequence[float] = WEIGHTS,
          share: float = SHARE) -> tuple[DataFrame, int]:
    """The documents as ``row`` with the columns that ``draw`` adds, and the number of shards."""
    spark = docs.sparkSession
    prepare_workers(spark)
    sized = docs.select(
        F.struct("*").alias("row"), "source", word_count(F.col("text")).alias("size"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int").alias("_block"))
    # Stored, so that the words are counted once for the plan and once for the result.
    blocks = materialize(sized.groupBy("source", "_block").agg(F.sum("size").alias("_words")), "mix")
    sizes = {row["source"]: row["n"] for row in
             blocks.groupBy("source").agg(F.sum("_words").alias("n")).collect()}
    goals = targets(sizes, weights, share)
    shards = shards or max(MIN_SHARDS, int(sum(goals.values()) / SHARD_WORDS))
    # One row per source, as the driver holds them anyway.
    plan = F.broadcast(spark.createDataFrame(
        [(i, name, sizes[name], goals[name]) for i, name in enumerate(goals)],
        "_source int, _name string, source_size long, target double"))

    def order_blocks(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_block")
        source = int(group["_source"].iloc[0])
        chosen = choose_blocks(group["_words"].to_numpy(), group["target"].iloc[0],
                               np.random.default_rng([seed, source]))
        return pd.DataFrame({"_source": source, "_block": group["_block"].to_numpy()[chosen],
                             "_place": np.arange(len(chosen))})

    order = blocks.join(plan, blocks["source"].eqNullSafe(plan["_name"])).groupBy("_source").applyInPandas(
        order_blocks, "_source int, _block int, _place long")
    taken = {row["_source"]: row["count"] for row in order.groupBy("_source").count().collect()}
    quotas = [taken.get(i, 0) for i in range(len(goals))]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, count = shard_quotas(int(shard), shards, quotas, seed)
                source = np.repeat(np.arange(len(quotas)), count)
                within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                yield pd.DataFrame({"_source": source, "_place": first[source] + within,
                                    "_shard": int(shard)})

    dealt = spark.range(shards).mapInPandas(deal, "_source int, _place long, _shard int")
    # At most BLOCKS rows per source, so the texts stay where they are read.
    homes = F.broadcast(order.join(dealt, ["_source", "_place"]).groupBy("_source", "_block").agg(
        F.sort_array(F.collect_list("_shard")).alias("shards")))
    placed = sized.join(plan, sized["source"].eqNullSafe(plan["_name"]), "left")
    return placed.join(homes, ["_source", "_block"], "left").select(
        "row", "size", "source_size", "target",
        F.coalesce("shards", F.array().cast("array<int>")).alias("shards")), shards


def mix(docs: DataFrame, shards: int | None = None, seed: int = 0) -> DataFrame:
    """The mixed documents in their own columns: dealt over the shards, each shuffled."""
    drawn, shards = _draw(docs, shards, seed)
    dealt = drawn.select("row", F.explode("shards").alias("shard"))
    return dealt.repartition(shards, "shard").sortWithinPartitions(
        "shard", F.xxhash64("row.doc_id", "shard", F.lit(seed))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return draw(docs).select("doc_id", "size", "source_size", "target",
                             (F.col("size") * F.size("shards")).alias("taken"))
