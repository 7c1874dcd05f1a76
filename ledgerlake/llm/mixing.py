"""Mix document sources to target weights and deal the result to output shards."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.session import cut_lineage

MOST_REPEATS = 3
# Documents are moved in blocks of about so many words, and a shard holds about so many blocks.
BLOCK_WORDS = 1_000_000
SHARD_BLOCKS = 16


def word_count(text: Column) -> Column:
    """Number of words in a text, split at ASCII white space; 0 for null."""
    padded = F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" "))
    return (F.size(F.split(padded, r"[ \t-\r]+")) - 2).cast("long")


def source_targets(sizes: list[int], weights: list[float], total: float) -> list[float]:
    """Share ``total`` words by weight; no source gives over three times its size, and others take up the rest."""
    targets = [0.0] * len(sizes)
    free, left = [i for i, w in enumerate(weights) if w > 0], float(total)
    while free:
        level = left / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * level > MOST_REPEATS * sizes[i]]
        for i in full or free:
            targets[i] = float(MOST_REPEATS * sizes[i]) if full else weights[i] * level
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free = [i for i in free if i not in set(full)]
    return targets


def shard_quotas(shard: int, shards: int, quotas: list[int], seed: int) -> tuple[list[int], list[int]]:
    """First block and number of blocks that ``shard`` takes of each source.

    The quotas go down a binary tree of shards. Each split sends an exact number
    of blocks to the left half, drawn from the sources as from an urn
    (multivariate hypergeometric), and the rest to the right. A node's draw
    depends on the node alone, so every shard finds its own path without the others.
    """
    low, high = 0, shards
    start, count = np.zeros(len(quotas), np.int64), np.array(quotas, np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        wanted = int(count.sum()) * (middle - low) // (high - low)
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(count, wanted, method="marginals")
        if shard < middle:
            high, count = middle, left
        else:
            low, start, count = middle, start + left, count - left
    return start.tolist(), count.tolist()


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    share: float = 1.0,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``shards`` to the documents: one shard number for each time it is taken.

    ``docs`` has its words in ``size_col``, ``weights`` a ``weight`` for each
    source. The mix has ``share`` times all words, split by weight; a source gives
    at most three times its words. Each source is cut into blocks of documents by
    a hash. All its blocks are taken as often as the target holds the source in
    full; the rest comes from blocks, and in the last of these from documents, in
    random order up to the target. Block copies are then dealt to shards: the
    splitting tree fixes how many blocks a shard takes of each source, and each
    shard takes its own stretch of the source's shuffled copies.

    A null source is a source of its own. Sources without a weight get none, as do
    texts without words beyond full rounds. Repeated rows are taken alike. Equal
    input gives equal output. One row for each source passes through the driver.
    Columns of ``docs`` with the names of the added ones are replaced.
    """
    docs = docs.drop("source_size", "target", "shards")
    source, words = F.col(source_col), F.coalesce(F.col(size_col), F.lit(0))
    shuffled = F.xxhash64(F.lit(seed), F.col(id_col), words)
    totals = docs.groupBy(source.alias("_s")).agg(F.sum(words).alias("words"), F.count(F.lit(1)).alias("docs"))
    given = weights.select(F.col(source_col).alias("_w"), "weight").dropDuplicates(["_w"])
    known = sorted(
        totals.join(given, F.col("_s").eqNullSafe(F.col("_w")), "left").select("_s", "words", "docs", "weight").collect(),
        key=lambda r: (r["_s"] is None, r["_s"] or ""),
    )
    sizes = [r["words"] for r in known]
    targets = source_targets(sizes, [r["weight"] or 0 for r in known], share * sum(sizes))
    rounds = [int(t // s) if s else 0 for t, s in zip(targets, sizes)]
    plan = docs.sparkSession.createDataFrame(
        [
            (i, r["_s"], r["words"], targets[i], rounds[i], round(targets[i] - rounds[i] * sizes[i]),
             math.ceil((r["words"] + r["docs"]) / block_words))
            for i, r in enumerate(known)
        ],
        "_no int, _s string, source_size long, target double, _rounds int, _rest long, _blocks long",
    )
    placed = (
        docs.join(F.broadcast(plan), source.cast("string").eqNullSafe(F.col("_s")))
        .withColumns({"_block": F.pmod(F.xxhash64(shuffled), "_blocks"), "_order": shuffled, "_words": words})
        .drop("_s")
    )

    blocks = placed.groupBy("_no", "_block").agg(
        F.sum("_words").alias("_sum"), F.first("_rounds").alias("_rounds"), F.first("_rest").alias("_rest")
    )
    before = F.sum("_sum").over(
        Window.partitionBy("_no").orderBy(F.xxhash64(F.lit(seed), "_block"), "_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = cut_lineage(
        blocks.withColumn("_more", F.greatest(F.lit(0), F.least("_sum", F.col("_rest") - F.coalesce(before, F.lit(0)))))
        .withColumn("_copies", F.col("_rounds") + (F.col("_more") > 0).cast("int"))
    )
    taken = {r["_no"]: r["n"] for r in blocks.groupBy("_no").agg(F.sum("_copies").alias("n")).collect()}
    quotas = [taken.get(i, 0) for i in range(len(known))]
    shards = max(1, math.ceil(sum(quotas) / shard_blocks))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                start, count = shard_quotas(shard, shards, quotas, seed)
                yield pd.DataFrame({"_no": range(len(quotas)), "_start": start, "_count": count, "_shard": shard})

    dealt = (
        docs.sparkSession.range(shards).mapInPandas(deal, "_no int, _start long, _count long, _shard int")
        .where("_count > 0")
        .select("_no", F.explode(F.sequence("_start", F.expr("_start + _count - 1"))).alias("_rank"), "_shard")
    )
    copies = blocks.where("_copies > 0").select("_no", "_block", F.explode(F.expr("sequence(1, _copies)")).alias("_copy"))
    rank = F.row_number().over(Window.partitionBy("_no").orderBy(F.xxhash64(F.lit(seed), "_copy", "_block"), "_copy", "_block"))
    shards_of = (
        copies.withColumn("_rank", rank.cast("long") - 1).join(dealt, ["_no", "_rank"])
        .groupBy("_no", "_block").agg(F.array_sort(F.collect_list(F.struct("_copy", "_shard"))).alias("_dealt"))
    )
    reached = F.sum("_words").over(
        Window.partitionBy("_no", "_block").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    )
    times = F.col("_rounds") + (reached - F.col("_words") / 2 < F.col("_more")).cast("int")
    return (
        placed.join(blocks.select("_no", "_block", "_more"), ["_no", "_block"])
        .withColumn("_times", times)
        .join(shards_of, ["_no", "_block"], "left")
        .withColumn("shards", F.coalesce(F.slice(F.col("_dealt._shard"), F.lit(1), F.col("_times")), F.array().cast("array<int>")))
        .select(*docs.columns, "source_size", "target", "shards")
    )


def write_order(mixed: DataFrame, id_col: str = "doc_id", seed: int = 0) -> DataFrame:
    """One row for each copy, with its ``shard``; each shard lies in one partition, in random order."""
    return (
        mixed.select(*[c for c in mixed.columns if c != "shards"], F.posexplode("shards").alias("copy", "shard"))
        .repartition("shard")
        .sortWithinPartitions("shard", F.xxhash64(F.lit(seed), id_col, "copy"))
    )
