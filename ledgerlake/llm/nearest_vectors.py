"""Approximate nearest vectors by cosine, with partitions learned from a neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.session import cut_lineage

# The partitions are learned from at most this many distinct vectors; all vectors are indexed.
SAMPLE = 12_000
NEIGHBOURS = 10
PARTITIONS = 32
# A query searches its most probable partitions until they hold this much probability together.
ROUTED = 0.98
# Vectors of one partition that a task compares at a time.
BLOCK = 20_000


def neighbour_graph(unit: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` nearest other rows of each row."""
    found = []
    unit = unit.astype(np.float32)
    for start in range(0, len(unit), 128):
        far = -(unit[start : start + 128] @ unit.T)
        far[np.arange(len(far)), np.arange(start, start + len(far))] = 2
        found.append(np.argpartition(far, k, axis=1)[:, :k].copy())
    return np.concatenate(found)


def balanced_partitions(unit: np.ndarray, graph: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Split the graph into parts of nearly equal size with few edges between them.

    Halving along the widest direction gives a balanced start; rows then move to
    the part that holds most of their neighbours, those that gain most first, as
    long as it has room.
    """
    part = np.zeros(len(unit), np.int64)
    for level in range(int(np.log2(parts))):
        for p in range(2**level):
            rows = np.flatnonzero(part == p)
            centred = unit[rows] - unit[rows].mean(axis=0)
            direction = rng.normal(size=unit.shape[1])
            for _ in range(20):
                direction = centred.T @ (centred @ direction)
                direction /= np.linalg.norm(direction) + 1e-30
            part[rows[np.argsort(centred @ direction)[len(rows) // 2 :]]] += 2**level
    ends = np.concatenate([np.repeat(np.arange(len(unit)), graph.shape[1]), graph.ravel()])
    others = np.concatenate([graph.ravel(), np.repeat(np.arange(len(unit)), graph.shape[1])])
    room = int(1.1 * len(unit) / parts) + 1
    for _ in range(30):
        votes = np.bincount(ends * parts + part[others], minlength=len(unit) * parts).reshape(-1, parts)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(len(unit)), best] - votes[np.arange(len(unit)), part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for row in np.argsort(-gain, kind="stable"):
            if gain[row] <= 0:
                break
            if sizes[best[row]] < room:
                sizes[part[row]] -= 1
                sizes[best[row]] += 1
                part[row] = best[row]
                moved += 1
        if moved < len(unit) // 500:
            break
    return part


def train_router(unit: np.ndarray, graph: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """Weights of a softmax classifier for the partitions in which a vector and its neighbours lie."""
    inputs = np.hstack([unit, np.ones((len(unit), 1))])
    votes = np.eye(parts)[part] + np.eye(parts)[part[graph]].sum(axis=1)
    wanted = votes / votes.sum(axis=1, keepdims=True)
    weights, mean, square = (np.zeros((inputs.shape[1], parts)) for _ in range(3))
    for step in range(1, 301):
        slope = inputs.T @ (softmax(inputs @ weights) - wanted) / len(inputs) + 1e-6 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _matrix(vectors: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(vectors, pd.Series):
        return np.stack(vectors.to_numpy()).astype(np.float64)
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, <id_col>, score)``: the ``k`` nearest found of each query, by cosine in double precision.

    A sample of at most 12,000 distinct vectors gives a neighbour graph, which is
    cut into 32 balanced partitions; a small classifier learns in which of them a
    vector's neighbours lie. It puts every vector into its most probable partition
    and sends each query to as many as hold 98% of the probability, where it is
    compared with every vector.

    A query's own row is no candidate. Ties go to the smaller id. Equal vectors
    are compared once, and of their ids the ``k + 1`` smallest are kept: no more
    can be among the nearest. Vectors that are null, all zero or of another length
    than most, or hold a null or non-finite value, take no part, nor do null ids.
    ``queries`` has the same two columns. Of repeated rows one counts.
    """

    def usable(df: DataFrame) -> DataFrame:
        whole = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        return whole.where(
            "id is not null and exists(v, x -> x != 0)"
            " and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        ).dropDuplicates(["id", "v"])

    schema = f"query_id long, rank int, {id_col} long, score double"
    spark, rows = vectors.sparkSession, usable(vectors)
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("v") == length["n"])
    first_ids = (
        rows.withColumn("_n", F.row_number().over(Window.partitionBy("v").orderBy("id"))).where(F.col("_n") <= k + 1)
        .groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    )
    first_ids = cut_lineage(first_ids.select(F.col("ids")[0].alias("head"), "ids", "v"))

    sample = first_ids.orderBy(F.xxhash64("head"), "head").limit(SAMPLE).select("v").toPandas()
    rng = np.random.default_rng(0)
    unit = _unit(_matrix(sample["v"]))
    parts = PARTITIONS if len(unit) >= 50 * PARTITIONS else 1
    router = np.zeros((unit.shape[1] + 1, 1))
    if parts > 1:
        graph = neighbour_graph(unit, NEIGHBOURS)
        router = train_router(unit, graph, balanced_partitions(unit, graph, parts, rng), parts)

    def route(several: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    unit = _unit(_matrix(batch.column("v")))
                    chance = softmax(np.hstack([unit, np.ones((len(unit), 1))]) @ router)
                    order = np.argsort(-chance, axis=1)
                    held = np.cumsum(np.take_along_axis(chance, order, axis=1), axis=1)
                    count = 1 + (held < ROUTED).sum(axis=1).clip(max=parts - 1) if several else np.ones(len(unit), int)
                    yield pa.record_batch({
                        "head": batch.column("head"), "v": batch.column("v"),
                        "parts": pa.array([o[:c].tolist() for o, c in zip(order, count)], pa.list_(pa.int64())),
                    })
        return run

    columns = "head long, v array<double>, parts array<long>"
    index = first_ids.select("head", "v").mapInArrow(route(False), columns).select("head", "v", F.col("parts")[0].alias("part"))
    index = cut_lineage(index)
    blocks = index.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    asked = cut_lineage(usable(queries).join(first_ids.select("head", "v"), "v").select("id", "head"))
    wanted = first_ids.join(asked.select("head").distinct(), "head", "left_semi").select("head", "v")
    routed = (
        wanted.mapInArrow(route(True), columns).select("head", "v", F.explode("parts").alias("part"))
        .join(F.broadcast(blocks), "part")
        .select("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "head", "v")
    )
    dealt = index.join(F.broadcast(blocks), "part").select(
        "part", F.pmod(F.xxhash64("head"), "blocks").alias("block"), "head", "v"
    )

    def compare(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(held):
            held = held.sort_values("head")
            heads, there = held["head"].to_numpy(), _matrix(held["v"])
            unit = _unit(there)
            for start in range(0, len(asking), 256):
                some = asking.iloc[start : start + 256]
                here = _matrix(some["v"])
                near = _unit(here) @ unit.T
                # Rounding may differ by a few units in the last place: keep all that could belong.
                edge = -np.partition(-near, min(k, near.shape[1] - 1), axis=1)[:, min(k, near.shape[1] - 1)]
                q, c = np.nonzero(near >= edge[:, None] - 1e-12)
                a, b = here[q], there[c]
                score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
                found.append(pd.DataFrame({"head": some["head"].to_numpy()[q], "other": heads[c], "score": score}))
        return pd.concat(found) if found else pd.DataFrame({"head": [], "other": [], "score": []})

    near = routed.groupBy("part", "block").cogroup(dealt.groupBy("part", "block")).applyInPandas(
        compare, "head long, other long, score double"
    )
    best = Window.partitionBy("head").orderBy(F.desc("score"), "other")
    near = near.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (
        near.join(first_ids.select(F.col("head").alias("other"), "ids"), "other")
        .join(asked, "head")
        .select(F.col("id").alias("query_id"), F.explode("ids").alias(id_col), "score")
        .where(F.col("query_id") != F.col(id_col))
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", id_col, "score")
    )
