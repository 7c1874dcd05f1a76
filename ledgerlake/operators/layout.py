"""Partition layout helpers for row-local heavy work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks when the scan gives fewer.

    Row-local work that is heavy per row (fact extraction from whole pages) runs
    one task per input split. A large input already has many splits and is left
    as it is, with no shuffle; a table held in a few files would otherwise run
    on a few cores, so it is redistributed round-robin.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except (AttributeError, NotImplementedError):
        # Sessions without RDD access (Spark Connect) keep the scan's own layout.
        return df
    return df if current >= target else df.repartition(target)


def filter_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` holds, evaluated once, after ``df``'s own columns.

    The optimizer pushes a filter below the projection that computes its
    columns, repeating expensive expressions (a JSON parse, say) inside the
    filter. Passing each row through a one-element generator keeps the filter
    above that projection, so the expressions run once per row.
    """
    packed = F.when(condition, F.struct(*[F.col(c) for c in df.columns]))
    return (
        df.select(F.explode_outer(F.array(packed)).alias("_kept"))
        .where(F.col("_kept").isNotNull())
        .select("_kept.*")
    )
