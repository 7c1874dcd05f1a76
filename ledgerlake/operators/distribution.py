"""Revenue distributions over any span of fiscal years, from one stored sketch per year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.statements import join_income

# Values a sketch keeps per level. Up to this many statements quantiles are exact; beyond,
# ranks are off by about 0.2% of the statements, well inside the promised 1%.
SKETCH_SIZE = 2000
QUANTILES = {"p50_revenue": 0.5, "p90_revenue": 0.9, "p99_revenue": 0.99}


def yearly_revenue_summaries(documents: DataFrame, incomes: DataFrame) -> DataFrame:
    """One row per four-digit fiscal year: its number of revenues and a mergeable quantile sketch.

    Null revenues and NaN, which has no rank, are left out. Sketches are built on
    each task first, so a year with most of the statements is no burden.
    """
    revenue = F.col("revenue")
    rows = join_income(documents, incomes).where(
        F.col("fiscal_year").rlike(r"\A[0-9]{4}\z") & revenue.isNotNull() & ~F.isnan(revenue)
    )
    return rows.groupBy(F.col("fiscal_year").try_cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("statements"), F.kll_sketch_agg_double(revenue, SKETCH_SIZE).alias("sketch")
    )


def revenue_distribution_by_span(summaries: DataFrame) -> DataFrame:
    """Statements and revenue quantiles of every span between two years of ``summaries``.

    Each start year runs through the later years once and merges their sketches
    on the way. Only summaries are read: one row per fiscal year.
    """
    starts = summaries.select("year", F.collect_list("year").over(Window.orderBy("year")).alias("_starts"))
    spans = starts.select("year", F.explode("_starts").alias("from_year")).join(summaries, "year")
    so_far = Window.partitionBy("from_year").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = spans.select(
        "from_year", F.col("year").alias("to_year"),
        F.sum("statements").over(so_far).alias("statements"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(so_far).alias("_sketch"),
    )
    return merged.select(
        "from_year", "to_year", "statements",
        *[F.kll_sketch_get_quantile_double("_sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()],
    )
