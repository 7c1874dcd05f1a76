"""Cross-checks between the two extraction routes for the same filing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators import concepts, facts, replies
from ledgerlake.operators.files import stem
from ledgerlake.operators.layout import filter_computed
from ledgerlake.schemas import METRIC_FIELDS, STATUS_OK

# Largest difference, in millions, at which two figures still agree.
TOLERANCE_MILLIONS = 1.0


def _reply_figures(thread_messages: DataFrame) -> DataFrame:
    """The metrics ``r`` of each filing's accepted reply, by ``stem``; of several the greatest file name counts."""
    recs = filter_computed(replies.file_records(thread_messages), F.col("status") == STATUS_OK).withColumn(
        "stem", stem()
    )
    return recs.groupBy("stem").agg(F.max_by(F.struct(*METRIC_FIELDS), F.col("file_name")).alias("r"))


def html_reply_reconciliation(
    pages: DataFrame, concept_map: DataFrame, thread_messages: DataFrame, tolerance: float = TOLERANCE_MILLIONS
) -> DataFrame:
    """Metric fields where the HTML facts and the model's reply disagree for one filing.

    Filings are matched on the file name without its extension. A field is
    reported when exactly one side is null, or both are set and differ by more
    than ``tolerance`` million.
    """
    html = facts.statements_from_facts(facts.extract_facts(pages), concept_map, pages).withColumn("stem", stem())
    html_one = html.groupBy("stem").agg(
        F.max_by(F.struct(*METRIC_FIELDS), F.col("path")).alias("h")
    )
    pairs = html_one.join(_reply_figures(thread_messages), "stem", "inner")
    cells = F.array(*[
        F.struct(F.lit(m).alias("field"), F.col(f"h.{m}").alias("html_value"), F.col(f"r.{m}").alias("reply_value"))
        for m in METRIC_FIELDS
    ])
    long = pairs.select("stem", F.explode(cells).alias("c")).select("stem", "c.*")
    h, r = F.col("html_value"), F.col("reply_value")
    differs = (h.isNull() != r.isNull()) | (h.isNotNull() & r.isNotNull() & (F.abs(h - r) > F.lit(tolerance)))
    return long.where(differs)


def concept_field_proposals(pages: DataFrame, concept_map: DataFrame, thread_messages: DataFrame) -> DataFrame:
    """Record fields that fact concepts probably feed, from filings that have both a report page and an accepted reply."""
    chosen = pages.groupBy(stem().alias("filing")).agg(F.max("path").alias("path"))
    records = _reply_figures(thread_messages).select(F.col("stem").alias("filing"), "r.*")
    return concepts.concept_field_proposals(facts.extract_facts(pages), chosen, records, concept_map)
