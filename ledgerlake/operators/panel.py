"""One clean row per company and fiscal year, and what later reports say about it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import name_key, unicode_trim
from ledgerlake.operators.facts import NUMERIC, mapped_facts
from ledgerlake.schemas import FALLBACK_HEADER, HEADER_FIELDS, METRIC_FIELDS, SECTION_TABLES, SECTIONS

# Context of the amounts that a report repeats from the year before.
PRIOR_CONTEXT = "c_prior"
# Largest difference, in millions, that doesn't count as a restatement.
RESTATED_MILLIONS = 1.0


def one_statement_each(tables: dict[str, DataFrame], pick=F.max_by) -> DataFrame:
    """``document_id`` and one struct per section: load time ``at``, row ``id`` and the metrics of one statement row.

    ``pick`` is ``max_by`` for the latest row of each table, ``min_by`` for the
    earliest. Metrics of two rows never mix. All tables are reduced in one pass.
    """
    rows = None
    for section, table in SECTION_TABLES.items():
        cells = [
            F.struct(F.col("created_at").alias("at"), "id", *SECTIONS[s]) if s == section
            else F.lit(None).cast("struct<at:timestamp,id:bigint," + ",".join(f"{m}:double" for m in SECTIONS[s]) + ">")
            for s in SECTIONS
        ]
        part = tables[table].select("document_id", *[cell.alias(s) for cell, s in zip(cells, SECTIONS)])
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("document_id").agg(
        *[pick(F.col(s), F.when(F.col(s).isNotNull(), F.struct(f"{s}.at", f"{s}.id"))).alias(s) for s in SECTIONS]
    )


def calendar_year(fiscal_year: Column) -> Column:
    """The year as a number where ``fiscal_year`` is four digits, with or without ``FY`` before them."""
    digits = F.regexp_replace(unicode_trim(fiscal_year), r"\AFY", "")
    return F.when(digits.rlike(r"\A[0-9]{4}\z"), digits.try_cast("int"))


def company_year_panel(documents: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per company (by name key) and year, without the stand-ins of failed extractions.

    Repeated loads and spellings count in ``documents``; the latest document gives
    the name. Each statement table gives all its metrics from its latest row.
    """
    stand_in = F.lit(True)
    for header in HEADER_FIELDS:
        stand_in = stand_in & (F.col(header) == FALLBACK_HEADER[header])
    keyed = documents.where(~stand_in).select(
        "id", "created_at", "company_name", name_key(F.col("company_name")).alias("name_key"),
        calendar_year(F.col("fiscal_year")).alias("year"),
    )
    latest = F.struct("created_at", "id")
    grouped = (
        keyed.where("year is not null").join(one_statement_each(tables), F.col("id") == F.col("document_id"), "left")
        .groupBy("name_key", "year").agg(
            F.max_by("company_name", latest).alias("company_name"), F.count(F.lit(1)).alias("documents"),
            *[F.max_by(F.col(s), F.when(F.col(s).isNotNull(), F.struct(f"{s}.at", f"{s}.id"))).alias(s) for s in SECTIONS],
        )
    )
    return grouped.select(
        "name_key", "year", "company_name", "documents", *[f"{s}.{m}" for s, metrics in SECTIONS.items() for m in metrics]
    )


def prior_year_figures(facts: DataFrame, concept_map: DataFrame, pages: DataFrame) -> DataFrame:
    """What each report page says about the year before: ``file_name, company_name, name_key, year`` and the metrics.

    A metric is the first amount with the context of the prior year. Of pages with
    one file name the greatest path counts. Pages without a company or a
    four-digit year give no row.
    """
    fields = F.col("fields")
    is_prior = (F.element_at("attrs", F.lit("contextref")) == PRIOR_CONTEXT) & F.col("value_millions").isNotNull()
    first = [
        F.min_by("value_text", F.when((F.col("tag") != NUMERIC) & F.array_contains(fields, h), F.col("fact_pos"))).alias(h)
        for h in ("company_name", "fiscal_year")
    ] + [
        F.min_by("value_millions", F.when(is_prior & F.array_contains(fields, m), F.col("fact_pos"))).alias(m)
        for m in METRIC_FIELDS
    ]
    found = mapped_facts(facts, concept_map).where(fields.isNotNull()).groupBy("path").agg(*first)
    chosen = pages.groupBy("file_name").agg(F.max("path").alias("path"))
    return (
        chosen.join(found, "path").where(F.col("company_name").isNotNull() & F.col("fiscal_year").rlike(r"\A[0-9]{4}\z"))
        .select("file_name", "company_name", name_key(F.col("company_name")).alias("name_key"),
                (F.col("fiscal_year").cast("int") - 1).alias("year"), *METRIC_FIELDS)
    )


def prior_year_restatements(figures: DataFrame, panel: DataFrame) -> DataFrame:
    """Prior-year figures of reports that differ from the panel's by more than a million."""
    stored = panel.select("name_key", "year", *[F.col(m).alias(f"stored_{m}") for m in METRIC_FIELDS])
    cells = F.array(*[
        F.struct(F.lit(m).alias("field"), F.col(f"stored_{m}").alias("stored_value"), F.col(m).alias("restated_value"))
        for m in METRIC_FIELDS
    ])
    return (
        figures.join(stored, ["name_key", "year"]).select("file_name", "name_key", F.col("year").alias("prior_year"), F.inline(cells))
        .where(F.abs(F.col("stored_value") - F.col("restated_value")) > RESTATED_MILLIONS)
        .select("file_name", "field", "name_key", "prior_year", "stored_value", "restated_value")
    )


def backfill_missing_years(figures: DataFrame, panel: DataFrame) -> DataFrame:
    """Company-years that the panel lacks, from the next year's report; of several reports the greatest file name counts."""
    columns = ["company_name", "file_name", *METRIC_FIELDS]
    return (
        figures.where(F.coalesce(*METRIC_FIELDS).isNotNull()).join(panel, ["name_key", "year"], "left_anti")
        .groupBy("name_key", "year").agg(F.max_by(F.struct(*columns), "file_name").alias("_page"))
        .select("name_key", "year", *[f"_page.{c}" for c in columns])
    )
