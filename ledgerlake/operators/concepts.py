"""Choosing and mapping facts by their amounts: the balance identity, and agreement with the model's replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.facts import NUMERIC, concept_fields, fact_rows, mapped_facts
from ledgerlake.schemas import METRIC_FIELDS

BALANCE_FIELDS = ("total_assets", "total_liabilities", "total_equity")
# Replies may be rounded to whole millions: amounts that differ by less agree.
AGREEMENT_MILLIONS = 0.75


def balance_identity_facts(facts: DataFrame, concept_map: DataFrame, pages: DataFrame) -> DataFrame:
    """For each page the assets, liabilities and equity facts that come closest to assets = liabilities + equity.

    All triples of the page's candidates compete; equal errors go to the earliest
    facts. Of equal amounts only the first can win, so each amount is tried once. A
    page that lacks a candidate for any of the three has nulls.
    """
    amounts = mapped_facts(facts, concept_map).where((F.col("tag") == NUMERIC) & F.col("value_millions").isNotNull())
    candidates = (
        amounts.select("path", "fact_pos", "value_millions", F.explode("fields").alias("field"))
        .where(F.col("field").isin(*BALANCE_FIELDS))
        .groupBy("path", "field", F.col("value_millions").alias("v")).agg(F.min("fact_pos").alias("p"))
        .groupBy("path").agg(*[F.collect_list(F.when(F.col("field") == f, F.struct("v", "p"))).alias(f) for f in BALANCE_FIELDS])
    )
    best = F.expr("""
        aggregate(total_assets, cast(null as struct<error:double,a:int,l:int,e:int,av:double,lv:double,ev:double>), (x, a) ->
          aggregate(total_liabilities, x, (y, l) ->
            aggregate(total_equity, y, (z, e) -> least(z, named_struct(
              'error', round(abs(a.v - l.v - e.v), 6), 'a', a.p, 'l', l.p, 'e', e.p, 'av', a.v, 'lv', l.v, 'ev', e.v)))))
    """)
    return pages.select("path", "file_name").join(candidates.select("path", best.alias("best")), "path", "left").select(
        "path", "file_name", F.col("best.av").alias("total_assets"), F.col("best.lv").alias("total_liabilities"),
        F.col("best.ev").alias("total_equity"), F.col("best.a").alias("assets_pos"), F.col("best.l").alias("liabilities_pos"),
        F.col("best.e").alias("equity_pos"), "best.error",
    )


def concept_field_proposals(facts: DataFrame, chosen: DataFrame, records: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Which record field each fact concept probably feeds, by how often its amounts agree with the reply's figure.

    ``chosen`` (``path``, ``filing``) names one page per filing, ``records`` (``filing`` and the metrics) has its
    reply. ``filings`` counts filings that have both the concept and the field, ``support`` those where they
    agree. ``proposed`` marks one field per concept: the best supported, then the rarer, then the first by name.
    """
    amounts = (
        fact_rows(facts).where((F.col("tag") == NUMERIC) & F.col("value_millions").isNotNull())
        .groupBy("path", "name").agg(F.collect_set("value_millions").alias("amounts"))
    )

    def agrees(metric: str) -> Column:
        return F.exists("amounts", lambda amount: F.abs(amount - F.col(metric)) < AGREEMENT_MILLIONS)

    cells = F.array(*[
        F.struct(F.lit(m).alias("field"), agrees(m).alias("agrees")) for m in METRIC_FIELDS
    ])
    pairs = amounts.join(chosen, "path").join(records, "filing").select("name", F.inline(cells)).where("agrees is not null")
    counts = pairs.groupBy("name", "field").agg(F.count(F.lit(1)).alias("filings"), F.count_if("agrees").alias("support"))
    best = Window.partitionBy("name").orderBy(F.desc("support"), "filings", "field")
    mapped = concept_fields(concept_map).withColumn("mapped", F.lit(True))
    return (
        counts.where("support > 0").withColumn("proposed", F.row_number().over(best) == 1)
        .join(mapped, ["name", "field"], "left")
        .select("name", "field", "filings", "support", (F.col("support") / F.col("filings")).alias("confidence"),
                F.coalesce("mapped", F.lit(False)).alias("mapped"), "proposed")
    )
