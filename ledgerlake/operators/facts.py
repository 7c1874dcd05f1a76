"""Inline-XBRL facts from report pages, and filing records built from them.

A page is one row (``path``, ``file_name``, ``html``). Facts are the
``ix:nonFraction`` (amounts) and ``ix:nonNumeric`` (text) elements, names
matched case-insensitively, outside comments, scripts and styles.

Extraction runs inside each row with SQL higher-order functions, so pages are
never shuffled: the page is split before every fact tag; a stack pass
(``aggregate``) pairs each opening tag with its closing tag, closing any
still-open inner facts when an outer one ends and any unclosed fact at the end
of the page; a fact's text is the markup-free, entity-decoded, trimmed
concatenation of its segments. Nested facts each get a row, the outer text
including the inner text. ``fact_pos`` numbers facts by opening tag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import clean_number, decode_entities, strip_markup, unicode_trim
from ledgerlake.functions.text import TAG_REST
from ledgerlake.operators.layout import spread
from ledgerlake.schemas import HEADER_FIELDS, METRIC_FIELDS, RECORD_FIELDS

_MARK = "\u0001"
# Everything that never holds facts, removed in one left-to-right pass: comments,
# script and style blocks, and the marker character used to cut the page.
_NOT_CONTENT = r"(?is)<!--.*?-->|<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>|\x01"
_FACT_TAG = r"(?i)(<\s*/?\s*ix:non(?:fraction|numeric)\b" + TAG_REST + ")"
_OPEN_TAG = "^(<" + TAG_REST + ")"
# name = value, the value double-quoted, single-quoted or bare; group 1 is the name, group 3 the value.
_ATTR = r"""([A-Za-z_:][-A-Za-z0-9_:.]*)\s*=\s*(["']?)((?<=")[^"]*|(?<=')[^']*|(?<!["'])[^\s"'>]+)\2"""

NUMERIC = "nonfraction"
TEXT = "nonnumeric"

FACT_COLUMNS = ("path", "file_name", "fact_pos", "tag", "name", "value_num", "value_text", "unit", "decimals", "attrs")


def _segments(html: Column) -> Column:
    """The page cut before every fact tag; element 1 is the text before the first one."""
    cleaned = F.regexp_replace(html, _NOT_CONTENT, "")
    return F.split(F.regexp_replace(cleaned, _FACT_TAG, _MARK + "$1"), _MARK)


_PAIR_FACTS = f"""
aggregate(
  sequence(1, size(segs)),
  named_struct('stack', cast(array() AS array<struct<i:int,t:string>>),
               'pairs', cast(array() AS array<struct<o:int,c:int>>)),
  (acc, k) -> CASE
    WHEN kinds[k - 1].kind = 1
      THEN named_struct('stack', array_append(acc.stack, named_struct('i', k, 't', kinds[k - 1].t)),
                        'pairs', acc.pairs)
    WHEN kinds[k - 1].kind = 2
      THEN named_struct('stack', acc.stack, 'pairs', array_append(acc.pairs, named_struct('o', k, 'c', k)))
    WHEN kinds[k - 1].kind = -1 AND exists(acc.stack, e -> e.t = kinds[k - 1].t)
      THEN named_struct(
        'stack', slice(acc.stack, 1,
                       array_max(filter(transform(acc.stack, (e, j) -> IF(e.t = kinds[k - 1].t, j, -1)),
                                        j -> j >= 0))),
        'pairs', concat(acc.pairs,
                        transform(slice(acc.stack,
                                        array_max(filter(transform(acc.stack, (e, j) -> IF(e.t = kinds[k - 1].t, j, -1)),
                                                         j -> j >= 0)) + 1,
                                        size(acc.stack)),
                                  e -> named_struct('o', e.i, 'c', k))))
    ELSE acc
  END,
  acc -> array_sort(concat(acc.pairs, transform(acc.stack, e -> named_struct('o', e.i, 'c', size(segs) + 1))))
)
"""


def _kinds(segs: Column) -> Column:
    """Per segment: 1 opening, 2 self-closing, -1 closing, 0 none; and the fact type."""
    def classify(s: Column) -> Column:
        tag = F.regexp_extract(s, _OPEN_TAG, 1)
        fact_type = F.lower(F.regexp_extract(tag, r"(?i)ix:(non(?:fraction|numeric))", 1))
        # Self-closing only when the "/" is not part of an unquoted attribute value.
        self_closing = F.regexp_replace(tag, _ATTR, "").rlike(r"/\s*>$")
        kind = (
            F.when(fact_type == "", F.lit(0))
            .when(tag.rlike(r"^<\s*/"), F.lit(-1))
            .when(self_closing, F.lit(2))
            .otherwise(F.lit(1))
        )
        return F.struct(kind.alias("kind"), fact_type.alias("t"))

    return F.transform(segs, classify)


def _attrs(tag: Column) -> Column:
    """Attribute map with lower-cased names and raw values; a repeated name keeps the last value.

    Names are lower-cased with one native pass over the joined list; the
    de-duplicating lambda runs only for the rare tag that repeats a name.
    """
    names = F.regexp_extract_all(tag, F.lit(_ATTR), 1)
    values = F.regexp_extract_all(tag, F.lit(_ATTR), 3)
    lowered = F.split(F.lower(F.array_join(names, _MARK)), _MARK)
    entries = F.arrays_zip(lowered.alias("k"), values.alias("v"))
    last_only = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda x: x["k"] == e["k"]),
    )
    return (
        F.when(F.size(names) == 0, F.create_map().cast("map<string,string>"))
        .when(F.size(F.array_distinct(lowered)) == F.size(lowered), F.map_from_arrays(lowered, values))
        .otherwise(F.map_from_entries(last_only))
    )


def extract_facts(pages: DataFrame) -> DataFrame:
    """All fact elements of each page: position, type, attributes and cleaned text."""
    if not pages.isStreaming:
        pages = spread(pages)
    with_segs = pages.select("path", "file_name", _segments(F.col("html")).alias("segs"))
    with_kinds = with_segs.select("path", "file_name", "segs", _kinds(F.col("segs")).alias("kinds"))
    with_pairs = with_kinds.select("path", "file_name", "segs", "kinds", F.expr(_PAIR_FACTS).alias("pairs"))

    def fact(p: Column, i: Column) -> Column:
        segs = F.col("segs")
        opening = F.element_at(segs, p["o"])
        tag = F.regexp_extract(opening, _OPEN_TAG, 1)
        raw = F.array_join(F.slice(segs, p["o"], p["c"] - p["o"]), "")
        return F.struct(
            i.alias("fact_pos"),
            F.element_at(F.col("kinds"), p["o"])["t"].alias("tag"),
            tag.alias("open_tag"),
            raw.alias("raw"),
        )

    exploded = with_pairs.select(
        "path", "file_name", F.explode(F.transform(F.col("pairs"), fact)).alias("f")
    ).select("path", "file_name", "f.fact_pos", "f.tag", "f.open_tag", "f.raw")
    attrs = _attrs(F.col("open_tag"))
    text = unicode_trim(decode_entities(strip_markup(F.col("raw"))))
    return exploded.select(
        "path", "file_name", F.col("fact_pos").cast("int"), "tag", text.alias("text"), attrs.alias("attrs")
    )


def _attr_or(name: str, default: str) -> Column:
    return F.coalesce(F.element_at(F.col("attrs"), F.lit(name)), F.lit(default))


def numeric_facts(facts: DataFrame) -> DataFrame:
    """Amount facts whose text (commas removed) is a plain number; others are dropped."""
    value = clean_number(F.col("text"))
    return facts.where((F.col("tag") == NUMERIC)).select(
        "path", "file_name", "fact_pos",
        _attr_or("name", "Unknown").alias("name"),
        value.alias("value_num"),
        _attr_or("unitref", "Unknown").alias("unit"),
        _attr_or("decimals", "Unknown").alias("decimals"),
        "attrs",
    ).where(F.col("value_num").isNotNull())


def text_facts(facts: DataFrame) -> DataFrame:
    """Text facts, empty ones included; unit and decimals are ``N/A``."""
    return facts.where(F.col("tag") == TEXT).select(
        "path", "file_name", "fact_pos",
        _attr_or("name", "Unknown").alias("name"),
        F.col("text").alias("value_text"),
        F.lit("N/A").alias("unit"),
        F.lit("N/A").alias("decimals"),
        "attrs",
    )


def all_facts(facts: DataFrame) -> DataFrame:
    """Numeric and text facts together in one long table, from one pass over the facts."""
    return fact_rows(facts).drop("value_millions")


def fact_rows(facts: DataFrame) -> DataFrame:
    """Kept facts with their cleaned value and, for amounts, the value in millions.

    One projection serves both fact types, so the page extraction upstream runs
    once however many of these columns a job uses.
    """
    is_num = F.col("tag") == NUMERIC
    value = clean_number(F.col("text"))
    millions = _millions(value)
    return facts.select(
        "path", "file_name", "fact_pos", "tag",
        _attr_or("name", "Unknown").alias("name"),
        F.when(is_num, value).alias("value_num"),
        F.when(~is_num, F.col("text")).alias("value_text"),
        F.when(is_num, _attr_or("unitref", "Unknown")).otherwise(F.lit("N/A")).alias("unit"),
        F.when(is_num, _attr_or("decimals", "Unknown")).otherwise(F.lit("N/A")).alias("decimals"),
        "attrs",
        F.when(is_num, millions).alias("value_millions"),
    ).where(~is_num | F.col("value_num").isNotNull())


def clean_numbers(facts: DataFrame) -> DataFrame:
    """Every amount fact's raw text and whether it cleans to a plain number."""
    value = clean_number(F.col("text"))
    return facts.where(F.col("tag") == NUMERIC).select(
        "path", "fact_pos", F.col("text").alias("raw_text"), value.isNotNull().alias("kept"), value.alias("value_num")
    )


def _scale() -> Column:
    """Integer ``scale`` attribute: 0 when absent, null when not an integer."""
    raw = F.element_at(F.col("attrs"), F.lit("scale"))
    return F.when(raw.isNull(), F.lit(0)).when(raw.rlike(r"^\s*[-+]?[0-9]+\s*$"), F.trim(raw).try_cast("int"))


def _negative() -> Column:
    return F.coalesce(F.element_at(F.col("attrs"), F.lit("sign")) == "-", F.lit(False))


def _millions(value: Column) -> Column:
    amount = value * F.pow(F.lit(10.0), _scale()) / F.lit(1e6)
    return F.when(_negative(), -amount).otherwise(amount)


def normalize_millions(numeric: DataFrame) -> DataFrame:
    """Amounts in millions of USD: ``value * 10^scale / 10^6``, negated for ``sign="-"``."""
    return numeric.select(
        "path", "file_name", "fact_pos", "name", "value_num", _scale().alias("scale"),
        _negative().alias("negative"), _millions(F.col("value_num")).alias("value_millions"),
    )


def concept_fields(concept_map: DataFrame) -> DataFrame:
    """Distinct (name, field) pairs: a repeated mapping row counts once."""
    return concept_map.select("name", "field").distinct()


def fields_by_name(concept_map: DataFrame) -> DataFrame:
    """One row per concept name with the record fields it feeds.
    """
    return concept_fields(concept_map).groupBy("name").agg(F.collect_set("field").alias("fields"))


def mapped_facts(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Kept facts with the fields their name maps to (null when unmapped)."""
    return fact_rows(facts).join(fields_by_name(concept_map), "name", "left")


def statements_from_facts(facts: DataFrame, concept_map: DataFrame, pages: DataFrame) -> DataFrame:
    """The twelve-field record of every page: the first mapped fact per field by position.

    One aggregate per page picks, for every field, the value at the smallest
    position among the facts mapped to it (amounts for metrics, text for
    headers). All facts of a page come from one input row and so one task, so
    the partial aggregate already completes each page and only one row per page
    is shuffled.
    """
    mapped = mapped_facts(facts, concept_map)
    fields = F.col("fields")
    is_num = F.col("tag") == NUMERIC
    picks = [
        F.min_by("value_millions", F.when(is_num & F.array_contains(fields, m), F.col("fact_pos"))).alias(m)
        for m in METRIC_FIELDS
    ] + [
        F.min_by("value_text", F.when(~is_num & F.array_contains(fields, h), F.col("fact_pos"))).alias(h)
        for h in HEADER_FIELDS
    ]
    per_page = mapped.groupBy("path").agg(
        F.count(F.when(fields.isNotNull(), F.lit(1))).cast("int").alias("mapped_facts"), *picks
    )
    out = pages.select("path", "file_name").join(per_page, "path", "left")
    return out.select(
        "path", "file_name", *HEADER_FIELDS, *METRIC_FIELDS,
        F.coalesce(F.col("mapped_facts"), F.lit(0)).alias("mapped_facts"),
    )


def unmapped_concepts(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Fact names missing from the concept map, with fact and page counts."""
    names = concept_fields(concept_map).select("name").distinct()
    return (
        all_facts(facts).join(names, "name", "left_anti")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("facts"), F.countDistinct("path").alias("pages"))
    )


def field_coverage(records: DataFrame) -> DataFrame:
    """Share of pages whose record field is filled, exactly one row per field."""
    totals = records.agg(
        F.count(F.lit(1)).alias("pages"),
        *[F.count(F.col(f)).alias(f) for f in RECORD_FIELDS],
    )
    long = totals.unpivot(["pages"], list(RECORD_FIELDS), "field", "pages_with_value")
    return long.select(
        "field", "pages", F.col("pages_with_value").cast("bigint").alias("pages_with_value"),
        F.when(F.col("pages") > 0, F.col("pages_with_value") / F.col("pages")).alias("share"),
    )


def conflicting_facts(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Page and metric pairs with two or more distinct candidate amounts."""
    amounts = mapped_facts(facts, concept_map).where(F.col("tag") == NUMERIC).select(
        "path", "fact_pos", "value_millions",
        F.explode(F.filter("fields", lambda f: f.isin(*METRIC_FIELDS))).alias("field"),
    )
    return (
        amounts.groupBy("path", "field")
        .agg(
            F.count("value_millions").cast("int").alias("facts"),
            F.countDistinct("value_millions").cast("int").alias("distinct_values"),
            F.min_by(F.col("value_millions"), F.col("fact_pos")).alias("chosen_value"),
        )
        .where(F.col("distinct_values") >= 2)
    )
