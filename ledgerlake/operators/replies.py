"""Extraction replies: latest reply per file, parsing, fallbacks and statuses.

Replies are the messages of one extraction thread per file. Only the latest
assistant message counts; it is parsed as JSON into the twelve record fields on
the JVM (``try_parse_json`` and variant accessors), with a sorted list of reason
codes for anything that keeps the record out of the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import PLAIN_NUMBER
from ledgerlake.functions.text import unicode_trim
from ledgerlake.operators.layout import filter_computed
from ledgerlake.schemas import (
    FALLBACK_HEADER,
    FALLBACK_METRIC,
    HEADER_FIELDS,
    METRIC_FIELDS,
    RECORD_FIELDS,
    SECTIONS,
    STATUS_FALLBACK,
    STATUS_OK,
    STATUS_REJECTED,
)

# A JSON string literal (unrolled so long strings do not recurse in the regex engine).
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_STRUCTURAL = r"[^{}\[\]:,]"
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def latest_by_file(replies: DataFrame) -> DataFrame:
    """Every file named in the replies with its latest assistant message (nulls if none).

    Latest means greatest seq, then created_at, then message_id. Redelivered
    copies are identical rows, so a max over that key needs no de-duplication,
    and the aggregate is partial: a file with many messages is reduced on each
    task before the shuffle, which moves one row per file per task.
    """
    key = F.when(F.col("role") == "assistant", F.struct("seq", "created_at", "message_id"))
    return (
        replies.groupBy("file_name")
        .agg(F.max_by(F.struct("message_id", "seq", "created_at", "text"), key).alias("_m"))
        .select("file_name", "_m.message_id", "_m.seq", "_m.created_at", "_m.text")
    )


def latest_reply(replies: DataFrame) -> DataFrame:
    """Latest assistant message per file, for files that have one."""
    return latest_by_file(replies).where(F.col("message_id").isNotNull())


def _skeleton_length(text: Column) -> Column:
    """Number of structural characters outside string literals."""
    return F.length(F.regexp_replace(F.regexp_replace(text, _JSON_STRING, ""), _STRUCTURAL, ""))


def _kind(value: Column) -> Column:
    """Variant type name of a value, or null when the value is absent."""
    return F.schema_of_variant(value)


_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?$"
_WHOLE_STRING = r'''(?s)\A"(?:[^"\\]|\\.)*+"\z'''


def parse_json_value(text: Column) -> tuple[Column, Column]:
    """(variant, valid): the text must be exactly one JSON value after trimming.

    ``try_parse_json`` rejects truncation, fences, prose and repeated keys but
    ignores anything after the first complete value. So the text must also end
    where a value of the parsed type ends (``}`` for an object, ``]`` for an
    array; a string, number or literal must be the whole text), and
    its structural characters outside strings must be exactly those of the
    parsed value.
    """
    trimmed = unicode_trim(text)
    value = F.try_parse_json(trimmed)
    kind = F.schema_of_variant(value)
    same_structure = _skeleton_length(trimmed) == _skeleton_length(F.to_json(value))
    ends_right = (
        F.when(kind.startswith("OBJECT"), trimmed.endswith("}"))
        .when(kind.startswith("ARRAY"), trimmed.endswith("]"))
        .when(kind == "STRING", trimmed.rlike(_WHOLE_STRING))
        .when(kind.rlike(_NUMBER_TYPE), trimmed.rlike(_JSON_NUMBER))
        .otherwise(trimmed.isin("true", "false", "null"))
    )
    valid = value.isNotNull() & same_structure & ends_right
    return value, F.coalesce(valid, F.lit(False))


def _metric(value: Column, kind: Column) -> tuple[Column, Column]:
    """(double, bad) for one metric value present in its section, given its variant type."""
    as_text = unicode_trim(F.try_variant_get(value, "$", "string"))
    is_number = kind.rlike(_NUMBER_TYPE)
    is_null = kind == "VOID"
    is_plain_text = (kind == "STRING") & as_text.rlike(PLAIN_NUMBER)
    number = (
        F.when(is_number, F.try_variant_get(value, "$", "double"))
        .when(is_plain_text, as_text.try_cast("double"))
    )
    bad = ~(is_number | is_null | is_plain_text)
    return number, bad


def parse_records(latest: DataFrame) -> DataFrame:
    """Parse each latest reply into the record fields, ``valid_json`` and ``reasons``.

    Built in stages so every lookup is computed once per row: the parsed value;
    then each section, header and metric looked up in it; then their variant
    types; then fields and reason codes from those columns.
    """
    value, valid = parse_json_value(F.col("text"))
    parsed = latest.select("file_name", value.alias("_v"), valid.alias("valid_json"))

    v = F.col("_v")
    lookups = [F.try_variant_get(v, f"$.{s}", "variant").alias(f"_s_{s}") for s in ("document_info", *SECTIONS)]
    lookups += [F.try_variant_get(v, f"$.document_info.{h}", "variant").alias(f"_h_{h}") for h in HEADER_FIELDS]
    lookups += [
        F.try_variant_get(v, f"$.{s}.{m}", "variant").alias(f"_m_{m}") for s, ms in SECTIONS.items() for m in ms
    ]
    looked = parsed.select("file_name", "valid_json", _kind(v).alias("_k_top"), *lookups)

    value_cols = [c for c in looked.columns if c.startswith(("_s_", "_h_", "_m_"))]
    typed = looked.select("*", *[_kind(F.col(c)).alias(f"_k{c}") for c in value_cols])

    def kind_of(col: str) -> Column:
        return F.col(f"_k{col}")

    def is_object(col: str) -> Column:
        return F.coalesce(kind_of(col).startswith("OBJECT"), F.lit(False))

    reasons: list[Column] = []
    fields: dict[str, Column] = {}
    info_ok = is_object("_s_document_info")
    reasons.append(F.when(~info_ok, F.lit("section:document_info")))
    for h in HEADER_FIELDS:
        col, kind = f"_h_{h}", kind_of(f"_h_{h}")
        good = F.coalesce(
            info_ok & F.col(col).isNotNull() & ((kind == "STRING") | kind.rlike(_NUMBER_TYPE)), F.lit(False)
        )
        reasons.append(F.when(~good, F.lit(f"header:{h}")))
        fields[h] = F.when(good, F.try_variant_get(F.col(col), "$", "string"))

    for section, metrics in SECTIONS.items():
        present = is_object(f"_s_{section}")
        reasons.append(F.when(~present, F.lit(f"section:{section}")))
        for m in metrics:
            mv = F.col(f"_m_{m}")
            number, bad = _metric(mv, kind_of(f"_m_{m}"))
            reasons.append(F.when(present & mv.isNull(), F.lit(f"metric:{m}")))
            reasons.append(F.when(present & mv.isNotNull() & bad, F.lit(f"value:{m}")))
            fields[m] = F.when(present & mv.isNotNull() & ~bad, number)

    top_object = F.coalesce(F.col("_k_top").startswith("OBJECT"), F.lit(False))
    object_reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*reasons))))
    all_reasons = (
        F.when(~F.col("valid_json"), F.array().cast("array<string>"))
        .when(~top_object, F.array(F.lit("not_object")))
        .otherwise(object_reasons)
    )
    usable = F.col("valid_json") & top_object
    return typed.select(
        "file_name",
        "valid_json",
        *[F.when(usable, fields[f]).alias(f) for f in HEADER_FIELDS],
        *[F.when(usable, fields[f]).cast("double").alias(f) for f in METRIC_FIELDS],
        all_reasons.alias("reasons"),
    )


def _fallback_values() -> list[Column]:
    return [F.lit(FALLBACK_HEADER[h]).alias(h) for h in HEADER_FIELDS] + [
        F.lit(FALLBACK_METRIC).alias(m) for m in METRIC_FIELDS
    ]


def file_records(replies: DataFrame) -> DataFrame:
    """One row per file named in the replies: parsed fields, fallback flag, status, reasons.

    Files with no assistant message, or whose latest reply is not valid JSON,
    take the zero-filled stand-in record. Others keep their parsed fields;
    status is ``rejected`` when any reason is recorded, else ``ok``.
    """
    return records_from_latest(latest_by_file(replies))


def records_from_latest(latest: DataFrame) -> DataFrame:
    """Records from one row per file holding its latest reply ``text`` (null when none)."""
    parsed = parse_records(latest)
    fallback = ~F.col("valid_json")
    stand_in = dict(zip(RECORD_FIELDS, _fallback_values()))
    status = (
        F.when(fallback, F.lit(STATUS_FALLBACK))
        .when(F.size("reasons") > 0, F.lit(STATUS_REJECTED))
        .otherwise(F.lit(STATUS_OK))
    )
    return parsed.select(
        "file_name",
        fallback.alias("is_fallback"),
        status.alias("status"),
        *[F.when(fallback, stand_in[f]).otherwise(F.col(f)).alias(f) for f in RECORD_FIELDS],
        F.when(fallback, F.array().cast("array<string>")).otherwise(F.col("reasons")).alias("reasons"),
    )


def fallback_records(replies: DataFrame) -> DataFrame:
    """Every file with a record, the stand-in substituted where no usable reply exists."""
    return file_records(replies).select("file_name", "is_fallback", *RECORD_FIELDS)


def validate_records(parsed: DataFrame) -> DataFrame:
    """Valid-JSON records with ``accepted`` (no reasons) and their reasons."""
    return filter_computed(parsed, F.col("valid_json")).select(
        "file_name", (F.size("reasons") == 0).alias("accepted"), "reasons"
    )


def processing_summary(records: DataFrame) -> DataFrame:
    """One status line per file: fiscal year and ok, fallback or rejected."""
    return records.select("file_name", "fiscal_year", "status")


def processing_status_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("status").agg(F.count(F.lit(1)).alias("files"))


def reject_reason_counts(parsed: DataFrame) -> DataFrame:
    """Rejected files per reason; a file with several reasons counts under each.

    Only valid replies that are refused carry reasons, so exploding the reason
    lists needs no status filter. ``explode_outer`` and a filter on the exploded
    value keep the planner from inferring a non-empty-list filter below the
    parse, which would evaluate the parse twice.
    """
    return (
        parsed.select(F.explode_outer("reasons").alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("files"))
    )


LATEST_REPLY_SQL = """
SELECT DISTINCT ON (file_name) file_name, message_id, seq, created_at, text
FROM assistant_replies WHERE role = 'assistant'
ORDER BY file_name, seq DESC, created_at DESC, message_id DESC
"""
