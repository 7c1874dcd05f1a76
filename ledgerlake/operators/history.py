"""Past exports read as history: versions of each file's record, and the export behind each stored document."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.panel import one_statement_each
from ledgerlake.operators.records import flatten_record
from ledgerlake.schemas import HEADER_FIELDS, RECORD_FIELDS, SECTIONS


def record_version_history(exports: DataFrame) -> DataFrame:
    """One row per version of a file's record: an unbroken run of exports that agree in all twelve fields.

    A version holds from its first export to that of the next one. A record that
    returns to earlier values is a new version. A file has at most one row per
    export run, so the windows stay small.
    """
    flat = exports.select("file_name", "exported_at", F.struct(*flatten_record()).alias("record"))
    in_time = Window.partitionBy("file_name").orderBy("exported_at")
    changed = ~F.lag("record").over(in_time).eqNullSafe(F.col("record"))
    versions = (
        flat.withColumn("changed", changed.cast("int"))
        .withColumn("version", F.sum("changed").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
        .groupBy("file_name", "version")
        .agg(F.min("exported_at").alias("valid_from"), F.count(F.lit(1)).alias("exports"), F.first("record").alias("record"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("file_name").orderBy("version"))
    return versions.select("file_name", "version", "valid_from", following.alias("valid_to"), "exports", "record.*")


def stored_figure_sources(documents: DataFrame, tables: dict[str, DataFrame], exports: DataFrame) -> DataFrame:
    """For each document the latest export before its load that holds the same record, and the file if it is the only one.

    A document's record has its headers and its earliest row of each statement
    table. Exports are first reduced to one row per record with the times it was
    exported, at most one per export run. So a record that many files and documents
    share, like the stand-in of failed extractions, isn't joined row by row.
    """
    held = (
        exports.select("exported_at", "file_name", *flatten_record()).distinct()
        .groupBy(*RECORD_FIELDS, "exported_at").agg(F.count(F.lit(1)).alias("files"), F.max("file_name").alias("file_name"))
        .groupBy(*RECORD_FIELDS).agg(F.collect_list(F.struct("exported_at", "files", "file_name")).alias("runs"))
    )
    metrics = [F.col(f"{s}.{m}").alias(m) for s, names in SECTIONS.items() for m in names]
    stored = documents.select("id", "created_at", *HEADER_FIELDS).join(
        one_statement_each(tables, F.min_by), F.col("id") == F.col("document_id"), "left"
    ).select(F.col("id").alias("document_id"), "created_at", *HEADER_FIELDS, *metrics)
    same = F.lit(True)
    for field in RECORD_FIELDS:
        same = same & stored[field].eqNullSafe(held[field])
    last = F.array_max(F.filter("runs", lambda run: run["exported_at"] <= F.col("created_at")))
    return stored.join(held, same, "left").select("document_id", last.alias("run")).select(
        "document_id", "run.exported_at", F.coalesce("run.files", F.lit(0)).alias("files"),
        F.when(F.col("run.files") == 1, F.col("run.file_name")).alias("file_name"),
    )
