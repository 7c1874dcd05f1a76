"""Writers: stored tables, run snapshots, record exports, reports and status lists.

Every writer is idempotent for a given run: tables, exports and reports replace
what the previous load wrote, and a snapshot replaces only its own ``run_ts``
partition (earlier runs stay), so rerunning a stopped job gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.schemas import HEADER_FIELDS, SECTION_TABLES, SECTIONS
from ledgerlake.sources.tables import table_path


def write_tables(tables: dict[str, DataFrame], root: str) -> None:
    """Full refresh of the stored tables under ``root``."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(table_path(root, name))


def write_snapshots(ok_records: DataFrame, root: str, run_ts: str) -> None:
    """One flat snapshot dataset per statement category, partitioned by ``run_ts``.

    Dynamic partition overwrite replaces only this run's partition; an empty
    category writes no files.
    """
    for section, table in SECTION_TABLES.items():
        rows = ok_records.select(
            "file_name",
            F.col("company_name").alias("company"),
            "fiscal_year",
            *[F.col(m).cast("double") for m in SECTIONS[section]],
            F.lit(run_ts).alias("run_ts"),
        )
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "snappy")
            .partitionBy("run_ts")
            .parquet(f"{root.rstrip('/')}/snapshots/{table}")
        )


def read_snapshots(spark, root: str, table: str) -> DataFrame:
    ddl = "file_name string, company string, fiscal_year string, " + ", ".join(
        f"{m} double" for m in SECTIONS[[s for s, t in SECTION_TABLES.items() if t == table][0]]
    ) + ", run_ts string"
    return spark.read.schema(ddl).parquet(f"{root.rstrip('/')}/snapshots/{table}")


def nested_record() -> list:
    """The nested record columns (document_info and the three sections) from flat fields."""
    cols = [F.struct(*[F.col(h) for h in HEADER_FIELDS]).alias("document_info")]
    for section, metrics in SECTIONS.items():
        cols.append(F.struct(*[F.col(m) for m in metrics]).alias(section))
    return cols


def write_results_json(records: DataFrame, path: str) -> None:
    """Export every record with its file name as JSON lines, replacing the last export."""
    (
        records.select("file_name", *nested_record())
        .write.mode("overwrite")
        .option("ignoreNullFields", False)
        .json(path)
    )


def write_report(report: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Store a long report split by section, replacing the last one."""
    report.write.mode("overwrite").partitionBy("section").format(fmt).save(path)


def write_frame(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
