"""Connectors for filing files on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_filings(spark: SparkSession, paths: str | list[str], glob: str = "*.pdf", recursive: bool = True) -> DataFrame:
    """Filing files as a listing with bytes: ``path, modification_time, length, content``.

    The name filter is applied while listing, so other files are never opened.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(paths).select("path", "modificationTime", "length", "content").withColumnRenamed(
        "modificationTime", "modification_time"
    )


def read_pages(spark: SparkSession, paths: str | list[str], glob: str = "*.htm*", recursive: bool = True) -> DataFrame:
    """Report pages read whole, one row per file: ``path, file_name, html``."""
    reader = spark.read.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    pages = reader.text(paths, wholetext=True)
    return pages.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("html"),
    )
