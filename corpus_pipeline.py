"""From raw documents to a training mix: quality, copies, benchmark leaks, personal data, source weights."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import decontamination, mixing, near_duplicates, perplexity, personal_data
from ledgerlake.llm.jobs import rotating_weights
from ledgerlake.session import job_dir
from ledgerlake.sources.tables import table_path


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that read unlike the trusted ones of their language."""
    return perplexity.keep_fluent(docs, spark.read.parquet(table_path(root, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_leaking(docs, spark.read.parquet(table_path(root, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row for each time that the mix takes a document, with its output shard."""
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    return mixing.write_order(mixing.mix_sources(sized, rotating_weights(docs)))


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_copy),
    ("benchmark_leaks", keep_unleaked),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``root``.

    Each stage's result is written to a folder of this run and read back, so a
    later failure repeats no earlier stage. The last stage's files are the result.

    Null and empty texts hold nothing to learn from and go in the first stage. Rows that
    share an id are judged as one text. An empty table gives an empty result. Other
    columns stay as they are, except that the mix sets its own ``size``,
    ``source_size``, ``target``, ``copy`` and ``shard``.
    """
    folder = f"{job_dir(spark, 'corpus_pipeline')}/{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(root, "documents"))
    for number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}_{name}")
        docs = spark.read.parquet(f"{folder}/{number}_{name}")
    return docs
