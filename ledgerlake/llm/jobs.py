"""Each operator over its whole table: functions of ``(spark, root)``.

``root`` holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm import (
    decontamination, licenses, markov_states, mixing, near_duplicates, nearest_vectors, perplexity,
    personal_data, token_alignment, token_counts, url_filter,
)
from ledgerlake.session import cut_lineage
from ledgerlake.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity, its bounds and the verdict for every document."""
    return perplexity.quality_by_perplexity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the id of its class of near duplicates."""
    return near_duplicates.near_duplicate_classes(_table(spark, root, "documents"))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the word edits between them."""
    return decontamination.benchmark_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License notices of every document."""
    return licenses.license_summary(_table(spark, root, "documents"))


def personal_data_scan(spark: SparkSession, root: str) -> DataFrame:
    """Places of personal data in every document."""
    return personal_data.personal_data_summary(_table(spark, root, "documents"))


def rotating_weights(docs: DataFrame, source_col: str = "source") -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in the order of their names, null last."""
    place = F.row_number().over(Window.orderBy(F.col(source_col).asc_nulls_last()))
    return docs.select(source_col).distinct().withColumn("weight", (place - 1) % 3 + 1)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix of all sources takes from every document, and the output shards they go to."""
    sized = cut_lineage(
        _table(spark, root, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    )
    mixed = mixing.mix_sources(sized, rotating_weights(sized))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "source", "shards"
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Words and word pieces of every document."""
    return token_counts.token_counts(_table(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return token_alignment.alignment_summary(_table(spark, root, "documents"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document by a model of nine tenths of them; a checksum of the id holds out the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return markov_states.score_texts(_table(spark, root, "documents"), held_out)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, root, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rules and by what the pages of its template hold."""
    pages = _table(spark, root, "pages").select("page_id", "url", url_filter.page_label().alias("bad"))
    return url_filter.judge_urls(pages, label_col="bad")
