"""Facts extracted continuously from report pages as new HTML files land.

Fact extraction is row-local (each page is one row and needs no other page), so
it runs directly on the stream and appends to a Parquet file sink. The sink's
commit log and the source checkpoint make every page contribute its facts
exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import facts
from ledgerlake.streaming.sources import stream_table

FACTS_DDL = (
    "path string, file_name string, fact_pos int, tag string, name string, value_num double, "
    "value_text string, unit string, decimals string, attrs map<string,string>"
)


def run_fact_stream(spark: SparkSession, root: str, out_root: str, files_per_batch: int | None = None) -> None:
    pages = stream_table(spark, root, "ixbrl_html", files_per_batch)
    query = (
        facts.all_facts(facts.extract_facts(pages))
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out_root}/checkpoint")
        .option("path", f"{out_root}/facts")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_html_facts(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    run_fact_stream(spark, root, out_root)
    return spark.read.schema(FACTS_DDL).parquet(f"{out_root}/facts")
