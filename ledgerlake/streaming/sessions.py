"""Sessions of extraction messages, kept current as messages arrive in any order.

Messages created within one minute of the clock always share a session. So each
micro-batch is reduced to one row per file and minute, and sessions follow from
those rows alone: a late message changes its minute, and with it the sessions
that it extends or joins. The stream remembers every message id, however old,
and drops messages delivered again. A micro-batch writes its own folder, which a
retry replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.sources import sinks
from ledgerlake.streaming.sources import stream_table

MINUTES_DDL = "file_name string, minute timestamp, started_at timestamp, ended_at timestamp, messages bigint, replies bigint"
SESSIONS_DDL = MINUTES_DDL.replace("minute timestamp, ", "")


def _merged(rows: DataFrame, *by: str) -> DataFrame:
    """First and last message and the counts of all rows that share ``by``."""
    return rows.groupBy(*by).agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("messages").alias("messages"), F.sum("replies").alias("replies"),
    )


def active_minutes(messages: DataFrame) -> DataFrame:
    """One row per file and minute with messages. Each message must come once."""
    rows = messages.select(
        "file_name", F.date_trunc("minute", "created_at").alias("minute"),
        F.col("created_at").alias("started_at"), F.col("created_at").alias("ended_at"),
        F.lit(1).alias("messages"), F.when(F.col("role") == "assistant", 1).otherwise(0).alias("replies"),
    )
    return _merged(rows, "file_name", "minute")


def sessions_of_minutes(minutes: DataFrame) -> DataFrame:
    """Sessions: runs of one file's messages, each less than a minute after the one before.

    ``minutes`` may hold several rows for a minute. A file with very many
    messages is as many rows here as it had active minutes.
    """
    in_order = Window.partitionBy("file_name").orderBy("minute")
    whole = _merged(minutes, "file_name", "minute")
    before = F.lag("ended_at").over(in_order)
    begins = F.when(F.col("started_at") < before + F.expr("INTERVAL 1 MINUTE"), 0).otherwise(1)
    numbered = whole.withColumn("_begins", begins).withColumn("_session", F.sum("_begins").over(in_order))
    return _merged(numbered, "file_name", "_session").drop("_session")


def _write_minutes(out_root: str):
    def write(messages: DataFrame, epoch: int) -> None:
        sinks.write_frame(active_minutes(messages), f"{out_root}/minutes/epoch={epoch}")

    return write


def run_session_stream(spark: SparkSession, root: str, out_root: str, files_per_batch: int | None = None) -> None:
    """Take in every message file available now; a restart goes on after the last finished micro-batch."""
    messages = stream_table(spark, root, "assistant_replies", files_per_batch)
    query = (
        messages.select("message_id", "file_name", "role", "created_at").dropDuplicates(["message_id"])
        .writeStream.option("checkpointLocation", f"{out_root}/checkpoint")
        .foreachBatch(_write_minutes(out_root))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_reply_sessions(spark: SparkSession, root: str, out_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Take in new messages, then replace the table of sessions and read it back."""
    run_session_stream(spark, root, out_root, files_per_batch)
    minutes = spark.read.schema(MINUTES_DDL).parquet(f"{out_root}/minutes")
    sinks.write_frame(sessions_of_minutes(minutes), f"{out_root}/sessions")
    return spark.read.schema(SESSIONS_DDL).parquet(f"{out_root}/sessions")
