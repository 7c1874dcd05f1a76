"""Which report files the next extraction run must send to the model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.replies import latest_by_file, records_from_latest
from ledgerlake.schemas import STATUS_OK


def extraction_worklist(batch: DataFrame, messages: DataFrame) -> DataFrame:
    """Files of ``batch`` without a usable reply to their present content, with the first reason that applies.

    ``no_reply``: no assistant message; ``changed``: the file is newer than its latest reply;
    ``fallback`` and ``rejected``: the latest reply is no JSON or breaks a rule. Redelivered messages
    count once. Threads of files outside the batch are left out before any reply is parsed.
    """
    threads = messages.join(batch.select("file_name"), "file_name", "left_semi")
    latest = latest_by_file(threads).where("message_id is not null")
    status = records_from_latest(latest).select("file_name", "status")
    answers = threads.where("role = 'assistant'").groupBy("file_name").agg(
        F.max_by("created_at", F.struct("seq", "created_at", "message_id")).alias("replied_at"),
        F.countDistinct("message_id").alias("replies"),
    )
    reason = (
        F.when(F.col("replied_at").isNull(), "no_reply")
        .when(F.col("modification_time") > F.col("replied_at"), "changed")
        .when(F.col("status") != STATUS_OK, F.col("status"))
    )
    return (
        batch.select("file_name", "path", "modification_time").join(answers, "file_name", "left").join(status, "file_name", "left")
        .select("file_name", "path", reason.alias("reason"), "replied_at", F.coalesce("replies", F.lit(0)).alias("replies"))
        .where("reason is not null")
    )
