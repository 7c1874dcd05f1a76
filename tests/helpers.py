"""Small in-memory stores and records for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import records
from ledgerlake.schemas import HEADER_FIELDS, METRIC_FIELDS, RECORD_FIELDS

LOADED_AT = dt.datetime(2025, 1, 1)
RECORD_DDL = "file_name string, " + ", ".join(
    [f"{h} string" for h in HEADER_FIELDS] + [f"{m} double" for m in METRIC_FIELDS]
)


def record(file_name: str, company: str, year: str, **metrics) -> tuple:
    values = {m: metrics.get(m) for m in METRIC_FIELDS}
    return (file_name, company, year, "10-K", *[values[m] for m in METRIC_FIELDS])


def record_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RECORD_DDL)


def store(spark: SparkSession, rows: list[tuple]) -> tuple[DataFrame, dict[str, DataFrame]]:
    tables = records.build_tables(record_frame(spark, rows), LOADED_AT)
    return tables["filing_documents"], tables


# Three annual filings of one company with known report values (amounts in millions).
GOLDEN = [
    record("aapl-20200926.pdf", "Apple Inc.", "2020", revenue=274515.0, operating_income=66388.0,
           net_income=57411.0, total_assets=323888.0, total_liabilities=258549.0, total_equity=65339.0,
           operating_cash_flow=80674.0, investing_cash_flow=-4289.0, financing_cash_flow=-86820.0),
    record("aapl-20210925.pdf", "Apple Inc.", "2021", revenue=365817.0, operating_income=108949.0,
           net_income=94680.0, total_assets=351002.0, total_liabilities=287912.0, total_equity=63090.0,
           operating_cash_flow=104038.0, investing_cash_flow=-14545.0, financing_cash_flow=-93353.0),
    record("aapl-20220924.pdf", "Apple Inc.", "2022", revenue=394328.0, operating_income=119437.0,
           net_income=99803.0, total_assets=352755.0, total_liabilities=302083.0, total_equity=50672.0,
           operating_cash_flow=122151.0, investing_cash_flow=-22354.0, financing_cash_flow=-89068.0),
]

STAND_IN = record("broken.pdf", "Unknown", "2023", **{m: 0.0 for m in METRIC_FIELDS})

__all__ = ["GOLDEN", "LOADED_AT", "RECORD_DDL", "RECORD_FIELDS", "STAND_IN", "record", "record_frame", "store"]
