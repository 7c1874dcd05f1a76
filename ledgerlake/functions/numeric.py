"""Arithmetic expressions of the report and the stable document key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus, ASCII digits, optional fraction.
PLAIN_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"


def pct(numerator: Column, denominator: Column) -> Column:
    """``round(n / d * 100, 2)``, half away from zero; null for a zero or null operand."""
    return F.round(F.try_divide(numerator, denominator) * F.lit(100.0), 2)


def avg_billions(amount: Column) -> Column:
    """Mean of an amount in millions, expressed in billions and rounded to 2 places."""
    return F.round(F.avg(amount / F.lit(1000.0)), 2)


def stable_document_id(file_name: Column) -> Column:
    """First 15 hex digits of MD5(file_name) as a bigint: equal on every run, no shuffle."""
    return F.conv(F.substring(F.md5(F.encode(file_name, "UTF-8")), 1, 15), 16, 10).cast("bigint")


def clean_number(text: Column) -> Column:
    """Drop thousands commas and cast when the rest is a plain number, else null."""
    stripped = F.regexp_replace(text, ",", "")
    return F.when(stripped.rlike(PLAIN_NUMBER), stripped.try_cast("double"))
