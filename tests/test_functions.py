"""Column expressions against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlake.functions import clean_number, name_key, pct

NUMBER_TEXT = st.text(alphabet="0123456789,.-+ e()١٢ ", max_size=10)
NAME_TEXT = st.text(
    alphabet="AaBbÉéßẞİıŁł.,&-   \t\nＡｂ１Ⅻﬁ", max_size=16
)


def python_clean(text: str):
    s = text.replace(",", "")
    return float(s) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", s) else None


def python_key(name: str) -> str:
    k = unicodedata.normalize("NFKC", name).casefold().replace(".", "").replace(",", "")
    return re.sub(r"\s+", " ", k).strip()


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(NUMBER_TEXT, min_size=1, max_size=60))
def test_clean_number_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(clean_number(df.t).alias("v")).collect()]
    assert got == [python_clean(t) for t in texts]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(names=st.lists(NAME_TEXT, min_size=1, max_size=60))
def test_name_key_matches_rule(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.k for r in df.select(name_key(df.n).alias("k")).collect()]
    assert got == [python_key(n) for n in names]


def test_pct_rounds_half_away_from_zero_and_nulls_zero_bases(spark):
    rows = [(1.0, 32.0), (-1.0, 32.0), (1.0, 0.0), (None, 2.0), (2.0, None), (57411.0, 274515.0)]
    df = spark.createDataFrame(rows, "n double, d double")
    got = [r.p for r in df.select(pct(df.n, df.d).alias("p")).collect()]
    assert got == [3.13, -3.13, None, None, None, 20.91]
