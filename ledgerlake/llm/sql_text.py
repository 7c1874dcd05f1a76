"""Text expressions shared by the operators that run on Spark SQL functions alone."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that are gathered in one array before it joins the others.
BLOCK = 100


def ascii_lower(text: Column) -> Column:
    """A-Z as a-z; other letters stay as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sql_string(text: str) -> str:
    """SQL literal of a text."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def length(text: str) -> str:
    return f"length({text})"


def blocks(array: str) -> str:
    """SQL for an array cut into parts of up to ``BLOCK`` elements; the array is made once."""
    return (f"transform(array({array}), whole -> transform(sequence(0, size(whole) div {BLOCK}),"
            f" k -> slice(whole, k * {BLOCK} + 1, {BLOCK})))[0]")


def gather(array: str, state: dict[str, tuple[str, str]], gives: str, kind: str) -> str:
    """SQL that reads an array from left to right and joins what its elements give.

    ``state`` has the first value and the next one of each variable. In the next values
    and in ``gives``, an array of type ``kind``, ``x`` is the element and ``a`` holds the variables
    before it. The results grow in blocks, as Spark copies an array for each element added.
    """
    def struct(fields: dict[str, str]) -> str:
        return "named_struct(" + ", ".join(f"'{name}', {value}" for name, value in fields.items()) + ")"

    first = struct({name: value for name, (value, _) in state.items()} | {"found": f"cast(array() as array<array<{kind}>>)"})
    begin = struct({name: f"b.{name}" for name in state} | {"found": f"cast(array() as array<{kind}>)"})
    step = struct({name: value for name, (_, value) in state.items()} | {"found": f"concat(a.found, {gives})"})
    end = struct({name: f"r.{name}" for name in state} | {"found": "array_append(b.found, r.found)"})
    return f"""aggregate({blocks(array)}, {first},
        (b, part) -> transform(array(aggregate(part, {begin}, (a, x) -> {step})), r -> {end})[0],
        b -> flatten(b.found))"""


def hits(text: str, pattern: str, size: Callable[[str], str] = length) -> str:
    """SQL for all matches of ``pattern`` in ``text``, from left to right: an array of ``(start, end, hit)``.

    Both arguments are SQL expressions. Positions count what ``size``, which makes
    SQL from SQL, measures: characters unless told otherwise. The pieces between the matches come from a
    split at the same pattern, so positions need no second search.
    """
    gap, hit = size("x.gap"), size("x.hit")
    pieces = f"""zip_with(slice(split({text}, {pattern}, -1), 1, size(regexp_extract_all({text}, {pattern}, 0))),
                 regexp_extract_all({text}, {pattern}, 0), (g, h) -> named_struct('gap', g, 'hit', h))"""
    return gather(
        pieces, {"at": ("0L", f"a.at + {gap} + {hit}")},
        f"array(named_struct('start', a.at + {gap}, 'end', a.at + {gap} + {hit}, 'hit', x.hit))",
        "struct<start: bigint, end: bigint, hit: string>",
    )
