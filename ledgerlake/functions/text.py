"""Text clean-up expressions: white space, markup, entities and company-name keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end (Java's Unicode-aware \s includes the no-break space).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A tag starts with a letter, a slash or a mark; its quoted values may hold ">".
TAG_REST = r"""(?:(?:[^"'>]|"[^"]*"|'[^']*')*+>|[^>]*>)"""
_TAG = r"<[A-Za-z/!?]" + TAG_REST
# What browsers show for the character references 128 to 159.
_C1 = "".join(map(chr, range(128, 160)))
_C1_SHOWN = "".join(bytes([b]).decode("cp1252", "ignore") or chr(b) for b in range(128, 160))


def unicode_trim(text: Column) -> Column:
    """Trim Unicode white space, including no-break spaces and newlines, at both ends."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def strip_markup(html: Column) -> Column:
    """Remove every tag, keeping the text between tags."""
    return F.regexp_replace(html, _TAG, "")


def decode_entities(text: Column) -> Column:
    """Decode HTML character references (named, decimal and hex) on the JVM."""
    with_apos = F.regexp_replace(text, "&apos;", "'")
    decoded = F.call_function(
        "reflect", F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"), with_apos
    )
    return (
        F.when(text.rlike("&#(?:1[2-5][0-9]|[xX][89])"), F.translate(decoded, _C1, _C1_SHOWN))
        .when(text.contains("&"), decoded)
        .otherwise(text)
    )


def _icu(cls: str, method: str, *args: Column) -> Column:
    """A static ICU4J method (bundled with Spark for collations), called on the JVM."""
    return F.call_function("reflect", F.lit(cls), F.lit(method), *args)


def name_key(company_name: Column) -> Column:
    """Spelling-insensitive company key: NFKC, full case folding, '.' and ',' removed,
    white-space runs (no-break spaces included) collapsed to one space, trimmed."""
    nfkc = _icu("com.ibm.icu.text.Normalizer", "compose", company_name, F.lit(True))
    folded = _icu("com.ibm.icu.lang.UCharacter", "foldCase", nfkc, F.lit(True))
    spaced = F.regexp_replace(F.regexp_replace(folded, "[.,]", ""), r"(?U)\s+", " ")
    return F.when(company_name.isNotNull(), unicode_trim(spaced))
