"""Find and redact personal data: fixed formats, and look-alikes that boosted trees judge. Spark SQL functions only."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.sql_text import blocks, gather, hits, sql_string
from ledgerlake.session import cut_lineage

# The trees learn from all candidates, counted by their features. Lengths and counts from this on are alike to them,
# so the number of different candidates is bounded.
MOST = 31.0
# Of all candidates that the trees select, so many must be proven personal data.
PRECISION = 0.98
# Spark ML takes split points from a sample once there are more rows than the square of this number.
MAX_BINS = 1 << 12
TREES, DEPTH = 12, 3

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DIGITS = "regexp_replace(x.hit, '[^0-9]', '')"

# Kind, pattern, and what a match must also satisfy. The quantifiers never step back, which these
# formats don't need, so long runs of digits or letters are read once.
FORMATS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", f"x.hit rlike r'^{_PART}(?:\\.{_PART}){{3}}$'"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", f"length({_DIGITS}) between 16 and 19 and luhn_check({_DIGITS})"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", f"length({_DIGITS}) between 8 and 15"),
}
# Secrets: a value with a digit that is set under a telling name, and keys of published formats.
_NAME = r"""(?i:password|passwd|passphrase|pwd|secret|token|(?:api|access|auth)[ _-]?key)["']?\s{0,2}[:=]"""
_KEYS = (r"(?<![A-Za-z0-9])(?:A[KS]IA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36}|xox[abp]-[A-Za-z0-9-]{10,}+|AIza[A-Za-z0-9_-]{35})"
         r"(?![A-Za-z0-9])")
_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----"
SECRET = rf"""(?<={_NAME}\s{{0,2}}["']?)(?=[^\s"',;<>]{{0,99}}[0-9])[^\s"',;<>]{{8,}}+|{_KEYS}|{_PRIVATE_KEY}"""
# Texts with neither a name and its sign nor any of these parts hold no secret. Looking for the sign first is quick.
_SET = rf"[:=](?<={_NAME})"
_KEY_PARTS = ["AKIA", "ASIA", "gho_", "ghp_", "ghs_", "ghu_", "xoxa-", "xoxb-", "xoxp-", "AIza", "PRIVATE KEY"]

# Anything that might be an address or a number of a person, with up to 24 characters before it.
LOOKALIKES = {
    "likely_email": r"[^\s@,;<>]{1,64}+ ?(?:@|[(\[]at[)\]]) ?[^\s@,;<>]++",
    "likely_number": r"[+(]?[0-9](?:[\x20().-]{0,3}+[0-9]){6,}+",
}

# What the trees see of a candidate. What proves a format (the plus sign, the check digit, the dots of
# a domain or an address) is left out, so that they can judge candidates without that proof.
FEATURES = [
    "cast(x.kind = 'likely_email' as double)",
    "cast(length(x.hit) as double)",
    f"cast(length({_DIGITS}) as double)",
    "cast(length(regexp_replace(x.hit, '[^A-Za-z]', '')) as double)",
    "cast(size(split(x.hit, '[^0-9]+')) as double)",
    "cast(array_max(transform(split(x.hit, '[^0-9]+'), d -> length(d))) as double)",
    "cast(x.before rlike '[A-Za-z0-9]$' as double)",
    "cast(x.after rlike '^[A-Za-z0-9]' as double)",
    "cast(x.before rlike '[=:\"#/$] ?$' as double)",
    "cast(x.before rlike '(?i)(?:phone|mobile|call|tel|fax|e-?mail|contact|card|visa|account|address)' as double)",
]
_SPAN = "struct<kind: string, start: bigint, end: bigint>"


def _candidates(docs: DataFrame) -> DataFrame:
    """Add ``_proven`` (spans of the fixed formats), ``_secrets`` and ``_open`` (look-alikes with features and whether one is proven)."""
    text = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    text = text.withColumn("_mail", F.expr("if(_text rlike '@|[(\\\\[]at[)\\\\]]', _text, '')")).withColumn(
        "_numbers", F.expr(r"if(_text rlike r'[0-9][\x20().0-9-]{5}', _text, '')")
    )

    def spans(kind: str, source: str, pattern: str, test: str) -> str:
        return (f"transform(filter({hits(source, sql_string(pattern))}, x -> {test}),"
                f" x -> named_struct('kind', '{kind}', 'start', x.start, 'end', x.end))")

    proven = [spans(k, "_mail" if k == "email" else "_numbers", *form) for k, form in FORMATS.items()]
    around = [
        f"transform({hits('_mail' if k == 'likely_email' else '_numbers', f"r'{p}'")}, x -> named_struct('kind', '{k}',"
        " 'start', x.start, 'end', x.end, 'hit', x.hit,"
        " 'before', substring(_text, cast(greatest(0, x.start - 24) + 1 as int), cast(least(24, x.start) as int)),"
        " 'after', substring(_text, cast(x.end + 1 as int), 1)))"
        for k, p in LOOKALIKES.items()
    ]
    hint = " or ".join([f"contains(_text, '{part}')" for part in _KEY_PARTS] + [f"_text rlike {sql_string(_SET)}"])
    # Made once for each text: a look-alike is compared with the spans of blocks that it touches.
    proven_blocks = f"""transform({blocks('_proven')}, spans -> named_struct(
        'start', array_min(spans.start), 'end', array_max(spans.end), 'spans', spans))"""
    return (
        text.withColumn("_proven", F.expr(f"concat({', '.join(proven)})"))
        .withColumn("_hinted", F.expr(f"if({hint}, _text, '')"))
        .withColumn("_secrets", F.expr(spans("secret", "_hinted", SECRET, "true")))
        .withColumn("_near", F.expr(f"concat({', '.join(around)})"))
        .withColumn("_open", F.expr(f"""transform(array({proven_blocks}), known -> transform(_near, x -> named_struct(
            'kind', x.kind, 'start', x.start, 'end', x.end, 'features', array({', '.join(FEATURES)}),
            'proven', exists(known, b -> b.start < x.end and x.start < b.end
                                           and exists(b.spans, p -> p.start < x.end and x.start < p.end)))))[0]"""))
        .drop("_text", "_mail", "_numbers", "_near", "_hinted")
    )


def _tree_sql(lines: Iterator[str]) -> str:
    """SQL of one printed decision tree, from its next line on."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return f"{float(line.split()[1])!r}D"
    _, _, feature, _, limit = line.strip("()").split()
    low = _tree_sql(lines)
    next(lines)
    return f"if(x.features[{feature}] <= {float(limit.rstrip(')'))!r}D, {low}, {_tree_sql(lines)})"


def train_judge(found: DataFrame) -> str | None:
    """SQL condition on a look-alike ``x``: boosted trees above a calibrated threshold; None if there is nothing to learn.

    Look-alikes that hold a proven format are the examples to find, all others
    the counterexamples. All of them train the trees, and all of them set the lowest
    threshold with the wanted precision: the trees judge these very look-alikes and no others.
    """
    known = found.select(F.explode("_open").alias("x")).select(
        F.transform("x.features", lambda value: F.least(value, F.lit(MOST))).alias("features"),
        F.col("x.proven").cast("double").alias("label"),
    )
    counted = cut_lineage(
        known.groupBy("label", "features").agg(F.count(F.lit(1)).cast("double").alias("weight"))
        .orderBy("features", "label").withColumn("vector", array_to_vector("features"))
    )
    if counted.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(
        featuresCol="vector", labelCol="label", weightCol="weight", maxIter=TREES, maxDepth=DEPTH, maxBins=MAX_BINS, seed=0
    ).fit(counted)
    trees = [
        f"{weight!r}D * {_tree_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(model.trees, model.treeWeights)
    ]
    score = f"({' + '.join(trees)})"
    scored = counted.select(F.struct("features").alias("x"), "label", "weight").select(F.expr(score).alias("score"), "label", "weight")
    by_score = scored.groupBy(F.round("score", 3).alias("score")).agg(
        F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all")
    )
    right = total = 0
    threshold = None
    for row in by_score.orderBy(F.desc("score")).collect():
        right, total = right + row["right"], total + row["all"]
        if right >= PRECISION * total:
            threshold = row["score"]
    return None if threshold is None else f"{score} >= {threshold - 0.0005!r}D"


def personal_spans(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add ``base`` and ``spans``, arrays of ``(kind, start, end)`` in characters with the end exclusive, to every row.

    ``docs`` has a column ``text``. ``base`` holds every e-mail address, IP address, payment card number with
    a right check digit, and international phone number, from left to right for
    each kind; kinds may overlap. ``spans`` adds secrets (passwords, tokens and keys) and look-alikes: wide patterns
    propose addresses and numbers, and gradient-boosted trees, trained on this
    corpus, select those that look and stand like proven ones.

    Null and empty texts have no spans. Rows are never compared, so repeated rows
    and other columns stay as they are; columns named ``base`` or ``spans`` are replaced. Without ``keep_text`` the text is read
    once and dropped.
    """
    found = _candidates(docs.drop("base", "spans"))
    found = found if keep_text else cut_lineage(found.drop("text"))
    judge = train_judge(found)
    more = f"filter(_open, x -> not x.proven and {judge})" if judge else "slice(_open, 1, 0)"
    return (
        found.withColumnRenamed("_proven", "base")
        .withColumn("spans", F.expr(f"concat(base, _secrets, transform({more}, x -> named_struct('kind', x.kind, 'start', x.start, 'end', x.end)))"))
        .drop("_open", "_secrets")
    )


def personal_data_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: counts of the fixed formats, a digest of their places, and all spans as text."""

    def listed(spans: str):
        return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')")

    found = personal_spans(docs.select(F.col(id_col), F.col(text_col).alias("text")), keep_text=False)
    return found.select(
        id_col, *[F.expr(f"cast(size(filter(base, x -> x.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in FORMATS],
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"),
        F.expr("cast(size(filter(spans, x -> x.kind = 'secret')) as bigint)").alias("n_secret"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace personal data in column ``text`` by its kind in brackets; overlapping spans become one.

    Texts without personal data, null ones included, and all other columns stay as they are, whatever their names.
    """
    others = F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c != "text"])
    parts = gather(
        "array_sort(transform(spans, x -> named_struct('start', x.start, 'end', x.end, 'kind', x.kind)))",
        {"at": ("0L", "greatest(a.at, x.end)")},
        """if(x.start < a.at, cast(array() as array<string>), array(
            substring(text, cast(a.at + 1 as int), cast(x.start - a.at as int)), concat('[', upper(x.kind), ']')))""",
        "string",
    )
    cut = f"concat(array_join({parts}, ''), substring(text, cast(array_max(spans.end) + 1 as int)))"
    found = personal_spans(docs.select("text", others.alias("others")))
    redacted = F.expr(f"if(size(spans) > 0, {cut}, text)")
    return found.select([redacted.alias("text") if c == "text" else F.col("others").getField(c).alias(c) for c in docs.columns])
