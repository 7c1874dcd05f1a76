"""Judge URLs by fixed rules and, beyond them, by the path templates of each host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.sql_text import ascii_lower
from ledgerlake.session import cut_lineage

# Host, start of the path, verdict. A rule holds for the host and all below it.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
# Words in a host's name that mark pages nobody should train on.
BAD_HOST_WORDS = ["adult", "casino", "porn", "spam", "xxx"]
# Whole words that speak against a page: one in its URL, or this many in its HTML.
BAD_WORDS = [*BAD_HOST_WORDS, "bets", "betting", "gambling", "jackpot", "pills", "poker", "viagra"]
BAD_MENTIONS = 3

# Branches whose share of bad pages differs from that of their siblings by fewer standard errors are merged.
SAME_ERRORS = 2.0
# Pages that a template's own labels are weighed against, and from which smoothed share on it is rejected.
PRIOR_PAGES, REJECTED_SHARE = 5.0, 0.5


def with_parts(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` and ``path``; both are empty for null and for URLs without ``://``."""
    rest = F.expr(f"if(instr({url_col}, '://') > 0, substring({url_col}, instr({url_col}, '://') + 3), '')")
    rest = F.coalesce(rest, F.lit(""))
    return pages.withColumns({
        "host": ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    })


def page_label(url_col: str = "url", html_col: str = "html") -> Column:
    """1 for a page whose URL or HTML has bad words, 0 for other pages with HTML, null where only a clean URL is known."""
    word = f"(?i)(?<![a-z])(?:{'|'.join(BAD_WORDS)})(?![a-z])"
    html = F.col(html_col).cast("string")
    return (
        F.when(F.col(url_col).rlike(word) | (F.regexp_count(html, F.lit(word)) >= BAD_MENTIONS), 1).when(html != "", 0)
    )


def rule_of(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null where none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, said in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        name, verdict = F.when(fits, host + path).otherwise(name), F.when(fits, said).otherwise(verdict)
    return name, verdict


def _names() -> Column:
    """The names of a path, with numbers and long codes as wildcards."""
    return F.split(F.regexp_replace(F.expr("substring(path, 2)"), r"[0-9a-fA-F-]{16,}|[0-9]+", "*"), "/")


def _split_level(tree: DataFrame) -> DataFrame:
    """Extend the templates of ``tree`` by column ``name``, siblings with like labels as one wildcard."""
    branch = tree.groupBy("host", "template", "name").agg(F.sum("known").alias("known"), F.sum("bad").alias("bad"))
    place = branch.groupBy("host", "template").agg(F.sum("known").alias("_known"), F.sum("bad").alias("_bad"))
    share, others = F.try_divide("_bad", "_known"), F.col("_known") - F.col("known")
    error = F.sqrt(F.greatest(share * (1 - share), F.lit(0.01)) * (F.try_divide(F.lit(1), "known") + F.try_divide(F.lit(1), others)))
    # Null, and so not alike, where all siblings have no label.
    alike = F.abs(F.try_divide("bad", "known") - F.try_divide(F.col("_bad") - F.col("bad"), others)) < SAME_ERRORS * error
    named = branch.join(place, ["host", "template"]).select(
        "host", "template", "name", F.when((F.col("known") == 0) | alike, "*").otherwise(F.col("name")).alias("_as")
    )
    return tree.join(named, ["host", "template", "name"]).withColumn("template", F.concat("template", F.lit("/"), "_as")).drop("_as")


def path_templates(urls: DataFrame) -> DataFrame:
    """``(host, shape, template, bad_share)`` for each path shape of each host.

    ``urls`` has ``host``, ``shape`` (see ``judge_urls``) and ``bad``: 1, 0, or null where no label is known.
    Level by level from the top, labelled branches that are as good or bad as their
    labelled siblings become one wildcard, together with all unlabelled names. A
    labelled branch that differs stays on its own, however many siblings it has. A
    template is split further while only some of its pages are known to be bad and
    its paths go on. What is left is the host's template tree. Shares are smoothed
    with that of all labelled pages.
    """
    tree = urls.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("pages"), F.count("bad").alias("known"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")
    )
    tree, level = cut_lineage(tree.withColumn("template", F.lit(""))), 0
    done = tree.limit(0)
    while True:
        mixed = tree.groupBy("host", "template").agg(
            ((F.sum("bad") > 0) & (F.sum("bad") < F.sum("pages")) & (F.max(F.size("shape")) > level)).alias("_mixed")
        )
        marked = cut_lineage(tree.join(mixed, ["host", "template"]))
        done = done.unionByName(marked.where("not _mixed").drop("_mixed"))
        tree = marked.where("_mixed").drop("_mixed")
        if tree.isEmpty():
            break
        name = F.coalesce(F.get("shape", F.lit(level)), F.lit(""))
        tree, level = _split_level(tree.withColumn("name", name)).drop("name"), level + 1
    tree = cut_lineage(done)
    overall = tree.agg(F.coalesce(F.try_divide(F.sum("bad"), F.sum("known")), F.lit(0.0)).alias("_usual"))
    shares = tree.groupBy("host", "template").agg(F.sum("known").alias("_k"), F.sum("bad").alias("_b")).join(F.broadcast(overall))
    prior = F.least(F.col("_usual"), F.lit(REJECTED_SHARE - 0.1))
    return tree.join(
        shares.select("host", "template", ((F.col("_b") + PRIOR_PAGES * prior) / (F.col("_k") + PRIOR_PAGES)).alias("bad_share")),
        ["host", "template"],
    ).select("host", "shape", "template", "bad_share")


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, id_col: str = "page_id", url_col: str = "url",
    label_col: str | None = None,
) -> DataFrame:
    """``(<id_col>, host, path, rule, verdict, template, bad_share)`` for every row.

    The longest fitting rule decides. Elsewhere the verdict is that of the path's
    template on its host: ``block`` if the smoothed share of bad pages among its
    labelled ones is a half or more. Labels are those of ``label_col`` (1 bad, 0
    good, null unknown; see ``page_label``), and 1 for all pages of hosts whose name
    has a word that marks bad sites. Pages without either count as their rule says.
    URLs without a host are allowed.
    Repeated rows are judged each.
    """
    name, verdict = rule_of(rules)
    bad_name = F.lit(False)
    for word in BAD_HOST_WORDS:
        bad_name = bad_name | F.col("host").contains(word)
    label = F.col(label_col) if label_col else F.lit(None)
    urls = with_parts(pages.select(F.col(id_col), F.col(url_col).alias("url"), label.cast("int").alias("_label"))).select(
        id_col, "host", "path", name.alias("rule"), verdict.alias("_said"), _names().alias("shape"), "_label"
    )
    urls = cut_lineage(urls)
    bad = F.when(bad_name, 1).otherwise(F.coalesce("_label", (F.col("_said") == "block").cast("int")))
    judged = path_templates(urls.where("host != ''").select("host", "shape", bad.alias("bad")))
    return urls.join(judged, ["host", "shape"], "left").select(
        id_col, "host", "path", "rule",
        F.coalesce("_said", F.when(F.col("bad_share") >= REJECTED_SHARE, "block").otherwise("allow")).alias("verdict"),
        "template", "bad_share",
    )
