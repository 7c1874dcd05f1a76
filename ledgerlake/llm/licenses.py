"""Find license notices in texts by ordered signature rules, on Spark SQL functions alone."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.sql_text import ascii_lower, gather, hits

# Phrases that always count, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Label, a word that the text must hold, and the name as a regular expression, versions before
# plain names. They are matched in lower case with one space between words and no punctuation.
NAMES = [
    ("mit", "mit", "mit(?: x11)?"),
    ("mit", "expat", "expat"),
    ("mit-0", "mit 0", "mit (?:0|no attribution)"),
    ("apache-1", "apache", "apache (?:software )?(?:license )?(?:version |v)?1(?: [01])?"),
    ("apache-2", "apache", "apache (?:software )?(?:license )?(?:version |v ?)?2(?: 0)?"),
    ("bsd", "bsd", "bsd(?: style)?"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("0bsd", "bsd", "(?:0bsd|zero clause bsd|bsd zero clause)"),
    ("gpl-1", "gpl", "(?:gnu )?gpl ?(?:version |v)?1(?: 0)?"),
    ("gpl-2", "gpl", "(?:gnu )?gpl ?(?:version |v)?2(?: 0)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl ?(?:version |v)?3(?: 0)?"),
    ("gpl-2", "general public", "(?:gnu )?general public license (?:version |v)2(?: 0)?"),
    ("gpl-3", "general public", "(?:gnu )?general public license (?:version |v)3(?: 0)?"),
    ("gpl", "general public", "(?:gnu )?general public"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("lgpl-2", "library general", "(?:gnu )?library general public"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl ?(?:version |v)?2 1"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public license (?:version |v)2 1"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl ?(?:version |v)?3(?: 0)?"),
    ("lgpl-3", "lesser", "(?:gnu )?lesser general public license (?:version |v)3(?: 0)?"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("agpl-3", "affero", "(?:gnu )?affero general public(?: license (?:version |v)3(?: 0)?)?"),
    ("agpl-3", "agpl", "(?:gnu )?agpl ?(?:(?:version |v)?3(?: 0)?)?"),
    ("gfdl", "documentation", "(?:gnu )?free documentation"),
    ("gfdl", "gfdl", "(?:gnu )?gfdl"),
    ("mpl-1", "mozilla", "mozilla public(?: license)? (?:version |v)?1(?: [01])?"),
    ("mpl-2", "mozilla", "mozilla public(?: license)? (?:version |v)?2(?: 0)?"),
    ("mpl-2", "mpl", "mpl (?:version |v)?2(?: 0)?"),
    ("epl-1", "eclipse", "eclipse public(?: license)? (?:version |v)?1(?: 0)?"),
    ("epl-2", "eclipse", "eclipse public(?: license)? (?:version |v)?2(?: 0)?"),
    ("edl-1", "eclipse", "eclipse distribution"),
    ("cddl", "cddl", "cddl(?: (?:version |v)?1(?: [01])?)?"),
    ("cddl", "common development", "common development and distribution"),
    ("cpl-1", "common public", "common public"),
    ("ipl-1", "ibm", "ibm public"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("libpng", "libpng", "libpng"),
    ("boost-1", "boost", "boost software"),
    ("artistic-1", "artistic", "artistic(?: license)?(?: (?:version |v)?1(?: 0)?)?"),
    ("artistic-2", "artistic", "artistic(?: license)? (?:version |v)?2(?: 0)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer", "beer ?ware"),
    ("postgresql", "postgresql", "postgresql"),
    ("python-2", "python", "python software foundation"),
    ("psf-2", "psf", "psf(?: (?:version |v)?2)?"),
    ("php-3", "php", "php(?: license)?(?: (?:version |v)?3(?: 01?)?)?"),
    ("ruby", "ruby", "ruby"),
    ("openssl", "openssl", "openssl"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)?"),
    ("ms-pl", "microsoft", "microsoft public"),
    ("ms-rl", "microsoft", "microsoft reciprocal"),
    ("eupl-1", "european", "european union public"),
    ("eupl-1", "eupl", "eupl(?: (?:version |v)?1(?: [012])?)?"),
    ("osl-3", "open software", "open software"),
    ("afl-3", "academic free", "academic free"),
    ("ofl-1", "open font", "(?:sil )?open font"),
    ("ofl-1", "ofl", "(?:sil )?ofl(?: 1 1)?"),
    ("odbl", "database", "(?:odc )?open database"),
    ("odc-by", "odc", "odc (?:by|attribution)"),
    ("pddl", "public domain dedication", "(?:odc )?public domain dedication and"),
    ("cecill", "cecill", "cecill(?: (?:b|c|2(?: [01])?))?"),
    ("elastic-2", "elastic", "elastic(?: license)?(?: (?:version |v)?2(?: 0)?)?"),
    ("sspl-1", "server side", "server side public"),
    ("busl-1", "business source", "business source"),
    ("openrail", "rail", "(?:creativeml |bigscience )?(?:open )?rail(?: m)?"),
    ("llama", "llama", "llama [0-9](?: [0-9])? community"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "cc zero", "cc zero"),
    ("cc-by", "cc by", "cc by(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by sa", "cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by nd", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by nc", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by nc sa", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by nc nd", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by", "commons attribution", "creative commons attribution(?: [1-4] [05])?"),
    ("cc-by-sa", "sharealike", "creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by-sa", "share alike", "creative commons attribution share alike(?: [1-4] [05])?"),
    ("cc-by-nd", "noderiv", "creative commons attribution noderiv(?:ative)?s?(?: [1-4] [05])?"),
    ("cc-by-nc", "noncommercial", "creative commons attribution noncommercial(?: [1-4] [05])?"),
    ("cc-by-nc", "non commercial", "creative commons attribution non commercial(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "noncommercial sharealike", "creative commons attribution noncommercial sharealike(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "noncommercial noderiv", "creative commons attribution noncommercial noderiv(?:ative)?s?(?: [1-4] [05])?"),
]

# How a notice speaks of a license, best evidence first: priority, confidence and the words round the name.
NOTICES = [
    (1, 0.95, "(?:licen[sc]ed|released|distributed|published|available|provided|covered) "
              "under (?:the )?(?:terms of )?(?:the )?{}(?: (?:public )?licen[sc]e)?(?: (?:version |v)[0-9](?: [0-9])?)?"),
    (2, 0.9, "spdx license identifier {}"),
    (3, 0.7, "{} licen[sc]e(?: (?:version |v)[0-9](?: [0-9])?)?"),
]

# Notices that name no license.
GENERAL = [
    ("all-rights-reserved", 4, 0.6, "rights reserved", "all rights reserved"),
    ("public-domain", 4, 0.6, "public domain", "(?:in|into|to) the public domain"),
    ("proprietary", 4, 0.6, "proprietary", "(?:confidential and proprietary|proprietary and confidential)"),
    ("copyright", 5, 0.4, "copyright", "copyright (?:c )?(?:[0-9]{4} )+"),
    ("no-copies", 4, 0.6, "reproduced", "may not be (?:copied or )?reproduced"),
]

# Each rule's pattern holds one of these, in one word; texts without any are not searched.
CUES = ["licen", "cc", "under", "spdx", "rights", "domain", "proprietary", "copyright", "reproduced"]
SEPARATORS = r"[\x00-/:-@\[-`{-\x7F]+"


class Rule(NamedTuple):
    label: str
    priority: int
    confidence: float
    keyword: str
    pattern: str


def rules() -> list[Rule]:
    """All rules in order: the fixed phrases, then each notice form with each name, then the general ones."""
    found = [Rule(label, 0, 0.9, phrase, phrase) for phrase, label in PHRASES.items()]
    found += [
        Rule(label, priority, confidence, keyword, form.format(name))
        for priority, confidence, form in NOTICES for label, keyword, name in NAMES
    ]
    return found + [Rule(*general) for general in GENERAL]


def _spaces(text: str) -> str:
    return f"(length({text}) - length(replace({text}, ' ', '')))"


def _rules_by_keyword() -> str:
    """SQL array of ``(keyword, rules)``, so that each keyword is looked for once."""
    by_keyword: dict[str, list[str]] = {}
    for number, r in enumerate(rules()):
        by_keyword.setdefault(r.keyword, []).append(
            f"named_struct('rule', {number}, 'label', '{r.label}', 'priority', {r.priority},"
            f" 'confidence', {r.confidence}D, 'pattern', ' {r.pattern}(?= )')"
        )
    return "array(" + ", ".join(
        f"named_struct('keyword', '{keyword}', 'rules', array({', '.join(found)}))" for keyword, found in by_keyword.items()
    ) + ")"


def license_notices(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words`` and ``notices`` to every row: ``array<struct<start, end, label, priority, confidence>>``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z as
    a-z; ``start`` and ``end`` count words. A rule is tried only on texts with its
    keyword. A notice is dropped if it lies within one of an equal or better
    priority; of equal stretches the earlier rule's stays. The fixed phrases have
    the best priority and always stay.

    Null, empty and wordless texts have 0 words and no notices. Rows are never
    compared, so repeated rows and other columns stay as they are.
    """
    text = F.concat(F.lit(" "), F.coalesce(text_col, F.lit("")), F.lit(" "))
    cued = F.lit(False)
    for cue in CUES:
        cued = cued | F.col("_text").contains(cue)
    found = f"""flatten(transform(
        filter(flatten(transform(filter(slice({_rules_by_keyword()}, 1, if(_low = '', 0, 1000)),
                                        k -> contains(_low, k.keyword)), k -> k.rules)), r -> _low rlike r.pattern),
        r -> transform({hits("_low", "r.pattern", _spaces)}, m -> named_struct(
            'start', m.start, 'back', -m.end, 'priority', r.priority, 'rule', r.rule, 'label', r.label,
            'confidence', r.confidence))))"""
    # In order of start, longest first, a notice lies within an earlier one if that reaches as far.
    levels = range(6)
    notice = "struct<start: bigint, end: bigint, label: string, priority: int, confidence: double>"
    within = " or ".join(f"(x.priority >= {p} and a.p{p} >= -x.back)" for p in levels)
    kept = gather(
        "array_sort(_found)",
        {f"p{p}": ("-1L", f"greatest(a.p{p}, if(x.priority = {p}, -x.back, -1L))") for p in levels},
        f"""if(x.priority > 0 and ({within}), cast(array() as array<{notice}>), array(named_struct(
            'start', x.start, 'end', -x.back, 'label', x.label, 'priority', x.priority, 'confidence', x.confidence)))""",
        notice,
    )
    return (
        docs.withColumn("_text", ascii_lower(text))
        .withColumn("n_words", (F.size(F.split("_text", SEPARATORS)) - 2).cast("long"))
        .withColumn("_low", F.when(cued, F.regexp_replace("_text", SEPARATORS, " ")).otherwise(F.lit("")))
        .withColumn("_found", F.expr(found))
        .withColumn("notices", F.expr(kept))
        .drop("_text", "_low", "_found")
    )


def license_summary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: its words, fixed phrases (``n_base`` and their places), all labels and a score.

    ``score`` is the confidence of the best notice, 0 without one.
    """
    fixed = F.filter("notices", lambda n: n["priority"] == 0)

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    starts = F.transform("_fixed", lambda n: n["start"])
    return (
        license_notices(docs.select(F.col(id_col), F.col(text_col).alias("text")))
        .withColumn("_fixed", fixed)
        .select(
            id_col, "n_words", F.size("_fixed").cast("long").alias("n_base"),
            F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
            labels(F.col("_fixed")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
            F.coalesce(F.array_max(F.transform("notices", lambda n: n["confidence"])), F.lit(0.0)).alias("score"),
        )
    )
