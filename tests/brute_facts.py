"""Plain-Python fact extraction with the standard library's HTML parser.

An independent, single-machine statement of the extraction rules, used only to
check the Spark extractor on small inputs.
"""

from __future__ import annotations

import html as htmllib
import re
from html.parser import HTMLParser

FACT_TAGS = {"ix:nonfraction": "nonfraction", "ix:nonnumeric": "nonnumeric"}
PLAIN = re.compile(r"-?[0-9]+(\.[0-9]+)?")


class _Collector(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=False)
        self.facts: list[dict] = []
        self.open: list[int] = []
        self.skip = 0

    def _text(self, s: str) -> None:
        if self.skip:
            return
        for i in self.open:
            self.facts[i]["raw"].append(s)

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
            return
        if self.skip or tag not in FACT_TAGS:
            return
        amap = {}
        for k, v in attrs:
            amap[k.lower()] = v if v is not None else ""
        self.facts.append({"tag": FACT_TAGS[tag], "attrs": amap, "raw": []})
        self.open.append(len(self.facts) - 1)

    def handle_startendtag(self, tag, attrs):
        if self.skip or tag not in FACT_TAGS:
            return
        self.handle_starttag(tag, attrs)
        self.open.pop()

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
            return
        if self.skip or tag not in FACT_TAGS:
            return
        kind = FACT_TAGS[tag]
        for j in range(len(self.open) - 1, -1, -1):
            if self.facts[self.open[j]]["tag"] == kind:
                del self.open[j:]
                break

    def handle_data(self, data):
        self._text(data)

    def handle_entityref(self, name):
        self._text(f"&{name};")

    def handle_charref(self, name):
        self._text(f"&#{name};")


def extract(page: str) -> list[dict]:
    """Facts of one page: fact_pos, tag, text, attrs."""
    c = _Collector()
    c.feed(page)
    c.close()
    out = []
    for pos, f in enumerate(c.facts):
        text = htmllib.unescape("".join(f["raw"]).replace("&apos;", "'")).strip()
        out.append({"fact_pos": pos, "tag": f["tag"], "text": text, "attrs": f["attrs"]})
    return out


def clean(text: str) -> float | None:
    s = text.replace(",", "")
    return float(s) if PLAIN.fullmatch(s) else None
