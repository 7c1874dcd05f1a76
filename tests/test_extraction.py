"""Extractor plumbing: a made-up extractor drives the whole PDF route to the report."""

from __future__ import annotations

import datetime as dt
import json
import zlib

from ledgerlake.operators import extraction

RUN = dt.datetime(2025, 6, 1)


def fake_pdf(text: str) -> bytes:
    """A minimal PDF made up for the test, with one compressed content stream."""
    body = zlib.compress(f"BT ({text}) Tj ET".encode("latin-1"))
    head = b"%PDF-1.7\n1 0 obj\n<< /Length " + str(len(body)).encode() + b" /Filter /FlateDecode >>\nstream\n"
    return head + body + b"\nendstream\nendobj\n"


def test_text_layer_reads_shown_text():
    assert extraction.text_layer(fake_pdf("Revenue 10")) == "Revenue 10"
    assert extraction.text_layer(b"<html>not a pdf</html>") == ""
    assert extraction.text_layer(b"%PDF-1.4\nstream\nnot-zlib\nendstream") == ""
