"""Column expressions shared by the operators."""

from ledgerlake.functions.numeric import avg_billions, clean_number, pct, stable_document_id
from ledgerlake.functions.text import decode_entities, name_key, strip_markup, unicode_trim

__all__ = [
    "avg_billions",
    "clean_number",
    "decode_entities",
    "name_key",
    "pct",
    "stable_document_id",
    "strip_markup",
    "unicode_trim",
]
