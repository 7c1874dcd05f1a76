"""Schemas, field names and the stand-in record used across the package."""

from __future__ import annotations

# Header fields and metric fields of a filing record, in record order.
HEADER_FIELDS = ("company_name", "fiscal_year", "document_type")
SECTIONS = {
    "income_statement": ("revenue", "operating_income", "net_income"),
    "balance_sheet": ("total_assets", "total_liabilities", "total_equity"),
    "cash_flow": ("operating_cash_flow", "investing_cash_flow", "financing_cash_flow"),
}
METRIC_FIELDS = tuple(f for fields in SECTIONS.values() for f in fields)
RECORD_FIELDS = HEADER_FIELDS + METRIC_FIELDS

# Stored statement table per record section.
SECTION_TABLES = {
    "income_statement": "income_statements",
    "balance_sheet": "balance_sheets",
    "cash_flow": "cash_flows",
}

# The zero-filled stand-in record used when an extraction yields nothing usable.
FALLBACK_HEADER = {"company_name": "Unknown", "fiscal_year": "2023", "document_type": "10-K"}
FALLBACK_METRIC = 0.0

STATUS_OK = "ok"
STATUS_FALLBACK = "fallback"
STATUS_REJECTED = "rejected"

# Stored tables.
DOCUMENTS_DDL = (
    "id bigint, company_name string, fiscal_year string, document_type string, created_at timestamp"
)
INCOME_DDL = (
    "id bigint, document_id bigint, revenue double, operating_income double, "
    "net_income double, created_at timestamp"
)
BALANCE_DDL = (
    "id bigint, document_id bigint, total_assets double, total_liabilities double, "
    "total_equity double, created_at timestamp"
)
CASH_FLOW_DDL = (
    "id bigint, document_id bigint, operating_cash_flow double, investing_cash_flow double, "
    "financing_cash_flow double, created_at timestamp"
)

# Input tables.
FILING_PDFS_DDL = "path string, modification_time timestamp, length bigint, content binary"
IXBRL_HTML_DDL = "path string, file_name string, html string"
REPLIES_DDL = (
    "message_id string, file_name string, seq bigint, role string, text string, "
    "created_at timestamp, received_at timestamp"
)
_SECTION_STRUCTS = ", ".join(
    f"{section} struct<{', '.join(f'{f}: double' for f in fields)}>"
    for section, fields in SECTIONS.items()
)
EXTRACTED_RECORDS_DDL = (
    "file_name string, "
    "document_info struct<company_name: string, fiscal_year: string, document_type: string>, "
    f"{_SECTION_STRUCTS}, exported_at timestamp"
)
CONCEPT_MAP_DDL = "name string, field string"

# Store table names as written by the loads; `filing_documents` is the documents table.
STORE_TABLES = {
    "filing_documents": DOCUMENTS_DDL,
    "income_statements": INCOME_DDL,
    "balance_sheets": BALANCE_DDL,
    "cash_flows": CASH_FLOW_DDL,
}

TABLE_DDL = {
    **STORE_TABLES,
    "filing_pdfs": FILING_PDFS_DDL,
    "ixbrl_html": IXBRL_HTML_DDL,
    "assistant_replies": REPLIES_DDL,
    "extracted_records": EXTRACTED_RECORDS_DDL,
    "concept_map": CONCEPT_MAP_DDL,
}
