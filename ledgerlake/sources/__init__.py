"""Readers with explicit schemas and the writers of tables, snapshots and exports."""

from ledgerlake.sources.files import read_filings, read_pages
from ledgerlake.sources.tables import read_store, read_table

__all__ = ["read_filings", "read_pages", "read_store", "read_table"]
