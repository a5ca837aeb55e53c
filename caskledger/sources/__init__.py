"""Readers and writers: raw feeds, typed warehouse tables, external sinks."""

from caskledger.sources.tables import RAW_SCHEMAS, read_raw, read_raw_tables

__all__ = ["RAW_SCHEMAS", "read_raw", "read_raw_tables"]
