"""Readers for the raw tables and the shared de-duplication rules."""

from retention.sources.tables import read_table, table_path
