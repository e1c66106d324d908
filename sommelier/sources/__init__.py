"""Readers for the stored tables, received line tables and delimited files."""

from sommelier.sources.tables import read_table

__all__ = ["read_table"]
