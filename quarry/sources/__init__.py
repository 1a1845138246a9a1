"""Readers for the raw inputs: Parquet tables, text, CSV and JSON Lines files."""

from quarry.sources.tables import read_table

__all__ = ["read_table"]
