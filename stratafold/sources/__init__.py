"""Schemas and readers for raw Parquet tables and CSV files."""

from stratafold.sources.raw import SchemaMismatch, Sources

__all__ = ["SchemaMismatch", "Sources"]
