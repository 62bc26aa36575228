"""Readers and writers: Parquet input folders and delimited text files."""

from plazas.sources.tables import INPUT_TABLES, ORDINAL, TableFolder, with_stored_order

__all__ = ["INPUT_TABLES", "ORDINAL", "TableFolder", "with_stored_order"]
