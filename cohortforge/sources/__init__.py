"""Reading source tables (Parquet or header CSV) and writing versioned datasets."""

from cohortforge.sources.tables import SCHEMAS, TABLE_NAMES, conform, load_tables, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "conform", "load_tables", "read_table"]
