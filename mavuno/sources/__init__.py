"""Readers and writers: declared-schema table scans and snapshot output."""

from mavuno.sources.tables import SCHEMAS, Tables, read_table, table_path

__all__ = ["SCHEMAS", "Tables", "read_table", "table_path"]
