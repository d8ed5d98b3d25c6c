"""Input tables: declared schemas and readers."""

from tavola.sources.tables import SCHEMAS, read_table, query

__all__ = ["SCHEMAS", "read_table", "query"]
