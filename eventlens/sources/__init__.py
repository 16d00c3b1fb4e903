"""Sources and sinks: tables, imported event files, mirrors and model versions."""

from eventlens.sources.tables import read_table, write_table

__all__ = ["read_table", "write_table"]
