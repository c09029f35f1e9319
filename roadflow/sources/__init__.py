"""Readers and writers: source tables, CSV feeds, the star-schema warehouse, topics, JDBC."""

from roadflow.sources.tables import SourceTables

__all__ = ["SourceTables"]
