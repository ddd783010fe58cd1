"""Readers: stored tables and topic dumps, files, message queues, databases, key-value stores."""

from riverbed.sources.tables import message_table, once_per_offset, read_table

__all__ = ["message_table", "once_per_offset", "read_table"]
