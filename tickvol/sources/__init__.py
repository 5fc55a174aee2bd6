"""Readers and writers for tables, topics, raw archives and run stores."""
