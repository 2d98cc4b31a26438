"""Declared schemas, readers of the landed tables, stored tables and report outputs."""
