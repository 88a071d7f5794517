"""Readers for archive rows, raw CSV archives, landed lines and lookups,
and writers for flights tables and reports."""
