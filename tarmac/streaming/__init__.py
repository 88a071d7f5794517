"""Structured Streaming jobs over landed raw lines: exactly-once ingest into
the flights table, running measures kept current, late-line and file
monitoring."""
