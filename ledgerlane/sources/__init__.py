"""Readers: the given tables, landing and destination files, ledgers, CSV records."""
