"""Readers for landed feeds and writers for tables, CSV exports and audit rows."""
