"""Readers and writers for tables, CSV files and JSON records, plus filesystem helpers."""
