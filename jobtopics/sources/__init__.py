"""Readers with explicit schemas and writers for tables, year partitions and reports."""
