"""Readers and writers for files, catalog tables, incremental tables and shared storage."""
