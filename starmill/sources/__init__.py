"""Readers and writers for input tables, raw source files, job outputs and upsert tables."""
