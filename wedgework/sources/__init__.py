"""Readers and writers for input tables, text formats and stored result tables."""
