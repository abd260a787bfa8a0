"""Readers for tables and directory trees, and parsers for their text content."""
