"""Bucketed series, chart records and chart images."""
