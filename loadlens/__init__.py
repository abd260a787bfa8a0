"""Spark jobs that build load-test and monitoring reports from time-series samples."""

__version__ = "0.1.0"
