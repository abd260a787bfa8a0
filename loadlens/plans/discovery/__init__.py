"""Discover the series the fleet emits and which of them the configured patterns match."""
