"""Time series analyses, per time range and fleet-wide."""
