"""Load test periods, result folders, reports and analyses."""
