"""Reports with one value per target, time range and metric."""
