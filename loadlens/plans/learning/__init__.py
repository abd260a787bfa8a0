"""Machine learning models trained on the samples."""
