"""Writers for Parquet tables, named text files and images."""
