"""I/O for Parquet tables, incoming CSV files and the shared scratch folder."""
