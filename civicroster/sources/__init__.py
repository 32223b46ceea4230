"""Data sources and sinks: raw feeds, incoming CSV files, Parquet tables and databases."""
