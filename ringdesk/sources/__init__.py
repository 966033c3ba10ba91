"""Data I/O: schema definitions, CSV, Parquet, persisted job tables and scratch storage."""
