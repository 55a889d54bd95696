"""Storage layer: Parquet tables, reject files, the catalog and shared scratch space."""
