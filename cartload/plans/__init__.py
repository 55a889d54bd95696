"""Load pipelines that ingest incoming files or rows into tables, rejects and the archive."""
