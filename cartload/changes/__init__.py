"""Change data capture for stored tables and incremental maintenance of derived tables."""
