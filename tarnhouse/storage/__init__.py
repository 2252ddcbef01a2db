"""Directory layouts that provide atomic, idempotent writes on plain Parquet or ORC."""
