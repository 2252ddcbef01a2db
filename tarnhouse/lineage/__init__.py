"""Data lineage: upstream sources and downstream dependents of tables and metrics."""
