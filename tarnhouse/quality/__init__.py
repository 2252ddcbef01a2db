"""Data quality profiling, validation rules and reconciliation checks."""
