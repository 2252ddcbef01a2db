"""Readers for external sources: file deliveries, the message feed and the execution log."""
