"""Structured Streaming jobs that consume the message feed and file notifications."""
