"""Structured Streaming jobs that process incoming meter records and routes."""
