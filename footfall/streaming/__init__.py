"""Structured Streaming jobs that incrementally update popularity tables and center sets."""
