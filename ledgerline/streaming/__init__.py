"""Structured Streaming jobs that keep mirrors and versioned tables current."""
