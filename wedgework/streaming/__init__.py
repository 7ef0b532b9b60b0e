"""Structured Streaming jobs that process edge streams with exactly-once writes."""
