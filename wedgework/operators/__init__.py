"""Core graph operators used by all jobs and analyses."""
