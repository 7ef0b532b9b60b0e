"""Idempotent batch jobs that write their results to stored tables."""
