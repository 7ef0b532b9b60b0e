"""Triangle-based graph metrics, patterns and models."""
