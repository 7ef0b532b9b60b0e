"""Executor-side kernels that each process one size-bounded chunk of rows."""
