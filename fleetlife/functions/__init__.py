"""Column expressions, and the NumPy helpers that operators run on Arrow batches inside tasks."""
