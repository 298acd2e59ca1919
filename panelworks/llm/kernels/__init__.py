"""NumPy and Arrow steps that run inside tasks, on a bounded slice of documents at a time."""
